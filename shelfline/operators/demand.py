"""What readers want: copies out at once, titles that share borrowers, and copies kept for reservations."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import status_is, utc_date

# The largest accounts are compared by the bits of a number, so at most 2^10 kinds of title arise.
LARGE_ACCOUNTS = 10
TITLES_OF_LARGE_ACCOUNT = 1000
# Pairs of titles, counted per borrower, that one task should compare, and that it holds at once.
PAIRS_IN_TASK = 20_000_000
PAIRS_AT_ONCE = 2_000_000


def copy_demand(t: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Per title and year: the most copies out on one day, and the days on which every copy was out.

    A loan keeps a copy out from its loan date up to the day before its return, or before
    ``as_of``. Loans are first reduced to one signed change per title and day, so the running total
    has as many rows as the title has days, however popular it is.
    """
    end = F.least(F.coalesce("return_date", F.lit(as_of)), F.lit(as_of))
    lost_track = status_is("status", "Returned") & F.col("return_date").isNull()
    out = t["loans"].where(F.col("book_id").isNotNull() & (F.col("loan_date") < end) & ~lost_track)
    ends = F.array(F.struct(F.col("loan_date").alias("day"), F.lit(1).alias("change")), F.struct(end.alias("day"), F.lit(-1).alias("change")))
    changes = out.select("book_id", F.inline(ends)).groupBy("book_id", "day").agg(F.sum("change").alias("change"))

    by_day = Window.partitionBy("book_id").orderBy("day")
    levels = changes.select("book_id", "day", F.sum("change").over(by_day).alias("copies"), F.lead("day").over(by_day).alias("until"))
    years = levels.where("copies > 0").withColumn("year", F.explode(F.sequence(F.year("day"), F.year(F.date_sub("until", 1)))))
    first, after = F.greatest("day", F.make_date("year", F.lit(1), F.lit(1))), F.least("until", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    total = t["books"].select("book_id", F.when(F.col("total_copies") > 0, F.col("total_copies")).alias("total"))
    spells = years.select("book_id", "year", "copies", first.alias("first"), F.date_diff(after, first).alias("days")).join(total, "book_id", "left")
    all_out = F.when(F.col("total").isNotNull(), F.when(F.col("copies") >= F.col("total"), F.col("days")).otherwise(0))
    return spells.groupBy("book_id", "year").agg(
        F.max("copies").alias("peak_out"),
        F.min_by("first", F.struct(-F.col("copies"), "first")).alias("peak_day"),
        F.sum(all_out).alias("days_all_out"),
    )


SHARED = "book_id long, other_book_id long, shared long"


def most_shared(ids: np.ndarray, bits: np.ndarray, one: tuple, other: tuple, k: int, at_once: int):
    """For each title in ``one``, the ``k`` titles in ``other`` that share most borrowers.

    Yields ``book_id, other_book_id, shared`` arrays. ``one`` and ``other`` each hold the titles of all
    borrowers, one borrower after the other, as places in ``ids``, and how many each borrower has.
    Common ``bits`` of two titles are added to their common borrowers.
    """
    (title, n_titles), (partners, sizes) = one, other
    in_order = np.argsort(title, kind="stable")
    title, borrower = title[in_order], np.repeat(np.arange(len(n_titles)), n_titles)[in_order]
    starts = np.cumsum(sizes) - sizes

    # Titles are taken some at a time, each with all of its borrowers.
    new_title = np.flatnonzero(np.diff(title, prepend=-1))
    pairs_before = np.append(0, np.cumsum(sizes[borrower]))
    begin = 0
    while begin < len(new_title):
        end = max(begin + 1, np.searchsorted(pairs_before[new_title], pairs_before[new_title[begin]] + at_once))
        rows = slice(new_title[begin], new_title[end] if end < len(new_title) else len(title))
        begin = end
        n = sizes[borrower[rows]]
        places = np.arange(n.sum()) + np.repeat(starts[borrower[rows]] - np.cumsum(n) + n, n)
        pairs = np.sort(np.repeat(title[rows] * len(ids), n) + partners[places])
        at = np.flatnonzero(np.diff(pairs, prepend=-1))
        a, b = np.divmod(pairs[at], len(ids))
        shared = np.diff(at, append=len(pairs)) + np.bitwise_count(bits[a] & bits[b])
        a, b, shared = (x[a != b] for x in (a, b, shared))
        best = np.lexsort((b, -shared, a))
        a, b, shared = a[best], b[best], shared[best]
        top = np.arange(len(a)) - np.searchsorted(a, a) < k
        yield ids[a[top]], ids[b[top]], shared[top]


def also_borrowed(
    loans: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame],
    k: int = 10,
    min_shared: int = 2,
    large_account: int = TITLES_OF_LARGE_ACCOUNT,
    pairs_in_task: int = PAIRS_IN_TASK,
) -> DataFrame:
    """For every title, the ``k`` others that share most of its borrowers, at least ``min_shared``.

    Titles are dealt into blocks, and each pair of blocks is compared in one task, which gets the
    titles that each member borrowed from both and returns the best ``k`` for each title. So pairs of
    titles, of which there are far more than loans, are never shuffled. An account that borrowed nearly
    everything would alone form nearly all pairs, so the largest accounts with more than
    ``large_account`` titles are left out there. Their titles carry them as bits instead, and a pair's
    common bits are added to its count.
    Titles that share only such accounts are ranked per set of bits: as all titles of a set
    share equally much with any other title, the ``k + 1`` smallest ids of each set suffice.
    ``keep(df, name)`` stores frames that are read several times.
    """
    borrowed = keep(loans.select("member_id", "book_id").dropna().distinct(), "borrowed")
    sizes = keep(borrowed.groupBy("member_id").count(), "sizes")
    large = [r.member_id for r in sizes.where(F.col("count") > large_account).orderBy(F.desc("count"), "member_id").limit(LARGE_ACCOUNTS).collect()]
    bit = F.lit(0)
    for i, member in enumerate(large):
        bit = F.when(F.col("member_id") == member, 1 << i).otherwise(bit)
    in_large = F.col("member_id").isin(large)
    marked = keep(borrowed.where(in_large).groupBy("book_id").agg(F.bit_or(bit).alias("bits")), "marked")

    pairs = sizes.where(~in_large).agg(F.sum(F.col("count").cast("double") * F.col("count")) / 2).first()[0] or 0
    n_blocks = math.ceil(math.sqrt(2 * pairs / pairs_in_task)) or 1
    block = F.pmod(F.xxhash64("book_id"), F.lit(n_blocks)).cast("int")
    # A member's titles travel as one list per block, and only to blocks where the member has other titles.
    in_block = borrowed.where(~in_large).repartition("member_id").groupBy("member_id", block.alias("block")).agg(F.collect_list("book_id").alias("titles"))
    lists = in_block.groupBy("member_id").agg(F.collect_list(F.struct("block", "titles")).alias("lists"))
    met = lists.select("lists", F.explode("lists").alias("one")).select("one", F.explode("lists").alias("two"))
    apart = F.col("one.block") < F.col("two.block")
    dealt = met.where(apart | ((F.col("one.block") == F.col("two.block")) & (F.size("one.titles") > 1))).select(
        F.col("one.block").alias("low"), F.col("two.block").alias("high"), "one.titles", F.when(apart, F.col("two.titles")).alias("others")
    )
    each = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    marks = marked.select("book_id", "bits", block.alias("block"), each).select(
        "book_id", "bits", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(borrowers: pa.Table, marks: pa.Table) -> pa.Table:
        found = [pa.table([pa.array([], pa.int64())] * 3, ["book_id", "other_book_id", "shared"])]
        if not borrowers.num_rows:
            return found[0]
        one_block = borrowers.column("low")[0] == borrowers.column("high")[0]
        titles = [borrowers.column(c) for c in ("titles", "others")[: 1 if one_block else 2]]
        sizes = [pc.list_value_length(c).to_numpy() for c in titles]
        ids, places = np.unique(np.concatenate([pc.list_flatten(c).to_numpy() for c in titles]), return_inverse=True)
        sides = [*zip(np.split(places, [sizes[0].sum()]), sizes)]
        bits = np.zeros(len(ids), np.int64)
        _, at, mark = np.intersect1d(ids, marks.column("book_id").to_numpy(), return_indices=True)
        bits[at] = marks.column("bits").to_numpy()[mark]
        for one, other in [(sides[0], sides[-1]), (sides[-1], sides[0])][: len(sides)]:
            for best in most_shared(ids, bits, one, other, k, PAIRS_AT_ONCE):
                enough = best[2] >= min_shared
                found.append(pa.table([pa.array(column[enough], pa.int64()) for column in best], found[0].column_names))
        return pa.concat_tables(found)

    # A pair may come with its large accounts only too; its full count is the larger one.
    compared = dealt.groupBy("low", "high").cogroup(marks.groupBy("low", "high")).applyInArrow(compare, SHARED)
    found = compared.unionByName(_sharing_large_accounts(marked, k))
    counted = found.repartition("book_id").groupBy("book_id", "other_book_id").agg(F.max("shared").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("shared"), "other_book_id"))
    ranked = counted.where(F.col("shared") >= min_shared).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("book_id", "rank", "other_book_id", "shared")


def _sharing_large_accounts(marked: DataFrame, k: int) -> DataFrame:
    """For each title, the ``k + 1`` titles that share most large accounts with it, and how many."""
    smallest = marked.withColumn("place", F.row_number().over(Window.partitionBy("bits").orderBy("book_id"))).where(F.col("place") <= k + 1)
    others = smallest.select(F.col("book_id").alias("other_book_id"), F.col("bits").alias("other_bits"))
    shared = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))).cast("long")
    # At most 2^LARGE_ACCOUNTS sets with k + 1 titles each, whatever the size of the library.
    common = marked.select("bits").distinct().join(F.broadcast(others), F.col("bits").bitwiseAND(F.col("other_bits")) != 0)
    by_count = Window.partitionBy("bits").orderBy(F.desc("shared"), "other_book_id")
    best = common.select("bits", "other_book_id", shared.alias("shared")).withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= k + 1)
    return marked.join(F.broadcast(best.drop("place")), "bits").where("book_id <> other_book_id").select("book_id", "other_book_id", "shared")


def reservation_pickups(routed: DataFrame, pickups: DataFrame, as_of: dt.date, hold_days: int = 7) -> DataFrame:
    """Whether the copies kept for reservations were collected within the hold period.

    ``routed`` has a row per returned copy that went to a reservation, as ``process_desk_log`` gives
    them. Only pickups of the same reservation by its member count, from the moment that the copy is
    ready up to ``hold_days`` days later. ``picked_up`` is null while the hold still runs.
    """
    slips = pickups.select(
        F.coalesce("reservation_id", "reserve_request_id").alias("slip"), F.col("reservation_id").isNotNull().alias("stored"), "member_id", "picked_up_at"
    )
    ready = routed.withColumns(
        {"slip": F.coalesce("reservation_id", "reserve_request_id"), "stored": F.col("reservation_id").isNotNull(), "ready_on": utc_date("ready_at")}
    )
    last_day = F.date_add("ready_on", hold_days)
    in_time = (F.col("picked_up_at") >= F.col("ready_at")) & (utc_date("picked_up_at") <= last_day)
    collected = ready.join(slips, ["slip", "stored", "member_id"]).where(in_time).groupBy("request_id").agg(F.min("picked_up_at").alias("picked_up_at"))
    found = F.col("picked_up_at").isNotNull()
    return ready.join(collected, "request_id", "left").select(
        "request_id", "book_id", "reservation_id", "reserve_request_id", "member_id",
        F.date_diff("ready_on", "reservation_date").alias("wait_days"),
        "picked_up_at",
        F.when(found, True).when(last_day < F.lit(as_of), False).alias("picked_up"),
    )


# Reference SQL for checking the Spark plans on small tables.
COPY_DEMAND_SQL = """
WITH days AS (
    SELECT book_id, CAST(unnest(generate_series(loan_date, least(coalesce(return_date, DATE '2025-01-01'), DATE '2025-01-01')
                                                - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM loans
    WHERE book_id IS NOT NULL AND NOT (return_date IS NULL AND coalesce(lower(status) = 'returned', false))
), per_day AS (
    SELECT book_id, day, count(*) AS copies FROM days GROUP BY ALL
)
SELECT book_id, CAST(year(day) AS INTEGER) AS year, max(copies) AS peak_out,
       arg_min(day, (-copies, day)) AS peak_day,
       CASE WHEN any_value(total_copies) > 0 THEN count(*) FILTER (WHERE copies >= total_copies) END AS days_all_out
FROM per_day LEFT JOIN books USING (book_id)
GROUP BY ALL
"""

ALSO_BORROWED_SQL = """
WITH borrowed AS (
    SELECT DISTINCT member_id, book_id FROM loans WHERE member_id IS NOT NULL AND book_id IS NOT NULL
), pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared
    FROM borrowed a JOIN borrowed b ON a.member_id = b.member_id AND a.book_id <> b.book_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY shared DESC, other_book_id) AS rank, other_book_id, shared
FROM pairs QUALIFY rank <= 10
"""
