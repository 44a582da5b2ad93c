"""The library's daily cycle over the loan change log: each day's changes, then the nightly sweep.

No step runs once per day. A loan is swept at most once between two of its changes, on a night
that follows from its due date, so nights are events between the changes when a loan's log is
folded in order. Loans without changes have one such night at most, which is a plain expression.
Closing figures are running totals of the signed changes of each day.

Loans share the stock of their book, which only grows here: a first fold without bounds finds
the return that fills the shelf, a second one refuses all later ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import col
from shelfline.model import MONEY, MONEY_SUM, SCHEMAS
from shelfline.operators.loan_changes import (
    ACTIVE, LOAN_COLUMNS, NAME_OF, NULL, OVERDUE, REASON_NEGATIVE_FINE, REASON_UNKNOWN_FINE, RETURNED, book_cutoffs, prepare_changes, status_code,
)
from shelfline.operators.transitions import largest

# Places within a day: changes by their seq, then the night. Seq must stay below the night's place.
NIGHT = (1 << 44) - 1

EVENT_SCHEMA = (
    "loan_id long, day int, __ord long, seq long, accepted boolean, restocked boolean, "
    "fine_days int, code_before int, code_after int, reason string"
)


@dataclass
class DailyResult:
    days: DataFrame  # one row per day with its counts and closing figures
    loans: DataFrame
    books: DataFrame
    fines: DataFrame
    rejected: DataFrame  # table_name, day, seq, loan_id, reasons


class LoanState:
    """One loan while its log is folded: the row as it stands, and whether it has a fine. Days are numbers."""

    def __init__(self, row: dict, first_day: int):
        self.loan_id, self.known = row["loan_id"], bool(row["known"])
        self.code, self.fined = row["snap_class"], bool(row["has_fine"])
        self.due, self.returned, self.loaned = row["s_due"], row["s_return"], row["s_loaned"]
        self.since = first_day

    def nights(self, until: int) -> list[tuple]:
        """The event of the night before day ``until`` or earlier on which the loan is swept, if there is one."""
        night = None if self.due is None else max(self.since, self.due + 1)
        self.since = until
        if not self.known or night is None or night >= until or self.returned is not None or self.code in (NULL, OVERDUE):
            return []
        if self.loaned is not None and self.due <= self.loaned:
            return []
        before, self.code = self.code, OVERDUE
        days = None if self.fined else night - self.due
        self.fined = True
        return [(self.loan_id, night, night * (NIGHT + 1) + NIGHT, None, True, False, days, before, OVERDUE, None)]

    def change(self, row: dict) -> tuple:
        new, before = row["new_code"], self.code
        returns = before not in (NULL, RETURNED) and new == RETURNED
        owes = before not in (NULL, OVERDUE) and new == OVERDUE and not self.fined
        reason = None
        if returns and row["__ord"] > row["cutoff"]:
            reason = row["full_reason"]
        elif owes and row["days_due"] is None:
            reason = REASON_UNKNOWN_FINE
        elif owes and row["days_due"] < 0:
            reason = REASON_NEGATIVE_FINE
        accepted = row["valid"] and reason is None
        if accepted:
            self.code, self.due, self.returned = new, row["due"], row["return"]
            self.fined |= owes
        fine = row["days_due"] if accepted and owes else None
        return self.loan_id, row["day"], row["__ord"], row["seq"], accepted, accepted and returns, fine, before, self.code, reason


def _events(prepared: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Every change and every effective night of the loans in ``prepared``, in order per loan.

    ``cutoff`` is the place after which a loan's book takes no more copies, ``full_reason`` why.
    """

    def fold(batches):
        import pyarrow as pa

        types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
        fields = [f.split() for f in EVENT_SCHEMA.split(", ")]

        def batch_of(events):
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in events], types[t]) for k, (_, t) in enumerate(fields)], [name for name, _ in fields])

        loan = None
        for batch in batches:
            events = []
            for row in batch.to_pylist():
                if loan is None or row["loan_id"] != loan.loan_id:
                    events += loan.nights(last_day + 1) if loan else []
                    loan = LoanState(row, first_day)
                events += loan.nights(row["day"])
                events.append(loan.change(row))
            yield batch_of(events)
        if loan:
            yield batch_of(loan.nights(last_day + 1))

    dates = {"day": "change_day", "due": "due_date", "return": "return_date", "s_due": "s_due_date", "s_return": "s_return_date", "s_loaned": "s_loan_date"}
    rows = prepared.select(
        "loan_id", "__ord", "seq", "valid", "new_code", "snap_class", "days_due", "known", "has_fine", "cutoff", "full_reason",
        *(F.unix_date(c).alias(name) for name, c in dates.items()),
    )
    return rows.repartition("loan_id").sortWithinPartitions("loan_id", "__ord").mapInArrow(fold, EVENT_SCHEMA)


def _untouched_nights(loans: DataFrame, fines: DataFrame, changes: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """The nights on which loans without any change are swept, as events."""
    fined = fines.select("loan_id").distinct().withColumn("has_fine", F.lit(True))
    due, code = F.unix_date("due_date"), status_code(F.col("status"))
    night = F.greatest(due + 1, F.lit(first_day))
    swept = loans.where(col("return_date").isNull() & ~code.isin(NULL, OVERDUE) & (night <= last_day) & F.coalesce(col("due_date") > col("loan_date"), F.lit(True)))
    swept = swept.join(changes.select("loan_id").distinct(), "loan_id", "left_anti").join(fined, "loan_id", "left")
    return swept.select(
        "loan_id", night.alias("day"), (night.cast("long") * (NIGHT + 1) + NIGHT).alias("__ord"), F.lit(None).cast("long").alias("seq"),
        F.lit(True).alias("accepted"), F.lit(False).alias("restocked"), F.when(F.col("has_fine").isNull(), night - due).alias("fine_days"),
        code.alias("code_before"), F.lit(OVERDUE).alias("code_after"), F.lit(None).cast("string").alias("reason"),
    )


def close_days(
    loans: DataFrame, books: DataFrame, fines: DataFrame, changes: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DailyResult:
    """Run every day from the first to the last change: its changes in ``seq`` order, then the sweep.

    ``changes`` are distinct by ``seq``, which must stay below 2^44. ``keep(df, name)`` stores frames
    that several outputs read. A loan gets at most one fine here, so new fines are numbered by
    their loan above the largest stored id. Without changes there are no days, and the tables stay as they are.
    """
    day = F.unix_date(F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / 86_400_000_000).cast("int")))
    first_day, last_day = changes.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        first_day, last_day = 0, -1
    placed = changes.withColumn("place", day.cast("long") * (NIGHT + 1) + F.col("seq"))
    prepared = keep(prepare_changes(loans, fines, placed, order="place"), "prepared")

    free = prepared.withColumns({"cutoff": F.lit(2**63 - 1), "full_reason": F.lit(None).cast("string")})
    touched = keep(_events(free, first_day, last_day), "first_fold")
    cutoffs = keep(book_cutoffs(prepared, touched, books), "cutoffs")
    if not cutoffs.isEmpty():
        bounded = prepared.join(cutoffs, "s_book_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(2**63 - 1)))
        touched = keep(_events(bounded, first_day, last_day), "second_fold")
    events = keep(touched.unionByName(_untouched_nights(loans, fines, changes, first_day, last_day)), "events")

    done = events.where("accepted")
    names = F.create_map(*(F.lit(x) for pair in NAME_OF.items() for x in pair))
    status = done.groupBy("loan_id").agg(F.max_by(F.struct(names[F.col("code_after")].alias("now")), "__ord").alias("last"))
    accepted = prepared.join(done.where("seq is not null").select("loan_id", "__ord"), ["loan_id", "__ord"], "left_semi")
    images = accepted.groupBy("loan_id").agg(F.max_by(F.struct(*LOAN_COLUMNS), "__ord").alias("image"))
    changed = F.col("image").isNotNull()
    new_loans = loans.join(images, "loan_id", "left").join(status, "loan_id", "left").select(
        *(
            F.when(F.col("last").isNotNull(), F.col("last.now")).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.when(changed, F.col(f"image.{c}")).otherwise(F.col(c)).alias(c)
            for c in LOAN_COLUMNS
        )
    )

    back = done.where("restocked").join(prepared.select("loan_id", "__ord", F.col("s_book_id").alias("book_id")), ["loan_id", "__ord"])
    back = back.groupBy("book_id").agg(F.count("*").cast("int").alias("back"))
    new_books = books.join(back, "book_id", "left").select(
        *(
            (F.col(f.name) + F.coalesce("back", F.lit(0))).alias(f.name) if f.name == "available_copies" else F.col(f.name)
            for f in SCHEMAS["books"].fields
        )
    )

    amount = F.col("fine_days").cast(MONEY)
    dated = F.date_from_unix_date("day")
    added = done.where("fine_days is not null").join(loans.select("loan_id", "member_id"), "loan_id").select(
        (F.lit(largest(fines, "fine_id")) + F.col("loan_id")).cast("long").alias("fine_id"),
        "loan_id",
        "member_id",
        amount.alias("fine_amount"),
        dated.alias("fine_date"),
        F.lit("Unpaid").alias("payment_status"),
        F.lit(None).cast("date").alias("payment_date"),
        F.timestamp_seconds((F.col("day").cast("long") + 1) * 86_400).alias("created_at"),
    )
    new_fines = fines.select(*(f.name for f in SCHEMAS["fines"].fields)).unionByName(added)

    refused = events.where("not accepted").select("loan_id", "__ord", "reason")
    rejected = prepared.where("seq is not null").withColumn("known_id", F.coalesce("loan_id", F.lit(-1))).join(
        refused.withColumn("known_id", F.coalesce("loan_id", F.lit(-1))).drop("loan_id"), ["known_id", "__ord"]
    ).select(
        F.lit("loan_updates").alias("table_name"), F.col("change_day").alias("day"), "seq", "loan_id",
        F.when(F.col("valid"), F.array("reason")).otherwise(F.col("static_reasons")).alias("reasons"),
    )
    return DailyResult(_closing_figures(loans, events, first_day, last_day), new_loans, new_books, new_fines, rejected)


def _closing_figures(loans: DataFrame, events: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """A row per day: counts of its events, and the Active and Overdue loans at its end."""
    code = status_code(F.col("status"))
    at_start = loans.agg(F.count_if(code == ACTIVE).alias("active"), F.count_if(code == OVERDUE).alias("overdue")).first()
    change, accepted = F.col("seq").isNotNull(), F.col("accepted")

    def moved(status: int):
        return F.count_if(accepted & (F.col("code_after") == status)) - F.count_if(accepted & (F.col("code_before") == status))

    by_day = events.groupBy("day").agg(
        F.count_if(change & accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if("restocked").alias("restocked"),
        F.count_if(~change).alias("swept"),
        F.count("fine_days").alias("fines_added"),
        F.sum(F.col("fine_days").cast("long")).alias("fined"),
        moved(ACTIVE).alias("active"),
        moved(OVERDUE).alias("overdue"),
    )
    days = loans.sparkSession.range(first_day, last_day + 1).select(F.col("id").cast("int").alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "rejected", "restocked", "swept", "fines_added")]
    return days.join(by_day, "day", "left").select(
        F.date_from_unix_date("day").alias("day"),
        *counts,
        F.coalesce("fined", F.lit(0)).cast(MONEY_SUM).alias("fined_amount"),
        *((F.lit(at_start[c]) + F.sum(F.coalesce(c, F.lit(0))).over(so_far)).alias(f"{c}_loans") for c in ("active", "overdue")),
    )
