"""Reports kept current from the desk log, without computing them anew.

Every figure of a report is a sum of terms: a loan adds one to its title's count, an unpaid fine adds its
amount to its member's debt. A request at the desk adds or takes away a few terms on its day, so the
figures after each day are running totals over one signed change per figure and day. A figure without
terms is null, which also holds for rows that have left their report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import money_sum, status_is, zero_money
from shelfline.operators.desk_log import AcceptedChanges

MEMBERS, BOOKS, FINES = "active_members_exact", "book_popularity", "financial_summary"
FIGURE = ("report", "row_key", "figure")
AMOUNTS = {"collected": "Paid", "pending": "Unpaid", "waived": "Waived"}


def _terms(df: DataFrame, report: str, key: str, figures: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """The number of terms and the value that each row of ``df`` adds to figures of ``key`` on its ``day``."""
    each = [
        F.struct(F.lit(name).alias("figure"), terms.cast("long").alias("terms"), F.coalesce(money_sum(value), zero_money()).alias("value"))
        for name, (terms, value) in figures.items()
    ]
    return df.select(F.lit(report).alias("report"), F.col(key).cast("string").alias("row_key"), "day", F.inline(F.array(*each)))


def _steps(*steps: tuple[Column, Column, Column]) -> Column:
    """What happened to a row: ``day`` (null: before the log), ``sign`` and ``status``, for steps that took place."""
    all_steps = F.array(*(F.struct(day.alias("day"), F.lit(sign).alias("sign"), status.alias("status")) for day, sign, status in steps))
    return F.inline(F.filter(all_steps, lambda s: s["sign"] != 0))


def _if(happened: Column, sign: int) -> Column:
    return F.when(happened, sign).otherwise(0)


def _rows_of_reports(t: Mapping[str, DataFrame], log: AcceptedChanges) -> DataFrame:
    """Members and titles entering and leaving their reports, with the titles' counters."""
    stays = (F.lit(None).cast("date"), F.lit(1), F.lit(""))
    members = t["members"].where(status_is("membership_status", "Active")).join(log.closed, "member_id", "left")
    members = members.select("member_id", _steps(stays, (F.col("closed_on"), _if(F.col("closed_on").isNotNull(), -1), F.lit(""))))
    books = t["books"].join(log.withdrawn, "book_id", "left")
    books = books.select(
        "book_id", "available_copies", _steps(stays, (F.col("withdrawn_on"), _if(F.col("withdrawn_on").isNotNull(), -1), F.lit("")))
    )
    sign, none = F.col("sign"), F.lit(0)
    counted = F.col("available_copies").isNotNull().cast("int")
    moved = log.shelf.select("book_id", "day", "copies")
    return (
        _terms(members, MEMBERS, "member_id", {"active_loans": (sign, none), "unpaid_fines": (sign, none)})
        .unionByName(_terms(books, BOOKS, "book_id", {"times_borrowed": (sign, none), "available_copies": (sign * counted, sign * F.col("available_copies"))}))
        .unionByName(_terms(moved, BOOKS, "book_id", {"available_copies": (none, F.col("copies"))}))
    )


def _loan_terms(t: Mapping[str, DataFrame], log: AcceptedChanges) -> DataFrame:
    stored = t["loans"].select("loan_id", "book_id", "member_id", "status", F.lit(None).cast("date").alias("since"))
    issued = log.issued.select(F.lit(None).cast("long").alias("loan_id"), "book_id", "member_id", F.lit("Active").alias("status"), F.col("day").alias("since"))
    loans = stored.join(log.returned, "loan_id", "left").unionByName(issued, allowMissingColumns=True)
    loans = loans.join(log.closed, "member_id", "left").join(log.withdrawn, "book_id", "left")
    back, gone = F.col("returned_on"), F.least("closed_on", "withdrawn_on")
    status, returned = F.col("status"), F.lit("Returned")
    steps = loans.select(
        "book_id",
        "member_id",
        _steps(
            (F.col("since"), F.lit(1), status),
            (back, _if(back.isNotNull(), -1), status),
            (back, _if(back.isNotNull(), 1), returned),
            (gone, _if(gone.isNotNull(), -1), F.when(back.isNotNull(), returned).otherwise(status)),
        ),
    )
    sign = F.col("sign")
    return _terms(steps, BOOKS, "book_id", {"times_borrowed": (F.lit(0), sign)}).unionByName(
        _terms(steps.where(status_is("status", "Active")), MEMBERS, "member_id", {"active_loans": (F.lit(0), sign)})
    )


def _fine_terms(t: Mapping[str, DataFrame], log: AcceptedChanges) -> DataFrame:
    loans = t["loans"].select("loan_id", "book_id", F.col("member_id").alias("borrower_id"))
    borrowers = log.closed.select(F.col("member_id").alias("borrower_id"), F.col("closed_on").alias("borrower_closed_on"))
    fines = t["fines"].select("fine_id", "loan_id", "member_id", "fine_amount", "payment_status", F.date_format("fine_date", "yyyy-MM").alias("month"))
    fines = fines.join(loans, "loan_id", "left").join(log.settled, "fine_id", "left")
    fines = fines.join(log.closed, "member_id", "left").join(borrowers, "borrower_id", "left").join(log.withdrawn, "book_id", "left")
    settled, gone = F.col("settled_on"), F.least("closed_on", "borrower_closed_on", "withdrawn_on")
    status, new_status = F.col("payment_status"), F.col("settled_as")
    steps = fines.select(
        "month",
        "member_id",
        "fine_amount",
        _steps(
            (F.lit(None).cast("date"), F.lit(1), status),
            (settled, _if(settled.isNotNull(), -1), status),
            (settled, _if(settled.isNotNull(), 1), new_status),
            (gone, _if(gone.isNotNull(), -1), F.coalesce(new_status, status)),
        ),
    )
    sign, amount = F.col("sign"), F.col("fine_amount")
    known = amount.isNotNull().cast("int")
    figures = {"total_fines": (sign, sign), "total_fine_amount": (sign * known, sign * amount)}
    for name, wanted in AMOUNTS.items():
        has = status_is("status", wanted)
        figures[name] = (F.when(has, sign * known).otherwise(sign), F.when(has, sign * amount))
    return _terms(steps, FINES, "month", figures).unionByName(
        _terms(steps.where(status_is("status", "Unpaid")), MEMBERS, "member_id", {"unpaid_fines": (F.lit(0), sign * amount)})
    )


def figures_by_period(t: Mapping[str, DataFrame], log: AcceptedChanges) -> DataFrame:
    """Every figure with the days on which it held: from the end of ``since`` (null: always) until that of ``until``.

    ``value_before`` is the figure's value in the period before. Terms are added up per figure and day
    before they are shuffled, so a member or title with very many loans is no larger than others.
    """
    terms = _rows_of_reports(t, log).unionByName(_loan_terms(t, log)).unionByName(_fine_terms(t, log))
    daily = terms.groupBy(*FIGURE, "day").agg(F.sum("terms").alias("terms"), F.sum("value").alias("value"))
    in_order = Window.partitionBy(*FIGURE).orderBy(F.col("day").asc_nulls_first())
    value = F.when(F.sum("terms").over(in_order) > 0, F.sum("value").over(in_order).cast("decimal(20,2)"))
    periods = daily.select(*FIGURE, F.col("day").alias("since"), F.lead("day").over(in_order).alias("until"), value.alias("value"))
    by_start = Window.partitionBy(*FIGURE).orderBy(F.col("since").asc_nulls_first())
    return periods.withColumn("value_before", F.lag("value").over(by_start))


def changed_figures(periods: DataFrame) -> DataFrame:
    """One row per day and figure whose value at the end of the day differs from that before."""
    changed = periods.where(F.col("since").isNotNull() & ~F.col("value").eqNullSafe(F.col("value_before")))
    return changed.select(F.col("since").alias("day"), *FIGURE, "value_before", F.col("value").alias("value_after"))


def figures_on(periods: DataFrame, day: Column) -> DataFrame:
    """The complete figures of all reports at the end of ``day``."""
    holds = (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("until").isNull() | (F.col("until") > day))
    return periods.where(holds & F.col("value").isNotNull()).select(*FIGURE, "value")
