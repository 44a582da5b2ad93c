"""Deleting books and members on request, with the rows that depend on them.

Every step is a join against the small set of requested keys: semi-joins pick the rows
to remove, anti-joins keep the rest, and grouped counts report what went. Nothing is
ordered, since requests for different keys do not interact, and a book or member with
a third of all loans is just a large semi-join match, spread over the loan partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import keyword, status_in
from shelfline.model import FOREIGN_KEYS, MSG_BOOK_ON_LOAN, PRIMARY_KEYS, SCHEMAS

# Tables in an order where every parent comes before its children.
PARENTS_FIRST = (
    "categories", "authors", "books", "members", "staff", "loans", "fines", "reservations", "member_status_audit",
)


def _asked(desk_requests: DataFrame, kind: str, key: str) -> DataFrame:
    return desk_requests.where((keyword("kind") == kind) & F.col(key).isNotNull()).select(key).distinct()


def _counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


@dataclass
class CascadeResult:
    answers: DataFrame
    tables: dict[str, DataFrame]  # every changed table, complete


def delete_books(
    desk_requests: DataFrame, books: DataFrame, loans: DataFrame, fines: DataFrame, reservations: DataFrame
) -> CascadeResult:
    """Withdraw requested books unless a loan of theirs is Active or Overdue.

    A deleted book takes its loans, the fines of those loans and its reservations with it.
    """
    asked = _asked(desk_requests, "withdraw", "book_id")
    known = asked.join(books.select("book_id"), "book_id", "left_semi")
    on_loan = loans.where(status_in("status", ("Active", "Overdue"))).select("book_id").distinct()
    gone = known.join(on_loan, "book_id", "left_anti")
    gone_loans = loans.join(gone, "book_id", "left_semi")
    gone_fines = fines.join(gone_loans.select("loan_id"), "loan_id", "left_semi")
    gone_reservations = reservations.join(gone, "book_id", "left_semi")
    flags = asked.join(known.withColumn("__known", F.lit(True)), "book_id", "left").join(
        gone.withColumn("__gone", F.lit(True)), "book_id", "left"
    )
    fine_counts = gone_fines.join(gone_loans.select("loan_id", "book_id"), "loan_id", "inner")
    answers = (
        flags.join(_counts(gone_loans, "book_id", "__loans"), "book_id", "left")
        .join(_counts(fine_counts, "book_id", "__fines"), "book_id", "left")
        .join(_counts(gone_reservations, "book_id", "__reservations"), "book_id", "left")
        .select(
            "book_id",
            F.when(F.col("__gone"), F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
            F.when(F.col("__known").isNull(), F.lit("Unknown book"))
            .when(F.col("__gone").isNull(), F.lit(MSG_BOOK_ON_LOAN))
            .alias("reason"),
            F.coalesce(F.col("__loans"), F.lit(0)).cast("long").alias("loans_removed"),
            F.coalesce(F.col("__fines"), F.lit(0)).cast("long").alias("fines_removed"),
            F.coalesce(F.col("__reservations"), F.lit(0)).cast("long").alias("reservations_removed"),
        )
    )
    tables = {
        "books": books.join(gone, "book_id", "left_anti").select(*books.columns),
        "loans": loans.join(gone, "book_id", "left_anti").select(*loans.columns),
        "fines": fines.join(gone_loans.select("loan_id"), "loan_id", "left_anti").select(*fines.columns),
        "reservations": reservations.join(gone, "book_id", "left_anti").select(*reservations.columns),
    }
    return CascadeResult(answers, tables)


def delete_members(
    desk_requests: DataFrame, members: DataFrame, loans: DataFrame, fines: DataFrame, reservations: DataFrame
) -> CascadeResult:
    """Close requested member accounts with all their loans, fines and reservations.

    A fine goes when its loan goes or when it is the member's own; each is counted once,
    for the member whose deletion removes it (the loan's borrower first).
    """
    asked = _asked(desk_requests, "close", "member_id")
    gone = asked.join(members.select("member_id"), "member_id", "left_semi")
    gone_loans = loans.join(gone, "member_id", "left_semi")
    by_loan = fines.join(gone_loans.select("loan_id", F.col("member_id").alias("__owner")), "loan_id", "left")
    by_member = by_loan.join(gone.withColumn("__own", F.lit(True)), "member_id", "left")
    owner = F.coalesce(F.col("__owner"), F.when(F.col("__own"), F.col("member_id")))
    gone_fines = by_member.select("fine_id", owner.alias("__gone_for")).where(F.col("__gone_for").isNotNull())
    gone_reservations = reservations.join(gone, "member_id", "left_semi")
    answers = (
        asked.join(gone.withColumn("__gone", F.lit(True)), "member_id", "left")
        .join(_counts(gone_loans, "member_id", "__loans"), "member_id", "left")
        .join(_counts(gone_fines.withColumnRenamed("__gone_for", "member_id"), "member_id", "__fines"), "member_id", "left")
        .join(_counts(gone_reservations, "member_id", "__reservations"), "member_id", "left")
        .select(
            "member_id",
            F.when(F.col("__gone"), F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
            F.coalesce(F.col("__loans"), F.lit(0)).cast("long").alias("loans_removed"),
            F.coalesce(F.col("__fines"), F.lit(0)).cast("long").alias("fines_removed"),
            F.coalesce(F.col("__reservations"), F.lit(0)).cast("long").alias("reservations_removed"),
        )
    )
    tables = {
        "members": members.join(gone, "member_id", "left_anti").select(*members.columns),
        "loans": loans.join(gone, "member_id", "left_anti").select(*loans.columns),
        "fines": fines.join(gone_fines.select("fine_id"), "fine_id", "left_anti").select(*fines.columns),
        "reservations": reservations.join(gone, "member_id", "left_anti").select(*reservations.columns),
    }
    return CascadeResult(answers, tables)


def delete_rows(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete rows of ``table`` by primary key and apply every declared reference rule.

    ``keys`` has one column named as the table's key. A cascading reference removes the
    child rows too (and, in turn, theirs); a set-null reference clears the child's column
    and keeps the row. Tables are visited parents first, so a child sees the removals of
    all its parents before its own removals are applied; each step is a semi- or
    anti-join against the removed keys. Returns every table, changed or not.
    """
    out = dict(tables)
    removed: dict[str, DataFrame] = {table: keys.select(PRIMARY_KEYS[table]).distinct()}
    for name in PARENTS_FIRST:
        if name not in removed:
            continue
        key = PRIMARY_KEYS[name]
        gone = removed[name]
        out[name] = out[name].join(gone, key, "left_anti").select(*out[name].columns)
        for fk in FOREIGN_KEYS:
            if fk.parent != name:
                continue
            hit = gone.select(F.col(key).alias(fk.column))
            child = out[fk.child]
            if fk.on_delete == "cascade":
                child_key = PRIMARY_KEYS[fk.child]
                more = child.join(hit, fk.column, "left_semi").select(child_key)
                removed[fk.child] = (
                    removed[fk.child].unionByName(more).distinct() if fk.child in removed else more
                )
            else:
                flagged = child.join(hit.distinct().withColumn("__hit", F.lit(True)), fk.column, "left")
                out[fk.child] = flagged.select(
                    *[
                        F.when(F.col("__hit"), F.lit(None).cast(SCHEMAS[fk.child][c].dataType)).otherwise(F.col(c)).alias(c)
                        if c == fk.column
                        else F.col(c)
                        for c in child.columns
                    ]
                )
    return out


# Reference SQL for the answers, for checking the Spark plans on small tables.
DELETE_BOOKS_SQL = """
WITH asked AS (
    SELECT DISTINCT book_id FROM desk_requests WHERE lower(trim(kind)) = 'withdraw' AND book_id IS NOT NULL
), flagged AS (
    SELECT a.book_id, b.book_id IS NOT NULL AS known,
           EXISTS (SELECT 1 FROM loans l WHERE l.book_id = a.book_id
                   AND lower(l.status) IN ('active', 'overdue')) AS on_loan
    FROM asked a LEFT JOIN books b ON b.book_id = a.book_id
)
SELECT book_id,
       CASE WHEN known AND NOT on_loan THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN NOT known THEN 'Unknown book'
            WHEN on_loan THEN 'Cannot delete book: Active loans exist for this book' END AS reason,
       CASE WHEN known AND NOT on_loan THEN (SELECT count(*) FROM loans l WHERE l.book_id = f.book_id) ELSE 0 END
           AS loans_removed,
       CASE WHEN known AND NOT on_loan THEN (SELECT count(*) FROM fines x JOIN loans l ON l.loan_id = x.loan_id
                                             WHERE l.book_id = f.book_id) ELSE 0 END AS fines_removed,
       CASE WHEN known AND NOT on_loan THEN (SELECT count(*) FROM reservations r WHERE r.book_id = f.book_id)
            ELSE 0 END AS reservations_removed
FROM flagged f
"""

DELETE_MEMBERS_SQL = """
WITH asked AS (
    SELECT DISTINCT member_id FROM desk_requests WHERE lower(trim(kind)) = 'close' AND member_id IS NOT NULL
), gone AS (
    SELECT member_id FROM asked WHERE member_id IN (SELECT member_id FROM members)
), gone_fines AS (
    SELECT x.fine_id, coalesce(l.member_id, g.member_id) AS member_id
    FROM fines x
    LEFT JOIN (SELECT loan_id, member_id FROM loans WHERE member_id IN (SELECT member_id FROM gone)) l
        ON l.loan_id = x.loan_id
    LEFT JOIN gone g ON g.member_id = x.member_id
    WHERE l.loan_id IS NOT NULL OR g.member_id IS NOT NULL
)
SELECT a.member_id,
       CASE WHEN g.member_id IS NOT NULL THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN g.member_id IS NOT NULL THEN (SELECT count(*) FROM loans l WHERE l.member_id = a.member_id)
            ELSE 0 END AS loans_removed,
       (SELECT count(*) FROM gone_fines f WHERE f.member_id = a.member_id) AS fines_removed,
       CASE WHEN g.member_id IS NOT NULL THEN (SELECT count(*) FROM reservations r WHERE r.member_id = a.member_id)
            ELSE 0 END AS reservations_removed
FROM asked a LEFT JOIN gone g ON g.member_id = a.member_id
"""
