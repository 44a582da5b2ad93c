"""Checked bulk inserts into any table: defaults, declared rules, unique keys, references, new ids.

New rows arrive with a ``seq`` giving their order. Each row gets the table's declared
defaults for the columns it does not carry, is checked against every rule of the table
(required columns, status domains, text lengths, row checks, and for members the email
pattern), against the table's unique keys (case- and accent-blind; a value held by an
existing row, or by an earlier accepted row of the batch, is a duplicate), and against
its references (a non-null reference needs an existing parent row). Accepted rows get new
keys above the existing ones, increasing with ``seq``.

As with member registration, a row's acceptance depends on earlier rows only through the
unique keys, and there only on the first row per value that passes everything else, so
the batch rule is a grouped minimum per value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import folded
from shelfline.model import (
    EMAIL_PATTERN, FOREIGN_KEYS, MSG_INVALID_EMAIL, MSG_STOCK_ABOVE_TOTAL, MSG_STOCK_NEGATIVE, PRIMARY_KEYS, UNIQUE_KEYS,
)
from shelfline.operators.ingest import row_checks
from shelfline.operators.integrity import apply_defaults, distinct_changes, id_base
from shelfline.operators.members import reasons_of


@dataclass
class InsertResult:
    answers: DataFrame  # seq, accepted, <key>, reasons
    table: DataFrame  # existing rows and the accepted new ones
    rejected: DataFrame  # table_name, seq, reasons


def insert_rows(
    tables: Mapping[str, DataFrame], table: str, rows: DataFrame, now: Column, order_col: str = "seq"
) -> InsertResult:
    key = PRIMARY_KEYS[table]
    existing = tables[table]
    filled = apply_defaults(rows, table, now)
    checks = [c for c in row_checks(table) if c[0] != f"missing {key}"]
    if table == "members":
        checks.append((MSG_INVALID_EMAIL, F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN)))
    for fk in FOREIGN_KEYS:
        if fk.child != table:
            continue
        flag = f"__has_{fk.column}"
        parents = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).distinct()
        filled = filled.join(parents.withColumn(flag, F.lit(True)), fk.column, "left")
        checks.append((f"missing parent {fk.column}", F.col(fk.column).isNotNull() & F.col(flag).isNull()))
    checked = filled.withColumn("__static", reasons_of(checks))

    duplicates: list[tuple[str, Column]] = []
    for t, column in UNIQUE_KEYS:
        if t != table:
            continue
        v = f"__v_{column}"
        wanted = checked.where(F.col(column).isNotNull()).select(folded(column).alias(v)).distinct()
        taken = (
            existing.where(F.col(column).isNotNull())
            .select(folded(column).alias(v))
            .join(wanted, v, "left_semi")
            .distinct()
        )
        checked = checked.join(taken.withColumn(f"__taken_{column}", F.lit(True)), folded(column) == F.col(v), "left").drop(v)
        duplicates.append((column, F.col(f"__taken_{column}").isNotNull()))
    passing = checked.where(F.size("__static") == 0)
    for column, taken_flag in list(duplicates):
        winners = (
            passing.where(F.col(column).isNotNull() & F.col(f"__taken_{column}").isNull())
            .groupBy(folded(column).alias(f"__w_{column}"))
            .agg(F.min(order_col).alias(f"__first_{column}"))
        )
        checked = checked.join(winners, folded(column) == F.col(f"__w_{column}"), "left").drop(f"__w_{column}")
    reasons = F.col("__static")
    for column, taken_flag in duplicates:
        clash = taken_flag | F.coalesce(F.col(order_col) > F.col(f"__first_{column}"), F.lit(False))
        reasons = F.concat(reasons, F.when(clash, F.array(F.lit(f"duplicate {column}"))).otherwise(F.array()))
    judged = checked.withColumn("reasons", F.array_sort(reasons)).withColumn("accepted", F.size("reasons") == 0)
    base = id_base(existing, key, rows, order_col)
    new_key = (F.lit(base) + F.col(order_col)).cast("long")
    answers = judged.select(order_col, "accepted", F.when(F.col("accepted"), new_key).alias(key), "reasons")
    added = judged.where(F.col("accepted")).withColumn(key, new_key).select(*existing.columns)
    rejected = judged.where(~F.col("accepted")).select(F.lit(table).alias("table_name"), order_col, "reasons")
    return InsertResult(answers, existing.unionByName(added), rejected)


# How the book desk words the reasons of the general checks.
BOOK_REASONS = {
    "missing parent author_id": "unknown author",
    "missing parent category_id": "unknown category",
    "books_available_nonnegative": MSG_STOCK_NEGATIVE,
    "books_available_within_total": MSG_STOCK_ABOVE_TOTAL,
}


def register_books(tables: Mapping[str, DataFrame], book_updates: DataFrame) -> InsertResult:
    """Register the new titles of the book feed; ``created_at`` is when the change happened.

    A negative number of available copies is reported alone, not also as above the total.
    """
    inserts = distinct_changes(book_updates.where(F.lower("op") == "insert"))
    result = insert_rows(tables, "books", inserts, F.col("changed_at"))
    negative = F.array_contains("reasons", "books_available_nonnegative")
    told = F.filter("reasons", lambda r: ~(negative & (r == "books_available_within_total")))
    names = F.create_map(*(F.lit(x) for pair in BOOK_REASONS.items() for x in pair))
    worded = F.array_sort(F.transform(told, lambda r: F.coalesce(names[r], r)))
    return InsertResult(result.answers.withColumn("reasons", worded), result.table, result.rejected.withColumn("reasons", worded))


def register_staff(tables: Mapping[str, DataFrame], new_staff: DataFrame) -> InsertResult:
    """Register new staff from their feed; ``created_at`` is when the change happened."""
    return insert_rows(tables, "staff", distinct_changes(new_staff), F.col("changed_at"))
