"""Checking raw tables against every declared rule before they enter a snapshot.

A row is kept when it passes all of its table's rules; otherwise it goes to quarantine
with the names of every rule it breaks and its full image as JSON. The rules are:

* the primary key is present and held once (exact copies count once; of rows sharing a
  key with different values, the one with the smallest image is kept and the others are
  duplicates);
* required columns are present, statuses lie in their domain (any case), text fits its
  declared length, and the six row checks pass (an unknown comparison passes);
* unique keys hold under case- and accent-blind comparison: a row whose value equals
  that of a smaller id is a duplicate;
* every non-null reference has a kept parent row; a parent that is itself in quarantine is
  told apart from one that does not exist.

Per-row rules are one projection; keys and references are joins and grouped minima, so
no key's rows are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import folded, in_domain_or_null
from shelfline.model import ENUM_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS, UNIQUE_KEYS
from shelfline.operators.integrity import row_rules

# Tables in an order where every parent comes before its children.
LOAD_ORDER = (
    "categories", "authors", "books", "members", "staff", "loans", "fines", "reservations", "member_status_audit",
)


def row_checks(table: str) -> list[tuple[str, Column]]:
    """(reason, failed) for every rule that looks at one row of ``table``."""
    key = PRIMARY_KEYS[table]
    checks = [(f"missing {key}", F.col(key).isNull())]
    checks += [(f"missing {c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, ())]
    checks += [
        (f"bad {column}", ~in_domain_or_null(column, domain))
        for (t, column), domain in ENUM_COLUMNS.items()
        if t == table
    ]
    checks += [(f"too long {c}", F.char_length(c) > n) for c, n in TEXT_LIMITS.get(table, {}).items()]
    checks += [(name, ~rule) for name, rule in row_rules().get(table, ())]
    return checks


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    names = F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks])
    return F.filter(names, lambda x: x.isNotNull())


@dataclass
class TableCheck:
    kept: DataFrame
    quarantined: DataFrame  # table_name, row_key, reasons, row


def check_table(
    table: str,
    raw: DataFrame,
    parents: dict[str, DataFrame],
    raw_parents: dict[str, DataFrame],
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> TableCheck:
    """Split one raw table into kept rows and quarantined rows with reasons.

    ``parents`` maps each referenced table to its kept rows, ``raw_parents`` to all of its
    rows. ``store`` keeps the checked rows, from which both parts are read.
    """
    key = PRIMARY_KEYS[table]
    columns = raw.columns
    rows = raw.dropDuplicates()
    image = F.struct(*[F.col(c) for c in columns])
    rows = rows.withColumn("__reasons", _reasons(row_checks(table))).withColumn("__image", image)

    keyed = rows.where(F.col(key).isNotNull())
    winners = keyed.groupBy(key).agg(F.min("__image").alias("__winner"))
    rows = rows.join(winners, key, "left")
    extra = [(f"duplicate {key}", F.col("__winner").isNotNull() & ~F.col("__image").eqNullSafe(F.col("__winner")))]

    for fk in FOREIGN_KEYS:
        if fk.child != table:
            continue
        flag = f"__kept_{fk.column}"
        found = F.col(fk.parent_key).alias(fk.column)
        parent_keys = (
            raw_parents[fk.parent].select(found, F.lit(False).alias(flag))
            .unionByName(parents[fk.parent].select(found, F.lit(True).alias(flag)))
            .groupBy(fk.column)
            .agg(F.max(flag).alias(flag))
        )
        rows = rows.join(parent_keys, fk.column, "left")
        extra.append((f"missing parent {fk.column}", F.col(fk.column).isNotNull() & F.col(flag).isNull()))
        extra.append((f"quarantined parent {fk.column}", ~F.col(flag)))

    rows = rows.withColumn("__reasons", F.concat(F.col("__reasons"), _reasons(extra)))

    # Only rows that pass every other check can hold a unique value.
    valid = rows.where(F.size("__reasons") == 0)
    repeated = []
    for t, column in UNIQUE_KEYS:
        if t != table:
            continue
        holders = (
            valid.where(F.col(column).isNotNull())
            .groupBy(folded(column).alias(f"__v_{column}"))
            .agg(F.min(key).alias(f"__first_{column}"))
        )
        rows = rows.join(holders, folded(column) == F.col(f"__v_{column}"), "left")
        repeated.append((f"duplicate {column}", F.col(key) > F.col(f"__first_{column}")))
    if repeated:
        rows = rows.withColumn("__reasons", F.concat(F.col("__reasons"), _reasons(repeated)))
    rows = store(rows.select(*columns, "__reasons"))
    kept = rows.where(F.size("__reasons") == 0).select(*columns)
    quarantined = rows.where(F.size("__reasons") > 0).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col("__reasons").alias("reasons"),
        F.to_json(image).alias("row"),
    )
    return TableCheck(kept, quarantined)
