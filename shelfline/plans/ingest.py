"""Ingest: check raw tables against the declared rules and write a typed snapshot.

Tables are checked parents first; each kept table is written into the new snapshot and
read back, so its children's reference checks join against files, not a recomputation.
Each table is checked once; its checked rows stay in ``_work``.
Quarantined rows go to ``_quarantine`` beside the tables. The completion marker is
written last.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from shelfline.model import FOREIGN_KEYS
from shelfline.operators.ingest import LOAD_ORDER, check_table
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir
from shelfline.sources import snapshot
from shelfline.sources.tables import read_table


def ingest_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per table: rows read, rows kept in the new snapshot, rows quarantined."""
    out = out or new_run_dir(spark, "ingest")
    kept: dict[str, DataFrame] = {}
    summary = []
    for table in LOAD_ORDER:
        raw = read_table(spark, folder, table)
        parents = [fk.parent for fk in FOREIGN_KEYS if fk.child == table]
        result = check_table(
            table,
            raw,
            {name: kept[name] for name in parents},
            {name: read_table(spark, folder, name) for name in parents},
            lambda rows: materialise(spark, rows, f"{out}/_work/{table}"),
        )
        path = f"{out}/{table}.parquet"
        snapshot.write_table(
            result.kept, path, snapshot.PARTITION_COLUMNS.get(table), snapshot.SORT_COLUMNS.get(table)
        )
        snapshot.write_table(result.quarantined, f"{out}/_quarantine/{table}.parquet")
        kept[table] = read_table(spark, out, table)
        summary.append(
            (
                table,
                raw.count(),
                kept[table].count(),
                spark.read.parquet(f"{out}/_quarantine/{table}.parquet").count(),
            )
        )
    counts = {name: n_kept for name, _, n_kept, _ in summary}
    snapshot.write_text(spark, f"{out}/{snapshot.MARKER}", json.dumps({"tables": counts}))
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint")
