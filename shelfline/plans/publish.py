"""Publishing jobs: a complete snapshot of the nine tables, and the six stored reports.

Both write every output to a new folder and mark it complete only after the last
write, so readers see the previous complete set or the new one, never a part. The SQL names of
the reports all read the version that was published last, so one small write switches them
together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import desk_log, kept_reports, reports
from shelfline.plans.common import business_day, open_tables
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir, shared_dir
from shelfline.sources import snapshot

SNAPSHOT_TABLES = (
    "categories", "authors", "books", "members", "staff", "loans", "fines", "reservations", "member_status_audit",
)
REPORT_VIEWS = (
    "current_inventory", "active_members", "overdue_loans", "book_popularity", "financial_summary", "daily_activity",
)


def write_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy the nine tables into a new complete snapshot; one row per table with rows written."""
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "snapshot")
    return snapshot.write_snapshot(spark, {name: t[name] for name in SNAPSHOT_TABLES}, out)


def report_frames(spark: SparkSession, folder: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The six stored reports for ``as_of``, all from one reading of the tables."""
    t = open_tables(spark, folder)
    return {
        "current_inventory": reports.current_inventory(t),
        "active_members": reports.active_members(t, as_of, fanout=True),
        "overdue_loans": reports.overdue_loans(t, as_of),
        "book_popularity": reports.book_popularity(t),
        "financial_summary": reports.financial_summary(t),
        "daily_activity": reports.daily_activity(t, as_of),
    }


def publish_reports(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | None = None,
    out: str | None = None,
    database: str = "library_reports",
) -> DataFrame:
    """Write the six reports for ``as_of`` and name them in SQL as ``database.<report>``.

    ``out`` is the folder that keeps all versions of the database's reports; it must stay the same from
    run to run (default: a folder for the database under the shared one). A version counts
    from the moment its row is added to ``published`` there. If a run fails before, all names stay on the
    version before.
    """
    as_of = as_of or business_day(open_tables(spark, folder))
    out = out or f"{shared_dir(spark)}/reports/{database}"
    version = f"v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    frames = report_frames(spark, folder, as_of)
    counts = []
    for name in REPORT_VIEWS:
        path = f"{out}/{name}/version={version}"
        snapshot.write_table(frames[name], path)
        counts.append((name, spark.read.parquet(path).count()))
    _switch_to(spark, out, version, as_of)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in REPORT_VIEWS:
        columns = ", ".join(f"`{c}`" for c in frames[name].columns)
        latest = f"SELECT max(version) FROM parquet.`{out}/published`"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{out}/{name}` WHERE version = ({latest})")
    return spark.createDataFrame(counts, "view_name string, rows bigint")


def _switch_to(spark: SparkSession, out: str, version: str, as_of: dt.date) -> None:
    """Make a complete version the current one, by adding one file."""
    row = spark.createDataFrame([(version, as_of)], "version string, as_of date")
    row.coalesce(1).write.mode("append").parquet(f"{out}/published")


def refresh_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Carry the member, popularity and fine reports through the desk log, and list every figure that changed.

    The reports are stored in ``figures.parquet`` with the days on which each figure held;
    ``operators.kept_reports.figures_on`` reads them as they stood at the end of any day.
    """
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "refresh_reports")
    log = desk_log.process_desk_log(t["desk_requests"], t, lambda df, name: materialise(spark, df, f"{out}/_work/{name}"))
    periods = materialise(spark, kept_reports.figures_by_period(t, log.changes), f"{out}/figures.parquet")
    return kept_reports.changed_figures(periods)


# Reference SQL: the rows each published table holds is the input row count.
WRITE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SNAPSHOT_TABLES
)



def register_views(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> list[str]:
    """Name the nine tables and the six stored reports for ``as_of`` in SQL, as session views.

    The report views are computed when queried, over the same table scans; use
    :func:`publish_reports` to store them instead.
    """
    t = open_tables(spark, folder)
    as_of = as_of or business_day(t)
    names = []
    for name in SNAPSHOT_TABLES:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    for name, df in report_frames(spark, folder, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
