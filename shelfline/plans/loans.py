"""Loan-change jobs: apply the change log with the update rules, and the nightly sweep.

Each job writes its new tables into a new folder under the shared work folder (the
outcome table first, so later writes read it instead of recomputing the fold) and
returns the outcome rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import daily_cycle, loan_changes
from shelfline.operators.integrity import distinct_changes
from shelfline.plans.common import business_day, open_tables
from shelfline.session import new_run_dir
from shelfline.sources.snapshot import read_written, write_table


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to the shared folder and continue from the files.

    This cuts the lineage: a lost executor re-reads the files instead of redoing the
    folds behind them.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def apply_loan_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "apply_loan_updates")
    changes = distinct_changes(t["loan_updates"])
    result = loan_changes.apply_loan_updates(
        t["loans"], t["books"], t["fines"], changes, materialise=lambda df, name: materialise(spark, df, f"{out}/_work/{name}")
    )
    write_table(result.outcomes, f"{out}/outcomes.parquet")
    write_table(result.loans, f"{out}/loans.parquet", partition_by="status", sort_by="loan_date")
    write_table(result.books, f"{out}/books.parquet")
    write_table(result.fines, f"{out}/fines.parquet", partition_by="payment_status", sort_by="fine_date")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return read_written(spark, f"{out}/outcomes.parquet")


def nightly_overdue_sweep(
    spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None
) -> DataFrame:
    t = open_tables(spark, folder)
    as_of = as_of or business_day(t)
    out = out or new_run_dir(spark, "nightly_overdue_sweep")
    result = loan_changes.nightly_overdue_sweep(t["loans"], t["fines"], as_of)
    write_table(result.outcomes, f"{out}/outcomes.parquet")
    write_table(result.loans, f"{out}/loans.parquet", partition_by="status", sort_by="loan_date")
    write_table(result.fines, f"{out}/fines.parquet", partition_by="payment_status", sort_by="fine_date")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return read_written(spark, f"{out}/outcomes.parquet")


def close_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily cycle over the change log: a row of closing figures per day, and the tables after the last one."""
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "close_days")
    result = daily_cycle.close_days(
        t["loans"], t["books"], t["fines"], distinct_changes(t["loan_updates"]), lambda df, name: materialise(spark, df, f"{out}/_work/{name}")
    )
    write_table(result.days, f"{out}/days.parquet")
    write_table(result.loans, f"{out}/loans.parquet", partition_by="status", sort_by="loan_date")
    write_table(result.books, f"{out}/books.parquet")
    write_table(result.fines, f"{out}/fines.parquet", partition_by="payment_status", sort_by="fine_date")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return read_written(spark, f"{out}/days.parquet")
