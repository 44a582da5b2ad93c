"""Member jobs: bulk registration from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import members
from shelfline.plans.common import open_tables
from shelfline.session import new_run_dir
from shelfline.sources.snapshot import read_written, write_table


def register_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "register_members")
    result = members.register_members(t["member_updates"], t["members"])
    write_table(result.answers, f"{out}/answers.parquet")
    answers = read_written(spark, f"{out}/answers.parquet")
    write_table(t["members"].unionByName(result.new_members), f"{out}/members.parquet")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return answers


def update_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Checked upsert of member change rows; writes members, the new audit rows and rejects."""
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "update_members")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        path = f"{out}/_work/{name}.parquet"
        write_table(df, path)
        return spark.read.parquet(path)

    result = members.update_members(t["member_updates"], t["members"], t["member_status_audit"], materialise)
    write_table(result.answers, f"{out}/answers.parquet")
    answers = read_written(spark, f"{out}/answers.parquet")
    write_table(result.members, f"{out}/members.parquet")
    write_table(t["member_status_audit"].unionByName(result.audit.drop("seq")), f"{out}/member_status_audit.parquet")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return answers
