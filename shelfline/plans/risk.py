"""Late-return risk of open loans, from a model fitted on recent returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import risk
from shelfline.plans.common import open_tables
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir


def late_return_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    out = new_run_dir(spark, "late_return_risk")
    return risk.late_return_risk(
        t["loans"], t["books"], t["members"], t["fines"], lambda rows: materialise(spark, rows, f"{out}/features")
    ).scores
