"""Single-rule jobs over the change logs: restock on return, automatic fines, status audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import transitions
from shelfline.plans.common import open_tables


def restock_on_return(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return transitions.restock_on_return(t["books"], t["loans"], t["loan_updates"])


def assess_fines(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return transitions.assess_fines(t["loans"], t["fines"], t["loan_updates"])


def audit_member_status(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return transitions.audit_member_status(t["members"], t["member_updates"], t["member_status_audit"])
