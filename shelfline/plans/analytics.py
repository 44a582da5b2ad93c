"""Analytics jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import analytics, sketches
from shelfline.plans.common import business_day, open_tables


def reconcile_stock(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reconcile_stock(open_tables(spark, folder))


def reservation_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reservation_demand(open_tables(spark, folder))


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.status_intervals(open_tables(spark, folder))


def late_return_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_return_counts(open_tables(spark, folder))


def unfined_late_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unfined_late_returns(open_tables(spark, folder))


def repeated_fines(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeated_fines(open_tables(spark, folder))


def loan_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.loan_duration_by_category(open_tables(spark, folder))


def audit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.audit_consistency(open_tables(spark, folder))


def fine_accrual_gap(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return analytics.fine_accrual_gap(t, as_of or business_day(t))


def member_statement(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return analytics.member_statement(t, as_of or business_day(t))


def monthly_circulation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_circulation(open_tables(spark, folder))


def staff_workload(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.staff_workload(open_tables(spark, folder))


def author_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.author_popularity(open_tables(spark, folder))


def category_overdue_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_overdue_rate(open_tables(spark, folder))


def reservation_queue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reservation_queue(open_tables(spark, folder))


def approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_borrowers(open_tables(spark, folder))


def approx_top_books(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    return sketches.approx_top_books(open_tables(spark, folder), share)


def approx_overdue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_overdue_quantiles(open_tables(spark, folder))


def overdue_aging(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return analytics.overdue_aging(t, as_of or business_day(t))
