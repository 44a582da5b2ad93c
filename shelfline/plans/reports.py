"""Report jobs over a folder of tables.

Each function takes a Spark session and the folder holding the tables, fixes the
report's parameters (``as_of`` defaults to the snapshot's last business day) and returns
the report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import reports
from shelfline.plans.common import business_day, open_tables


def current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_inventory(open_tables(spark, folder))


def available_books(spark: SparkSession, folder: str) -> DataFrame:
    return reports.available_books(open_tables(spark, folder))


def active_members(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.active_members(t, as_of or business_day(t), fanout=True)


def active_members_exact(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.active_members(t, as_of or business_day(t), fanout=False)


def overdue_loans(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.overdue_loans(t, as_of or business_day(t))


def book_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_popularity(open_tables(spark, folder))


def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.financial_summary(open_tables(spark, folder))


def daily_activity(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.daily_activity(t, as_of or business_day(t))


def member_current_loans(spark: SparkSession, folder: str, member_id: int = 1) -> DataFrame:
    return reports.member_current_loans(open_tables(spark, folder), member_id)


def top_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_books(open_tables(spark, folder), k)


def overdue_books(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.overdue_books(t, as_of or business_day(t))


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_activity(open_tables(spark, folder), fanout=True)


def member_activity_exact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_activity(open_tables(spark, folder), fanout=False)
