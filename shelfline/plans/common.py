"""Helpers shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfline.sources.tables import Tables


def open_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


def business_day(t: Tables) -> dt.date:
    """The last day the snapshot covers: the latest loan date on record.

    Reports that need "today" default to it, so they describe the snapshot rather than
    the wall clock. One scalar aggregate over a single column.
    """
    value = t["loans"].agg(F.max("loan_date")).first()[0]
    return value or dt.date.today()
