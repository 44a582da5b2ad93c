"""Jobs on what readers want: copies out, titles with common borrowers, and collected reservations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import demand, desk_log
from shelfline.plans.common import open_tables
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir


def copy_demand(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per title and year, the most copies out at once, to decide what to buy or weed."""
    return demand.copy_demand(open_tables(spark, folder), as_of)


def also_borrowed(spark: SparkSession, folder: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For every title, the titles that its readers also borrowed."""
    out = new_run_dir(spark, "also_borrowed")
    return demand.also_borrowed(open_tables(spark, folder)["loans"], lambda df, name: materialise(spark, df, f"{out}/{name}"), k, min_shared)


def reservation_pickups(spark: SparkSession, folder: str, hold_days: int = 7, as_of: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Copies that the desk log handed to reservations, and whether the members came for them."""
    t = open_tables(spark, folder)
    out = new_run_dir(spark, "reservation_pickups")
    log = desk_log.process_desk_log(t["desk_requests"], t, lambda df, name: materialise(spark, df, f"{out}/{name}"))
    return demand.reservation_pickups(log.routed, t["pickups"], as_of, hold_days)
