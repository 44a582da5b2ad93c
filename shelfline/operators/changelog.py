"""Change-log housekeeping: removing repeated deliveries and merging row images.

A change feed carries the full new image of a row plus a source sequence number
(``seq``). Deliveries can repeat, and rows equal in ``seq`` are copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.model import SCHEMAS


def dedupe_loan_updates(log: DataFrame) -> DataFrame:
    """Each change once, in source order."""
    return log.dropDuplicates(["seq"]).orderBy("seq")


def merge_loan_updates(loans: DataFrame, log: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Upsert the latest row image per loan into the loans table, without business rules.

    The table's rows and the changes are unioned and reduced per ``loan_id`` with
    ``max_by`` on the sequence number (the table's row ranks below every change). The
    reduction is a partial aggregate, so a loan changed very often is combined map-side
    rather than gathered in one task.
    """
    columns = [f.name for f in SCHEMAS["loans"].fields]
    changes = log if until is None else log.where(F.col("changed_at") < F.lit(until))
    current = loans.select(F.lit(None).cast("long").alias("seq"), *columns)
    images = current.unionByName(changes.select("seq", *columns))
    rank = F.coalesce(F.col("seq"), F.lit(-(2**63)))
    merged = images.groupBy("loan_id").agg(F.max_by(F.struct(*columns), rank).alias("row"))
    return merged.select("row.*")


DEDUPE_LOAN_UPDATES_SQL = "SELECT DISTINCT * FROM loan_updates ORDER BY seq"

MERGE_LOAN_UPDATES_SQL = """
WITH images AS (
  SELECT NULL::BIGINT AS seq, loan_id, book_id, member_id, staff_id, loan_date, due_date, return_date, status, created_at
  FROM loans
  UNION ALL
  SELECT seq, loan_id, book_id, member_id, staff_id, loan_date, due_date, return_date, status, created_at
  FROM loan_updates)
SELECT loan_id, book_id, member_id, staff_id, loan_date, due_date, return_date, status, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC NULLS LAST) AS rn FROM images)
WHERE rn = 1
"""
