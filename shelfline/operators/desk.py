"""Desk requests: reservations, cancellations, fine settlements and staff retirement.

Requests arrive in the ``desk_requests`` log with a ``kind`` (compared trimmed and
case-blind) and are taken in order of ``requested_at``, then ``request_id``. Each job
checks a request against the stored tables and answers it with ``accepted`` and a
``reason``; accepted requests change the tables.

Where a request's fate depends on earlier requests of the batch (a reservation can be
cancelled once, a fine settled once), the rule only needs the first qualifying request
per target. That is a grouped ``min`` over an ordering struct, which Spark combines
per task before the shuffle, so a target hit by millions of requests never puts them
all in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import keyword, status_is, utc_date
from shelfline.model import SCHEMAS
from shelfline.operators.transitions import largest


def requests_of(desk_requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, each delivery once, with their UTC ``day`` and order key."""
    wanted = desk_requests.where(keyword("kind").isin(list(kinds))).dropDuplicates(["request_id"])
    return wanted.select(
        "*",
        utc_date("requested_at").alias("day"),
        F.struct(F.col("requested_at"), F.col("request_id")).alias("__order"),
    )


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The name of the first check that holds, else null (the request passes)."""
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


@dataclass
class DeskResult:
    answers: DataFrame
    table: DataFrame  # the changed table, complete
    added: DataFrame | None = None  # rows appended to it, where the job appends


def cancel_reservations(desk_requests: DataFrame, reservations: DataFrame) -> DeskResult:
    """Cancel Pending reservations; the first valid request per reservation wins."""
    req = requests_of(desk_requests, "cancel")
    stored = reservations.select("reservation_id", F.col("status").alias("__status"), F.lit(True).alias("__known"))
    c = req.join(stored, "reservation_id", "left")
    pending = status_is("__status", "Pending")
    eligible = c.where(F.col("reservation_id").isNotNull() & F.col("__known") & pending)
    first = eligible.groupBy("reservation_id").agg(F.min("__order").alias("__first"))
    c = c.join(first, "reservation_id", "left")
    reason = first_reason(
        ("missing id", F.col("reservation_id").isNull()),
        ("unknown reservation", F.col("__known").isNull()),
        ("not pending", ~pending | (F.col("__order") != F.col("__first"))),
    )
    answers = c.select("request_id", "reservation_id", reason.alias("reason")).select(
        "request_id", "reservation_id", F.col("reason").isNull().alias("accepted"), "reason"
    )
    cancelled = first.select("reservation_id", F.lit(True).alias("__cancel"))
    table = reservations.join(cancelled, "reservation_id", "left").select(
        *[
            F.when(F.col("__cancel"), F.lit("Cancelled")).otherwise(F.col(x)).alias(x) if x == "status" else F.col(x)
            for x in _columns("reservations")
        ]
    )
    return DeskResult(answers, table)


def settle_fines(desk_requests: DataFrame, fines: DataFrame) -> DeskResult:
    """Pay or waive Unpaid fines; the first request per fine that passes the date rule wins.

    A pay request dated before the fine is refused and leaves the fine Unpaid for the
    next request; once a request settles the fine, every later one is refused.
    ``payment_status_after`` is the fine's status once the request is handled.
    """
    req = requests_of(desk_requests, "pay", "waive").withColumn("__kind", keyword("kind"))
    stored = fines.select(
        "fine_id",
        F.col("payment_status").alias("__status"),
        F.col("fine_date").alias("__fine_date"),
        F.lit(True).alias("__known"),
    )
    c = req.join(stored, "fine_id", "left")
    unpaid = status_is("__status", "Unpaid")
    too_early = (F.col("__kind") == "pay") & (F.col("day") < F.col("__fine_date"))
    eligible = c.where(F.col("fine_id").isNotNull() & F.col("__known") & unpaid & ~F.coalesce(too_early, F.lit(False)))
    first = eligible.groupBy("fine_id").agg(
        F.min_by(F.struct("__order", "__kind", "day"), F.col("__order")).alias("__first")
    )
    c = c.join(first, "fine_id", "left")
    settled_before = F.coalesce(F.col("__order") > F.col("__first.__order"), F.lit(False))
    reason = first_reason(
        ("missing id", F.col("fine_id").isNull()),
        ("unknown fine", F.col("__known").isNull()),
        ("not unpaid", ~unpaid | settled_before),
        ("payment before fine", too_early),
    )
    settled_as = F.when(F.col("__first.__kind") == "pay", F.lit("Paid")).otherwise(F.lit("Waived"))
    status_after = F.when(F.col("__known").isNull(), F.lit(None).cast("string")).when(
        F.coalesce(F.col("__order") >= F.col("__first.__order"), F.lit(False)), settled_as
    ).otherwise(F.col("__status"))
    answers = c.select(
        "request_id",
        "fine_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        status_after.alias("payment_status_after"),
    )
    settled = first.select(
        "fine_id",
        F.when(F.col("__first.__kind") == "pay", F.lit("Paid")).otherwise(F.lit("Waived")).alias("__new"),
        F.when(F.col("__first.__kind") == "pay", F.col("__first.day")).alias("__paid_on"),
    )
    table = fines.join(settled, "fine_id", "left").select(
        *[
            F.coalesce(F.col("__new"), F.col(x)).alias(x)
            if x == "payment_status"
            else F.when(F.col("__new").isNotNull(), F.col("__paid_on")).otherwise(F.col(x)).alias(x)
            if x == "payment_date"
            else F.col(x)
            for x in _columns("fines")
        ]
    )
    return DeskResult(answers, table)


def reserve_books(
    desk_requests: DataFrame, books: DataFrame, members: DataFrame, reservations: DataFrame
) -> DeskResult:
    """Accept reservations for books with no copy on the shelf.

    Reservations do not change shelf stock, so requests are independent of each other and
    are checked with two lookups. New reservation ids are the largest existing id plus the
    request id: unique, and the same on every run.
    """
    req = requests_of(desk_requests, "reserve")
    shelf = books.select("book_id", F.col("available_copies").alias("__available"), F.lit(True).alias("__book"))
    known = members.select("member_id", F.lit(True).alias("__member"))
    c = req.join(shelf, "book_id", "left").join(known, "member_id", "left")
    reason = first_reason(
        ("missing id", F.col("book_id").isNull() | F.col("member_id").isNull()),
        ("unknown book", F.col("__book").isNull()),
        ("unknown member", F.col("__member").isNull()),
        ("copies available", F.col("__available") > 0),
    )
    checked = c.select("*", reason.alias("reason"))
    answers = checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")
    base = largest(reservations, "reservation_id")
    added = checked.where(F.col("reason").isNull()).select(
        (F.lit(base) + F.col("request_id")).cast("long").alias("reservation_id"),
        "book_id",
        "member_id",
        F.col("day").alias("reservation_date"),
        F.lit("Pending").alias("status"),
        F.col("requested_at").alias("created_at"),
    )
    table = reservations.select(*_columns("reservations")).unionByName(added.select(*_columns("reservations")))
    return DeskResult(answers, table, added)


@dataclass
class RetireResult:
    answers: DataFrame
    staff: DataFrame
    loans: DataFrame


def retire_staff(desk_requests: DataFrame, staff: DataFrame, loans: DataFrame) -> RetireResult:
    """Remove staff on request and clear their id on the loans they processed.

    The set of retired ids is as large as the requests, so it joins to ``loans`` as an
    ordinary join; adaptive execution broadcasts it when it turns out small.
    """
    asked = (
        desk_requests.where(keyword("kind") == "retire")
        .where(F.col("staff_id").isNotNull())
        .select("staff_id")
        .distinct()
    )
    known = asked.join(staff.select("staff_id"), "staff_id", "left_semi").withColumn("__gone", F.lit(True))
    unlinked = loans.join(known, "staff_id", "left_semi").groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("__loans")
    )
    answers = (
        asked.join(known, "staff_id", "left")
        .join(unlinked, "staff_id", "left")
        .select(
            "staff_id",
            F.when(F.col("__gone"), F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
            F.coalesce(F.col("__loans"), F.lit(0)).cast("long").alias("loans_unlinked"),
        )
    )
    new_staff = staff.join(known, "staff_id", "left_anti")
    new_loans = loans.join(known, "staff_id", "left").select(
        *[
            F.when(F.col("__gone"), F.lit(None).cast("long")).otherwise(F.col(x)).alias(x) if x == "staff_id" else F.col(x)
            for x in _columns("loans")
        ]
    )
    return RetireResult(answers, new_staff.select(*_columns("staff")), new_loans)


# Reference SQL for the answers of each desk job, for checking the Spark plans on small tables.
CANCEL_RESERVATIONS_SQL = """
WITH req AS (
    SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) = 'cancel'
), checked AS (
    SELECT q.request_id, q.reservation_id, q.requested_at, r.reservation_id IS NOT NULL AS known,
           coalesce(lower(r.status) = 'pending', false) AS pending
    FROM req q LEFT JOIN reservations r ON r.reservation_id = q.reservation_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY reservation_id, (reservation_id IS NOT NULL AND known AND pending)
        ORDER BY requested_at, request_id) AS rn
    FROM checked
)
SELECT request_id, reservation_id,
       reservation_id IS NOT NULL AND known AND pending AND rn = 1 AS accepted,
       CASE WHEN reservation_id IS NULL THEN 'missing id'
            WHEN NOT known THEN 'unknown reservation'
            WHEN NOT pending OR rn > 1 THEN 'not pending' END AS reason
FROM ranked
"""

SETTLE_FINES_SQL = """
WITH req AS (
    SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) IN ('pay', 'waive')
), checked AS (
    SELECT q.request_id, q.fine_id, q.requested_at, lower(trim(q.kind)) AS kind,
           f.fine_id IS NOT NULL AS known, f.payment_status,
           coalesce(lower(f.payment_status) = 'unpaid', false) AS unpaid,
           coalesce(lower(trim(q.kind)) = 'pay'
                    AND CAST(timezone('UTC', q.requested_at) AS DATE) < f.fine_date, false) AS too_early
    FROM req q LEFT JOIN fines f ON f.fine_id = q.fine_id
), eligible AS (
    SELECT fine_id, request_id, requested_at, kind,
           row_number() OVER (PARTITION BY fine_id ORDER BY requested_at, request_id) AS rn
    FROM checked WHERE fine_id IS NOT NULL AND known AND unpaid AND NOT too_early
), firsts AS (
    SELECT fine_id, request_id AS first_id, requested_at AS first_at, kind AS first_kind FROM eligible WHERE rn = 1
), placed AS (
    SELECT c.*, f.first_kind,
           coalesce(c.requested_at > f.first_at
                    OR (c.requested_at = f.first_at AND c.request_id > f.first_id), false) AS after_first,
           coalesce(c.requested_at > f.first_at
                    OR (c.requested_at = f.first_at AND c.request_id >= f.first_id), false) AS from_first
    FROM checked c LEFT JOIN firsts f ON f.fine_id = c.fine_id
), answered AS (
    SELECT *, CASE WHEN fine_id IS NULL THEN 'missing id'
                   WHEN NOT known THEN 'unknown fine'
                   WHEN NOT unpaid OR after_first THEN 'not unpaid'
                   WHEN too_early THEN 'payment before fine' END AS reason
    FROM placed
)
SELECT request_id, fine_id, reason IS NULL AS accepted, reason,
       CASE WHEN NOT known THEN NULL
            WHEN from_first THEN CASE first_kind WHEN 'pay' THEN 'Paid' ELSE 'Waived' END
            ELSE payment_status END AS payment_status_after
FROM answered
"""

RESERVE_BOOKS_SQL = """
WITH req AS (
    SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) = 'reserve'
), answered AS (
    SELECT q.request_id,
           CASE WHEN q.book_id IS NULL OR q.member_id IS NULL THEN 'missing id'
                WHEN b.book_id IS NULL THEN 'unknown book'
                WHEN m.member_id IS NULL THEN 'unknown member'
                WHEN b.available_copies > 0 THEN 'copies available' END AS reason
    FROM req q
    LEFT JOIN books b ON b.book_id = q.book_id
    LEFT JOIN members m ON m.member_id = q.member_id
)
SELECT request_id, reason IS NULL AS accepted, reason FROM answered
"""

RETIRE_STAFF_SQL = """
WITH asked AS (
    SELECT DISTINCT staff_id FROM desk_requests WHERE lower(trim(kind)) = 'retire' AND staff_id IS NOT NULL
)
SELECT a.staff_id, CASE WHEN s.staff_id IS NULL THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN s.staff_id IS NULL THEN 0
            ELSE (SELECT count(*) FROM loans l WHERE l.staff_id = a.staff_id) END AS loans_unlinked
FROM asked a LEFT JOIN staff s ON s.staff_id = a.staff_id
"""
