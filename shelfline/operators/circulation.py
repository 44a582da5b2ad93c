"""Issuing and returning copies at the desk, with shelf stock as the shared resource.

Both jobs hand out or take back copies of a book in request order, so a request's fate
depends on how many earlier requests of the same book went through. Only that count
matters, never the details of the earlier requests, so it is a rank: requests of a book
are numbered in order with :func:`shelfline.functions.ordering.rank_within`, which
numbers large groups in day buckets rather than in one task, and a request passes when
its number is within the book's allowance. A title that takes a third of all requests
is therefore spread over as many tasks as it has days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import status_is
from shelfline.functions.ordering import day_bucket, rank_within
from shelfline.model import MSG_STOCK_ABOVE_TOTAL, SCHEMAS
from shelfline.operators.desk import first_reason, requests_of
from shelfline.operators.transitions import largest

LOAN_DAYS = 14


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


@dataclass
class IssueResult:
    answers: DataFrame  # request_id, granted, reason, due_date
    new_loans: DataFrame
    books: DataFrame
    refused: DataFrame  # table_name, request_id, reasons


def issue_books(
    desk_requests: DataFrame,
    books: DataFrame,
    members: DataFrame,
    staff: DataFrame,
    loans: DataFrame,
    loan_days: int = LOAN_DAYS,
) -> IssueResult:
    """Grant issue requests in order while copies last.

    A request that passes the id checks takes the next copy of its book; the book's
    allowance is its available copies (null or negative counts as none). New loan ids are
    the largest existing loan id plus the request id: unique and the same on every run.
    """
    req = requests_of(desk_requests, "issue")
    shelf = books.select("book_id", F.col("available_copies").alias("__available"), F.lit(True).alias("__book"))
    people = members.select("member_id", F.lit(True).alias("__member"))
    desk_staff = staff.select("staff_id", F.lit(True).alias("__staff"))
    c = req.join(shelf, "book_id", "left").join(people, "member_id", "left").join(desk_staff, "staff_id", "left")
    static = first_reason(
        ("missing id", F.col("book_id").isNull() | F.col("member_id").isNull()),
        ("unknown book", F.col("__book").isNull()),
        ("unknown member", F.col("__member").isNull()),
        ("unknown staff", F.col("staff_id").isNotNull() & F.col("__staff").isNull()),
    )
    c = c.withColumn("__static", static)
    valid = c.where(F.col("__static").isNull())
    ranked = rank_within(valid, ["book_id"], ["requested_at", "request_id"], day_bucket("day"), name="__rank")
    allowance = F.greatest(F.coalesce(F.col("__available"), F.lit(0)), F.lit(0))
    ranked = ranked.select(
        "request_id",
        F.when(F.col("__rank") <= allowance, F.lit(None).cast("string"))
        .otherwise(F.lit("no copy available"))
        .alias("__dynamic"),
    )
    checked = c.join(ranked, "request_id", "left").select(
        "*", F.coalesce(F.col("__static"), F.col("__dynamic")).alias("reason")
    )
    granted = F.col("reason").isNull()
    answers = checked.select(
        "request_id",
        granted.alias("granted"),
        "reason",
        F.when(granted, F.date_add(F.col("day"), loan_days)).alias("due_date"),
    )
    base = largest(loans, "loan_id")
    new_loans = checked.where(granted).select(
        (F.lit(base) + F.col("request_id")).cast("long").alias("loan_id"),
        "book_id",
        "member_id",
        "staff_id",
        F.col("day").alias("loan_date"),
        F.date_add(F.col("day"), loan_days).alias("due_date"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit("Active").alias("status"),
        F.col("requested_at").alias("created_at"),
    )
    taken = new_loans.groupBy("book_id").agg(F.count(F.lit(1)).cast("int").alias("__taken"))
    new_books = books.join(taken, "book_id", "left").select(
        *[
            (F.col(x) - F.coalesce(F.col("__taken"), F.lit(0))).alias(x) if x == "available_copies" else F.col(x)
            for x in _columns("books")
        ]
    )
    refused = checked.where(~granted).select(
        F.lit("desk_requests").alias("table_name"), "request_id", F.array(F.col("reason")).alias("reasons")
    )
    return IssueResult(answers, new_loans, new_books, refused)


@dataclass
class ReturnResult:
    answers: DataFrame  # request_id, loan_id, accepted, reason, restocked
    loans: DataFrame
    books: DataFrame
    rejected: DataFrame  # table_name, request_id, reasons
    restocks: DataFrame  # accepted restocking returns: request_id, loan_id, book_id, day, requested_at, copy_number


def return_books(
    desk_requests: DataFrame, loans: DataFrame, books: DataFrame, holds: DataFrame | None = None
) -> ReturnResult:
    """Process return requests; a copy goes back to the shelf while the book has room.

    Per loan only the first request that passes the id checks can return it; later ones
    are 'already returned' if it did, or hit the same full shelf if it did not (the
    counter only grows here, so a full shelf stays full). Per book, restocking returns
    are numbered in order and pass while the number is within ``total - available``;
    null counters never block. ``holds`` (book_id, holds) counts copies that go to waiting
    reservations instead of the shelf: a book's first ``holds`` restocking returns never
    touch its counter, so its allowance grows by that many.
    """
    req = requests_of(desk_requests, "return")
    stored = loans.select(
        "loan_id",
        F.col("book_id").alias("__book_id"),
        F.col("status").alias("__status"),
        F.col("return_date").alias("__return_date"),
        F.lit(True).alias("__known"),
    )
    c = req.drop("book_id").join(stored, "loan_id", "left")
    static = first_reason(
        ("missing id", F.col("loan_id").isNull()),
        ("unknown loan", F.col("__known").isNull()),
        ("already returned", F.col("__return_date").isNotNull() | status_is("__status", "Returned")),
    )
    c = c.withColumn("__static", static)
    firsts = (
        c.where(F.col("__static").isNull())
        .groupBy("loan_id")
        .agg(F.min_by(F.struct("__order", "request_id", "requested_at", "day"), F.col("__order")).alias("f"))
        .select("loan_id", F.col("f.request_id").alias("__first_id"), F.col("f.requested_at").alias("requested_at"), F.col("f.day").alias("day"))
    )
    candidates = firsts.join(stored, "loan_id", "inner").withColumn(
        "__restocks", F.col("__status").isNotNull() & ~status_is("__status", "Returned")
    )
    counters = books.select(
        F.col("book_id").alias("__book_id"), F.col("available_copies").alias("a"), F.col("total_copies").alias("t")
    )
    restocking = candidates.where(F.col("__restocks")).join(counters, "__book_id", "left")
    if holds is not None:
        restocking = restocking.join(
            holds.select(F.col("book_id").alias("__book_id"), F.col("holds").alias("__holds")), "__book_id", "left"
        )
    else:
        restocking = restocking.withColumn("__holds", F.lit(0))
    ranked = rank_within(
        restocking, ["__book_id"], ["requested_at", "__first_id"], day_bucket("day"), name="__rank"
    )
    room = F.when(F.col("t").isNotNull() & F.col("a").isNotNull(), F.greatest(F.col("t") - F.col("a"), F.lit(0))) + F.coalesce(
        F.col("__holds"), F.lit(0)
    )
    fits = F.coalesce(F.col("__rank") <= room, F.lit(True))
    verdict = ranked.select("loan_id", fits.alias("__fits"), "__rank")
    outcome = candidates.join(verdict, "loan_id", "left").select(
        "loan_id",
        "__first_id",
        "__restocks",
        F.coalesce(F.col("__fits"), F.lit(True)).alias("__returned"),
        "day",
        "requested_at",
        "__book_id",
        "__rank",
    )
    answered = c.join(outcome.drop("day", "requested_at", "__book_id", "__rank"), "loan_id", "left")
    is_first = F.col("request_id") == F.col("__first_id")
    reason = (
        F.when(F.col("__static").isNotNull(), F.col("__static"))
        .when(~F.col("__returned"), F.lit(MSG_STOCK_ABOVE_TOTAL))
        .when(~is_first, F.lit("already returned"))
    )
    accepted = reason.isNull()
    answers = answered.select(
        "request_id",
        "loan_id",
        accepted.alias("accepted"),
        reason.alias("reason"),
        (accepted & F.col("__restocks")).alias("restocked"),
    )
    done = outcome.where(F.col("__returned"))
    new_loans = loans.join(done.select("loan_id", F.col("day").alias("__day")), "loan_id", "left").select(
        *[
            F.when(F.col("__day").isNotNull(), F.lit("Returned")).otherwise(F.col(x)).alias(x)
            if x == "status"
            else F.coalesce(F.col("__day"), F.col(x)).alias(x)
            if x == "return_date"
            else F.col(x)
            for x in _columns("loans")
        ]
    )
    restocks = done.where(F.col("__restocks")).select(
        F.col("__first_id").alias("request_id"),
        "loan_id",
        F.col("__book_id").alias("book_id"),
        "day",
        "requested_at",
        F.col("__rank").alias("copy_number"),
    )
    shelved = restocks
    if holds is not None:
        shelved = restocks.join(holds, "book_id", "left").where(
            F.col("copy_number") > F.coalesce(F.col("holds"), F.lit(0))
        )
    back = shelved.groupBy("book_id").agg(F.count(F.lit(1)).cast("int").alias("__back"))
    new_books = books.join(back, "book_id", "left").select(
        *[
            (F.col(x) + F.coalesce(F.col("__back"), F.lit(0))).alias(x) if x == "available_copies" else F.col(x)
            for x in _columns("books")
        ]
    )
    rejected = answers.where(~F.col("accepted")).select(
        F.lit("desk_requests").alias("table_name"), "request_id", F.array(F.col("reason")).alias("reasons")
    )
    return ReturnResult(answers, new_loans, new_books, rejected, restocks)


# Reference SQL for the answers, for checking the Spark plans on small tables.
ISSUE_BOOKS_SQL = """
WITH req AS (
    SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) = 'issue'
), checked AS (
    SELECT q.request_id, q.book_id, q.requested_at, CAST(timezone('UTC', q.requested_at) AS DATE) AS day,
           greatest(coalesce(b.available_copies, 0), 0) AS allowance,
           CASE WHEN q.book_id IS NULL OR q.member_id IS NULL THEN 'missing id'
                WHEN b.book_id IS NULL THEN 'unknown book'
                WHEN m.member_id IS NULL THEN 'unknown member'
                WHEN q.staff_id IS NOT NULL AND s.staff_id IS NULL THEN 'unknown staff' END AS static_reason
    FROM req q
    LEFT JOIN books b ON b.book_id = q.book_id
    LEFT JOIN members m ON m.member_id = q.member_id
    LEFT JOIN staff s ON s.staff_id = q.staff_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY book_id, static_reason IS NULL ORDER BY requested_at, request_id) AS rn
    FROM checked
), answered AS (
    SELECT *, coalesce(static_reason, CASE WHEN rn > allowance THEN 'no copy available' END) AS reason FROM ranked
)
SELECT request_id, reason IS NULL AS granted, reason,
       CASE WHEN reason IS NULL THEN CAST(day + INTERVAL 14 DAY AS DATE) END AS due_date
FROM answered
"""

RETURN_BOOKS_SQL = """
WITH req AS (
    SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) = 'return'
), checked AS (
    SELECT q.request_id, q.loan_id, q.requested_at, l.book_id, l.status,
           CASE WHEN q.loan_id IS NULL THEN 'missing id'
                WHEN l.loan_id IS NULL THEN 'unknown loan'
                WHEN l.return_date IS NOT NULL OR coalesce(lower(l.status) = 'returned', false)
                     THEN 'already returned' END AS static_reason
    FROM req q LEFT JOIN loans l ON l.loan_id = q.loan_id
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY requested_at, request_id) AS rn
        FROM checked WHERE static_reason IS NULL
    ) WHERE rn = 1
), restocking AS (
    SELECT f.loan_id, f.request_id,
           coalesce(row_number() OVER (PARTITION BY f.book_id ORDER BY f.requested_at, f.request_id)
                    <= CASE WHEN b.total_copies IS NOT NULL AND b.available_copies IS NOT NULL
                            THEN greatest(b.total_copies - b.available_copies, 0) END, true) AS fits
    FROM firsts f LEFT JOIN books b ON b.book_id = f.book_id
    WHERE f.status IS NOT NULL AND lower(f.status) <> 'returned'
), outcome AS (
    SELECT f.loan_id, f.request_id AS first_id, r.loan_id IS NOT NULL AS restocks, coalesce(r.fits, true) AS returned
    FROM firsts f LEFT JOIN restocking r ON r.loan_id = f.loan_id
), answered AS (
    SELECT c.request_id, c.loan_id, o.restocks,
           CASE WHEN c.static_reason IS NOT NULL THEN c.static_reason
                WHEN NOT o.returned THEN 'Available copies cannot exceed total copies'
                WHEN c.request_id <> o.first_id THEN 'already returned' END AS reason
    FROM checked c LEFT JOIN outcome o ON o.loan_id = c.loan_id
)
SELECT request_id, loan_id, reason IS NULL AS accepted, reason, reason IS NULL AND restocks AS restocked
FROM answered
"""


@dataclass
class FulfilResult:
    routes: DataFrame  # request_id, loan_id, book_id, copy_number, reservation_id, member_id, outcome
    returns: ReturnResult
    reservations: DataFrame


def fulfil_reservations(
    desk_requests: DataFrame, reservations: DataFrame, loans: DataFrame, books: DataFrame
) -> FulfilResult:
    """Replay the day's returns, handing each returned copy to the oldest Pending reservation.

    A book's Pending reservations are numbered oldest first (date, then id); its returned
    copies are numbered in request order. Copy k goes to reservation k while there are
    reservations, which is an equi-join on (book, number); the remaining copies go to the
    shelf under the stock rule. Handed-over reservations become Fulfilled.
    """
    pending = reservations.where(status_is("status", "Pending")).select(
        "reservation_id", "book_id", "member_id", "reservation_date"
    )
    queue = rank_within(
        pending, ["book_id"], ["reservation_date", "reservation_id"], day_bucket("reservation_date"), name="position"
    )
    holds = queue.groupBy("book_id").agg(F.count(F.lit(1)).alias("holds"))
    returns = return_books(desk_requests, loans, books, holds)
    routed = returns.restocks.join(
        queue.select("book_id", F.col("position").alias("copy_number"), "reservation_id", "member_id"),
        ["book_id", "copy_number"],
        "left",
    )
    routes = routed.select(
        "request_id",
        "loan_id",
        "book_id",
        F.col("copy_number").cast("long"),
        "reservation_id",
        "member_id",
        F.when(F.col("reservation_id").isNotNull(), F.lit("to reservation")).otherwise(F.lit("to shelf")).alias(
            "outcome"
        ),
    )
    fulfilled = routed.where(F.col("reservation_id").isNotNull()).select("reservation_id", F.lit(True).alias("__done"))
    new_reservations = reservations.join(fulfilled, "reservation_id", "left").select(
        *[
            F.when(F.col("__done"), F.lit("Fulfilled")).otherwise(F.col(x)).alias(x) if x == "status" else F.col(x)
            for x in _columns("reservations")
        ]
    )
    return FulfilResult(routes, returns, new_reservations)
