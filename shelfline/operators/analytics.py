"""Circulation analytics: stock reconciliation, lateness, demand and workload.

As in the reports, child tables are aggregated per key before joining their parent, and
partial aggregation combines hot keys map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import (
    days_between,
    fine_for_days,
    full_name,
    money_sum,
    status_is,
    zero_money,
)
from shelfline.functions.ordering import day_bucket, previous_within, rank_within, width_bucket
from shelfline.operators.reports import _date

# Microseconds in a day: the bucket width when walking audit rows in time order.
DAY_MICROS = 86_400_000_000

Tables = Mapping[str, DataFrame]


def _open_loan() -> Column:
    """Out on loan: no return date and a status other than Returned (a null status counts)."""
    return F.col("return_date").isNull() & ~status_is("status", "Returned")


def _late() -> Column:
    return F.col("return_date") > F.col("due_date")


def reconcile_stock(t: Tables) -> DataFrame:
    """Each book's counters against the loans actually out; ``drift`` exposes counter errors."""
    open_loans = t["loans"].where(_open_loan()).groupBy("book_id").agg(F.count(F.lit(1)).alias("open_loans"))
    books = t["books"].select("book_id", "total_copies", "available_copies")
    on_loan = F.col("total_copies") - F.col("available_copies")
    n_open = F.coalesce(F.col("open_loans"), F.lit(0)).cast("long")
    return books.join(open_loans, "book_id", "left").select(
        "book_id",
        "total_copies",
        "available_copies",
        on_loan.alias("counter_on_loan"),
        n_open.alias("open_loans"),
        (on_loan.cast("long") - n_open).alias("drift"),
    )


def reservation_demand(t: Tables) -> DataFrame:
    """Books with Pending reservations against the copies on the shelf."""
    pending = (
        t["reservations"]
        .where(status_is("status", "Pending"))
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("pending"), F.min("reservation_date").alias("oldest_pending"))
    )
    books = t["books"].select("book_id", "available_copies")
    shelf = F.greatest(F.coalesce(F.col("available_copies"), F.lit(0)), F.lit(0)).cast("long")
    return pending.join(books, "book_id", "left").select(
        "book_id",
        "pending",
        "oldest_pending",
        "available_copies",
        F.greatest(F.col("pending") - shelf, F.lit(0)).cast("long").alias("shortage"),
    )


def status_intervals(t: Tables) -> DataFrame:
    """Audit rows as validity periods: each status holds until the member's next audit row.

    The next row in (changed_at, nulls last; audit_id) order is the previous row in the
    reversed order, found with the bucketed ``previous_within`` so that a member with a
    very long audit history is spread over day buckets instead of one task.
    """
    audit = t["member_status_audit"].select("audit_id", "member_id", "new_status", "changed_at")
    reversed_order = audit.select(
        "*",
        F.coalesce(-F.unix_micros("changed_at"), F.lit(-(2**63))).alias("__k1"),
        (-F.col("audit_id")).alias("__k2"),
    )
    walked = previous_within(
        reversed_order, ["member_id"], ["__k1", "__k2"], width_bucket("__k1", DAY_MICROS), ["changed_at"], "next_"
    )
    return walked.select(
        "audit_id",
        "member_id",
        F.col("new_status").alias("status"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )


def late_return_counts(t: Tables) -> DataFrame:
    """Per borrower: returned loans, how many came back late, and the longest delay."""
    returned = t["loans"].where(F.col("return_date").isNotNull())
    return returned.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if(_late()).alias("returned_late"),
        F.max(F.when(_late(), days_between("return_date", "due_date"))).alias("max_days_late"),
    )


def unfined_late_returns(t: Tables) -> DataFrame:
    """Late returns with no fine of any status, and the amount never charged."""
    late = t["loans"].where(_late()).select("loan_id", "member_id", "return_date", "due_date")
    fined = t["fines"].select("loan_id")
    days = days_between("return_date", "due_date")
    return late.join(fined, "loan_id", "left_anti").select(
        "loan_id", "member_id", days.alias("days_late"), fine_for_days(days).alias("uncharged")
    )


def repeated_fines(t: Tables) -> DataFrame:
    """Loans with two or more fines, their count, total and ids in ascending order."""
    return (
        t["fines"]
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("fines"),
            F.sum(money_sum("fine_amount")).alias("total_amount"),
            F.sort_array(F.collect_list("fine_id")).alias("fine_ids"),
        )
        .where(F.col("fines") >= 2)
        .select("loan_id", "fines", money_sum("total_amount").alias("total_amount"), "fine_ids")
    )


def loan_duration_by_category(t: Tables) -> DataFrame:
    """Per category of the loan's book: returned loans with mean and median days kept.

    The exact median keeps one counter per distinct day count, which is bounded by the
    range of loan lengths rather than by the number of loans.
    """
    loans = t["loans"].where(F.col("return_date").isNotNull()).select(
        "book_id", days_between("return_date", "loan_date").alias("days")
    )
    books = t["books"].select("book_id", "category_id")
    return (
        loans.join(books, "book_id", "left")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.avg("days").alias("mean_days"),
            F.median("days").cast("double").alias("median_days"),
        )
    )


def audit_consistency(t: Tables) -> DataFrame:
    """Members whose status disagrees with their last audit row, and audit rows of removed members."""
    last = t["member_status_audit"].groupBy("member_id").agg(
        F.max_by("new_status", F.struct("changed_at", "audit_id")).alias("last_audit_status")
    )
    members = t["members"].select("member_id", F.col("membership_status").alias("current_status"), F.lit(True).alias("known"))
    joined = last.join(members, "member_id", "left")
    issue = F.when(F.col("known").isNull(), F.lit("no member")).when(
        ~F.col("current_status").eqNullSafe(F.col("last_audit_status")), F.lit("mismatch")
    )
    return (
        joined.select("member_id", "current_status", "last_audit_status", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def fine_accrual_gap(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """For loans stored as Overdue: fine accrued at the daily rate against fines recorded."""
    loans = t["loans"].where(status_is("status", "Overdue")).select("loan_id", "due_date")
    recorded = t["fines"].groupBy("loan_id").agg(F.sum(money_sum("fine_amount")).alias("recorded"))
    accrued = fine_for_days(days_between(_date(as_of), F.col("due_date")))
    rec = F.coalesce(money_sum("recorded"), zero_money())
    return loans.join(recorded, "loan_id", "left").select(
        "loan_id", accrued.alias("accrued"), rec.alias("recorded"), money_sum(accrued - rec).alias("gap")
    )


def member_statement(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """Per member: loans out, of them past due, unpaid amount and Pending reservations."""
    day = _date(as_of)
    loans = t["loans"].where(_open_loan()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans_out"), F.count_if(F.col("due_date") < day).alias("past_due")
    )
    fines = (
        t["fines"]
        .where(status_is("payment_status", "Unpaid"))
        .groupBy("member_id")
        .agg(F.sum(money_sum("fine_amount")).alias("unpaid_amount"))
    )
    reservations = (
        t["reservations"]
        .where(status_is("status", "Pending"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("pending_reservations"))
    )
    return (
        t["members"]
        .select("member_id", "membership_status")
        .join(loans, "member_id", "left")
        .join(fines, "member_id", "left")
        .join(reservations, "member_id", "left")
        .select(
            "member_id",
            "membership_status",
            F.coalesce("loans_out", F.lit(0)).cast("long").alias("loans_out"),
            F.coalesce("past_due", F.lit(0)).cast("long").alias("past_due"),
            F.coalesce(money_sum("unpaid_amount"), zero_money()).alias("unpaid_amount"),
            F.coalesce("pending_reservations", F.lit(0)).cast("long").alias("pending_reservations"),
        )
    )


def _book_categories(t: Tables) -> DataFrame:
    """book_id -> category_name (null when the category is missing or unknown)."""
    return t["books"].select("book_id", "category_id").join(
        t["categories"].select("category_id", "category_name"), "category_id", "left"
    ).select("book_id", "category_name")


def monthly_circulation(t: Tables) -> DataFrame:
    """Loans per month of issue and category, with distinct borrowers and titles.

    Loans are first reduced to one row per (month, book, member) with a count, so the join
    to books and the distinct counts work on far fewer rows than there are loans.
    """
    per_pair = (
        t["loans"]
        .groupBy(F.date_format("loan_date", "yyyy-MM").alias("month"), "book_id", "member_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_cat = per_pair.join(_book_categories(t), "book_id", "left")
    return with_cat.groupBy("month", "category_name").agg(
        F.sum("n").cast("long").alias("loans"),
        F.count_distinct("member_id").alias("borrowers"),
        F.count_distinct("book_id").alias("titles"),
    )


def staff_workload(t: Tables) -> DataFrame:
    """Loans per desk and month, with how many of them came back late."""
    per = t["loans"].groupBy("staff_id", F.date_format("loan_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(_late()).alias("late_returns")
    )
    staff = t["staff"].select("staff_id", full_name("first_name", "last_name").alias("staff_name"))
    return per.join(staff, "staff_id", "left").select(
        "staff_id", "month", "staff_name", F.col("loans").cast("long"), F.col("late_returns").cast("long")
    )


def author_popularity(t: Tables) -> DataFrame:
    """Every author with their titles, loans of those titles and distinct borrowers."""
    books = t["books"].select("book_id", "author_id")
    titles = books.groupBy("author_id").agg(F.count(F.lit(1)).alias("titles"))
    per_pair = t["loans"].groupBy("book_id", "member_id").agg(F.count(F.lit(1)).alias("n"))
    by_author = (
        per_pair.join(books.where(F.col("author_id").isNotNull()), "book_id", "inner")
        .groupBy("author_id")
        .agg(F.sum("n").cast("long").alias("loans"), F.count_distinct("member_id").alias("borrowers"))
    )
    return (
        t["authors"]
        .select("author_id", full_name("first_name", "last_name").alias("author"))
        .join(titles, "author_id", "left")
        .join(by_author, "author_id", "left")
        .select(
            "author_id",
            "author",
            F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
            F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
            F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"),
        )
    )


def category_overdue_rate(t: Tables) -> DataFrame:
    """Per category: returned loans, how many were late, and the late share."""
    per_book = (
        t["loans"]
        .where(F.col("return_date").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("returned"), F.count_if(_late()).alias("late"))
    )
    per_cat = (
        per_book.join(t["books"].select("book_id", "category_id"), "book_id", "inner")
        .groupBy("category_id")
        .agg(F.sum("returned").alias("returned"), F.sum("late").alias("late"))
    )
    returned = F.coalesce("returned", F.lit(0)).cast("long")
    late = F.coalesce("late", F.lit(0)).cast("long")
    return (
        t["categories"]
        .select("category_id", "category_name")
        .join(per_cat, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            returned.alias("returned"),
            late.alias("late"),
            F.when(returned > 0, late / returned).cast("double").alias("late_rate"),
        )
    )


def reservation_queue(t: Tables) -> DataFrame:
    """Queue position of each Pending reservation within its book, oldest first.

    Ranked per (book, day) and offset by earlier days, so a heavily reserved book is
    spread over many tasks.
    """
    pending = t["reservations"].where(status_is("status", "Pending")).select(
        "reservation_id", "book_id", "member_id", "reservation_date"
    )
    ranked = rank_within(
        pending,
        by=["book_id"],
        order=["reservation_date", "reservation_id"],
        bucket=day_bucket("reservation_date"),
        name="position",
    )
    return ranked.select(
        "reservation_id", "book_id", "member_id", "reservation_date", F.col("position").cast("int")
    )


def overdue_aging(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """Loans stored as Overdue, bucketed by days overdue per category, for collections work.

    Buckets: '0 or less' (due date moved past ``as_of``), '1-7', '8-30', '31-90', '91+'.
    Per bucket and category: loans, fine accrued at 1.00 a day, and fines recorded on those
    loans (any status). Fines are summed per loan before the join, so a loan with several
    fines is counted once.
    """
    days = days_between(_date(as_of), F.col("due_date"))
    age = (
        F.when(days <= 0, F.lit("0 or less"))
        .when(days <= 7, F.lit("1-7"))
        .when(days <= 30, F.lit("8-30"))
        .when(days <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )
    overdue = t["loans"].where(status_is("status", "Overdue") & F.col("due_date").isNotNull()).select(
        "loan_id", "book_id", days.alias("days_overdue"), age.alias("age_bucket")
    )
    recorded = t["fines"].groupBy("loan_id").agg(F.sum("fine_amount").alias("__recorded"))
    categories = t["books"].select("book_id", "category_id").join(
        t["categories"].select("category_id", "category_name"), "category_id", "left"
    )
    return (
        overdue.join(categories, "book_id", "left")
        .join(recorded, "loan_id", "left")
        .groupBy("category_name", "age_bucket")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            money_sum(F.sum(fine_for_days("days_overdue"))).alias("accrued_fines"),
            money_sum(F.coalesce(F.sum("__recorded"), F.lit(0))).alias("recorded_fines"),
        )
    )


# Reference SQL (DuckDB dialect) for the analytics above.
RECONCILE_STOCK_SQL = """
WITH o AS (SELECT book_id, count(*) AS n FROM loans
           WHERE return_date IS NULL AND (status IS NULL OR lower(status) <> 'returned') GROUP BY book_id)
SELECT b.book_id, b.total_copies, b.available_copies, b.total_copies - b.available_copies AS counter_on_loan,
       CAST(coalesce(o.n, 0) AS BIGINT) AS open_loans,
       CAST(b.total_copies - b.available_copies - coalesce(o.n, 0) AS BIGINT) AS drift
FROM books b LEFT JOIN o ON o.book_id = b.book_id
"""

RESERVATION_DEMAND_SQL = """
WITH p AS (SELECT book_id, count(*) AS pending, min(reservation_date) AS oldest_pending
           FROM reservations WHERE lower(status) = 'pending' GROUP BY book_id)
SELECT p.book_id, CAST(p.pending AS BIGINT) AS pending, p.oldest_pending, b.available_copies,
       CAST(greatest(p.pending - greatest(coalesce(b.available_copies, 0), 0), 0) AS BIGINT) AS shortage
FROM p LEFT JOIN books b ON b.book_id = p.book_id
"""

STATUS_INTERVALS_SQL = """
SELECT audit_id, member_id, new_status AS status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at NULLS LAST, audit_id) AS valid_to
FROM member_status_audit
"""

LATE_RETURN_COUNTS_SQL = """
SELECT member_id, CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE return_date > due_date) AS BIGINT) AS returned_late,
       CAST(max(date_diff('day', due_date, return_date)) FILTER (WHERE return_date > due_date) AS INTEGER)
         AS max_days_late
FROM loans WHERE return_date IS NOT NULL GROUP BY member_id
"""

UNFINED_LATE_RETURNS_SQL = """
SELECT l.loan_id, l.member_id, CAST(date_diff('day', l.due_date, l.return_date) AS INTEGER) AS days_late,
       CAST(date_diff('day', l.due_date, l.return_date) AS DECIMAL(20,2)) AS uncharged
FROM loans l WHERE l.return_date > l.due_date AND NOT EXISTS (SELECT 1 FROM fines f WHERE f.loan_id = l.loan_id)
"""

REPEATED_FINES_SQL = """
SELECT loan_id, CAST(count(*) AS BIGINT) AS fines, CAST(sum(fine_amount) AS DECIMAL(20,2)) AS total_amount,
       list(fine_id ORDER BY fine_id) AS fine_ids
FROM fines GROUP BY loan_id HAVING count(*) >= 2
"""

LOAN_DURATION_BY_CATEGORY_SQL = """
SELECT b.category_id, CAST(count(*) AS BIGINT) AS returned,
       avg(date_diff('day', l.loan_date, l.return_date)) AS mean_days,
       CAST(median(date_diff('day', l.loan_date, l.return_date)) AS DOUBLE) AS median_days
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
WHERE l.return_date IS NOT NULL GROUP BY b.category_id
"""

AUDIT_CONSISTENCY_SQL = """
WITH last AS (
  SELECT member_id, new_status FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC NULLS LAST, audit_id DESC) AS rn
    FROM member_status_audit) WHERE rn = 1)
SELECT l.member_id, m.membership_status AS current_status, l.new_status AS last_audit_status,
       CASE WHEN m.member_id IS NULL THEN 'no member' ELSE 'mismatch' END AS issue
FROM last l LEFT JOIN members m ON m.member_id = l.member_id
WHERE m.member_id IS NULL OR m.membership_status IS DISTINCT FROM l.new_status
"""

FINE_ACCRUAL_GAP_SQL = """
WITH r AS (SELECT loan_id, sum(fine_amount) AS s FROM fines GROUP BY loan_id),
d AS (SELECT max(loan_date) AS as_of FROM loans)
SELECT l.loan_id, CAST(date_diff('day', l.due_date, d.as_of) AS DECIMAL(20,2)) AS accrued,
       CAST(coalesce(r.s, 0) AS DECIMAL(20,2)) AS recorded,
       CAST(date_diff('day', l.due_date, d.as_of) - coalesce(r.s, 0) AS DECIMAL(20,2)) AS gap
FROM loans l CROSS JOIN d LEFT JOIN r ON r.loan_id = l.loan_id
WHERE lower(l.status) = 'overdue'
"""

MEMBER_STATEMENT_SQL = """
WITH d AS (SELECT max(loan_date) AS as_of FROM loans),
o AS (SELECT member_id, count(*) AS n, count(*) FILTER (WHERE due_date < (SELECT as_of FROM d)) AS pd
      FROM loans WHERE return_date IS NULL AND (status IS NULL OR lower(status) <> 'returned') GROUP BY member_id),
f AS (SELECT member_id, sum(fine_amount) AS s FROM fines WHERE lower(payment_status) = 'unpaid' GROUP BY member_id),
r AS (SELECT member_id, count(*) AS n FROM reservations WHERE lower(status) = 'pending' GROUP BY member_id)
SELECT m.member_id, m.membership_status, CAST(coalesce(o.n, 0) AS BIGINT) AS loans_out,
       CAST(coalesce(o.pd, 0) AS BIGINT) AS past_due, CAST(coalesce(f.s, 0) AS DECIMAL(20,2)) AS unpaid_amount,
       CAST(coalesce(r.n, 0) AS BIGINT) AS pending_reservations
FROM members m LEFT JOIN o ON o.member_id = m.member_id LEFT JOIN f ON f.member_id = m.member_id
LEFT JOIN r ON r.member_id = m.member_id
"""

MONTHLY_CIRCULATION_SQL = """
SELECT strftime(l.loan_date, '%Y-%m') AS month, c.category_name, CAST(count(*) AS BIGINT) AS loans,
       CAST(count(DISTINCT l.member_id) AS BIGINT) AS borrowers, CAST(count(DISTINCT l.book_id) AS BIGINT) AS titles
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id LEFT JOIN categories c ON c.category_id = b.category_id
GROUP BY 1, 2
"""

STAFF_WORKLOAD_SQL = """
SELECT l.staff_id, strftime(l.loan_date, '%Y-%m') AS month, any_value(s.first_name || ' ' || s.last_name) AS staff_name,
       CAST(count(*) AS BIGINT) AS loans, CAST(count(*) FILTER (WHERE l.return_date > l.due_date) AS BIGINT) AS late_returns
FROM loans l LEFT JOIN staff s ON s.staff_id = l.staff_id
GROUP BY 1, 2
"""

AUTHOR_POPULARITY_SQL = """
SELECT a.author_id, a.first_name || ' ' || a.last_name AS author,
       CAST((SELECT count(*) FROM books b WHERE b.author_id = a.author_id) AS BIGINT) AS titles,
       CAST((SELECT count(*) FROM loans l JOIN books b ON b.book_id = l.book_id WHERE b.author_id = a.author_id) AS BIGINT)
         AS loans,
       CAST((SELECT count(DISTINCT l.member_id) FROM loans l JOIN books b ON b.book_id = l.book_id
             WHERE b.author_id = a.author_id) AS BIGINT) AS borrowers
FROM authors a
"""

CATEGORY_OVERDUE_RATE_SQL = """
WITH x AS (SELECT b.category_id, count(*) AS returned, count(*) FILTER (WHERE l.return_date > l.due_date) AS late
           FROM loans l JOIN books b ON b.book_id = l.book_id WHERE l.return_date IS NOT NULL GROUP BY b.category_id)
SELECT c.category_id, c.category_name, CAST(coalesce(x.returned, 0) AS BIGINT) AS returned,
       CAST(coalesce(x.late, 0) AS BIGINT) AS late,
       CASE WHEN coalesce(x.returned, 0) > 0 THEN x.late / x.returned END AS late_rate
FROM categories c LEFT JOIN x ON x.category_id = c.category_id
"""

RESERVATION_QUEUE_SQL = """
SELECT reservation_id, book_id, member_id, reservation_date,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY reservation_date, reservation_id) AS INTEGER) AS position
FROM reservations WHERE lower(status) = 'pending'
"""

OVERDUE_AGING_SQL = """
WITH o AS (
    SELECT loan_id, book_id, date_diff('day', due_date, (SELECT max(loan_date) FROM loans)) AS d
    FROM loans WHERE lower(status) = 'overdue' AND due_date IS NOT NULL
), r AS (
    SELECT loan_id, sum(fine_amount) AS recorded FROM fines GROUP BY loan_id
)
SELECT c.category_name,
       CASE WHEN o.d <= 0 THEN '0 or less' WHEN o.d <= 7 THEN '1-7' WHEN o.d <= 30 THEN '8-30'
            WHEN o.d <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(*) AS loans,
       CAST(sum(o.d) AS DECIMAL(20, 2)) AS accrued_fines,
       CAST(coalesce(sum(r.recorded), 0) AS DECIMAL(20, 2)) AS recorded_fines
FROM o
LEFT JOIN books b ON b.book_id = o.book_id
LEFT JOIN categories c ON c.category_id = b.category_id
LEFT JOIN r ON r.loan_id = o.loan_id
GROUP BY 1, 2
"""
