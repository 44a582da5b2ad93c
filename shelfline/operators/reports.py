"""The library's reports: the six stored views and the everyday desk queries.

Every report is a lazy DataFrame over ``Tables``. One-to-many sides (loans, fines,
reservations) are aggregated per key before they meet their parent, so a report never
builds the loans x fines product, and hot keys (the interlibrary-loan member, the kiosk
desk, bestsellers) are combined map-side by partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.model import MONEY_SUM
from shelfline.functions.columns import (
    days_between,
    exact_count,
    fine_for_days,
    full_name,
    money_sum,
    round_half_up_ratio,
    status_is,
    zero_money,
)

Tables = Mapping[str, DataFrame]


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def author_names(t: Tables) -> DataFrame:
    """``author_id`` -> "first last", null when either part is null."""
    return t["authors"].select("author_id", full_name("first_name", "last_name").alias("author"))


def category_names(t: Tables) -> DataFrame:
    # The category list is a small dimension; joins let the planner broadcast it by size.
    return t["categories"].select("category_id", "category_name")


def _with_author_and_category(books: DataFrame, t: Tables) -> DataFrame:
    return books.join(author_names(t), "author_id", "left").join(category_names(t), "category_id", "left")


def availability_label(available: Column) -> Column:
    """0 -> Not Available; up to 2 (negatives too) -> Low Stock; otherwise, null included, Available."""
    return (
        F.when(available == 0, F.lit("Not Available"))
        .when(available <= 2, F.lit("Low Stock"))
        .otherwise(F.lit("Available"))
    )


INVENTORY_COLUMNS = (
    "book_id",
    "title",
    "isbn",
    "author",
    "category_name",
    "publication_year",
    "publisher",
    "total_copies",
    "available_copies",
    "copies_on_loan",
    "availability_status",
    "price",
)


def current_inventory(t: Tables) -> DataFrame:
    """Every book with author, category, copies on loan (from the counters) and a stock label."""
    books = _with_author_and_category(t["books"], t)
    return books.select(
        "book_id",
        "title",
        "isbn",
        "author",
        "category_name",
        "publication_year",
        "publisher",
        "total_copies",
        "available_copies",
        (F.col("total_copies") - F.col("available_copies")).alias("copies_on_loan"),
        availability_label(F.col("available_copies")).alias("availability_status"),
        "price",
    )


def available_books(t: Tables) -> DataFrame:
    """Inventory rows with at least one copy on the shelf (null counters are left out).

    The filter is on the books side of two left joins, so it reaches the books scan.
    """
    return current_inventory(t).where(F.col("available_copies") > 0)


def _loan_counts_by_member(t: Tables) -> DataFrame:
    loans = t["loans"]
    return loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(status_is("status", "Active")).alias("n_active"),
        F.count_if(status_is("status", "Overdue")).alias("n_overdue"),
    )


def _fine_totals_by_member(t: Tables, unpaid_only: bool) -> DataFrame:
    fines = t["fines"]
    if unpaid_only:
        fines = fines.where(status_is("payment_status", "Unpaid"))
    return fines.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_fines"), F.sum(money_sum("fine_amount")).alias("fine_sum")
    )


def _inflate(count: Column, other: Column) -> Column:
    """``count x max(other, 1)``: the row multiplication of joining two child tables before grouping."""
    return count * F.greatest(other, F.lit(1))


def active_members(t: Tables, as_of: dt.date | str | Column, fanout: bool = True) -> DataFrame:
    """Active members with days of membership, Active loans and Unpaid fine total.

    ``fanout=True`` reproduces the stored view, which joins loans and fines to the member
    before grouping: loans are multiplied by the fine count and fines by the loan count.
    The products are computed from two per-member aggregates, never by building the rows.
    """
    members = t["members"].where(status_is("membership_status", "Active"))
    loans = (
        t["loans"].where(status_is("status", "Active")).groupBy("member_id").agg(F.count(F.lit(1)).alias("L"))
    )
    fines = _fine_totals_by_member(t, unpaid_only=True)
    joined = members.join(loans, "member_id", "left").join(fines, "member_id", "left")
    L = F.coalesce(F.col("L"), F.lit(0)).cast("long")
    n_f = F.coalesce(F.col("n_fines"), F.lit(0)).cast("long")
    S = F.coalesce(F.col("fine_sum"), zero_money())
    if fanout:
        active_loans = _inflate(L, n_f)
        unpaid = S * F.greatest(L, F.lit(1))
    else:
        active_loans, unpaid = L, S
    return joined.select(
        "member_id",
        full_name("first_name", "last_name").alias("member_name"),
        "email",
        "phone",
        "membership_date",
        days_between(_date(as_of), F.col("membership_date")).alias("days_as_member"),
        active_loans.cast("long").alias("active_loans"),
        money_sum(unpaid).alias("unpaid_fines"),
    )


def overdue_loans(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """Loans stored as Overdue, one row per fine (or one row without), longest overdue first."""
    loans = t["loans"].where(status_is("status", "Overdue")).select("loan_id", "book_id", "member_id", "loan_date", "due_date")
    books = t["books"].select("book_id", F.col("title").alias("book_title"))
    members = t["members"].select(
        "member_id", full_name("first_name", "last_name").alias("member_name"), "email", "phone"
    )
    fines = t["fines"].select("loan_id", "fine_id", "fine_amount", "payment_status")
    days = days_between(_date(as_of), F.col("due_date"))
    return (
        loans.join(books, "book_id", "inner")
        .join(members, "member_id", "inner")
        .join(fines, "loan_id", "left")
        .select(
            "loan_id",
            "book_title",
            "member_name",
            "email",
            "phone",
            "loan_date",
            "due_date",
            days.alias("days_overdue"),
            fine_for_days(days).alias("calculated_fine"),
            F.coalesce(money_sum("fine_amount"), zero_money()).alias("recorded_fine"),
            F.coalesce(F.col("payment_status"), F.lit("Not Recorded")).alias("payment_status"),
            "fine_id",
        )
        .orderBy(F.desc("days_overdue"), "loan_id", "fine_id")
        .drop("fine_id")
    )


def loan_counts_by_book(t: Tables) -> DataFrame:
    return t["loans"].groupBy("book_id").agg(F.count(F.lit(1)).alias("times_borrowed"))


def book_popularity(t: Tables) -> DataFrame:
    """Every book with its loan count (any status) and loans per copy, most borrowed first."""
    books = _with_author_and_category(t["books"], t).join(loan_counts_by_book(t), "book_id", "left")
    times = F.coalesce(F.col("times_borrowed"), F.lit(0)).cast("long")
    return (
        books.select(
            "book_id",
            "title",
            "author",
            "category_name",
            times.alias("times_borrowed"),
            "total_copies",
            "available_copies",
            round_half_up_ratio(exact_count(times), exact_count("total_copies")).alias("borrows_per_copy"),
        )
        .orderBy(F.desc("times_borrowed"), "book_id")
    )


def financial_summary(t: Tables) -> DataFrame:
    """Fines per month of issue: count, total, Paid / Unpaid / Waived amounts and collection rate."""
    fines = t["fines"]
    amount = money_sum("fine_amount")

    def amount_if(status: str) -> Column:
        return F.sum(F.when(status_is("payment_status", status), amount).otherwise(zero_money()))

    monthly = fines.groupBy(F.date_format("fine_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("total_fines"),
        F.sum(amount).alias("total_fine_amount"),
        amount_if("Paid").alias("collected"),
        amount_if("Unpaid").alias("pending"),
        amount_if("Waived").alias("waived"),
    )
    return monthly.select(
        "month",
        "total_fines",
        money_sum("total_fine_amount").alias("total_fine_amount"),
        money_sum("collected").alias("collected"),
        money_sum("pending").alias("pending"),
        money_sum("waived").alias("waived"),
        round_half_up_ratio(F.col("collected") * F.lit(100), F.col("total_fine_amount")).alias(
            "collection_rate_percent"
        ),
    ).orderBy(F.desc("month"))


def daily_activity(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """One-row dashboard of the day.

    Each table is scanned once and projected to the dashboard's columns (zeros or nulls
    where a table does not contribute); the union feeds one global aggregate, so there is
    no join and the partial aggregation runs in the scan tasks.
    """
    day = _date(as_of)

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    columns = {
        "issued": F.lit(0),
        "returned": F.lit(0),
        "active": F.lit(0),
        "overdue": F.lit(0),
        "members": F.lit(0),
        "shelf": F.lit(None).cast("long"),
        "pending": F.lit(0),
        "unpaid": F.lit(None).cast(MONEY_SUM),
    }

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(*[values.get(name, default).alias(name) for name, default in columns.items()])

    rows = (
        part(
            t["loans"],
            issued=flag(F.col("loan_date") == day),
            returned=flag(F.col("return_date") == day),
            active=flag(status_is("status", "Active")),
            overdue=flag(status_is("status", "Overdue")),
        )
        .unionByName(part(t["members"], members=flag(status_is("membership_status", "Active"))))
        .unionByName(part(t["books"], shelf=F.col("available_copies").cast("long")))
        .unionByName(part(t["reservations"], pending=flag(status_is("status", "Pending"))))
        .unionByName(
            part(t["fines"], unpaid=F.when(status_is("payment_status", "Unpaid"), money_sum("fine_amount")))
        )
    )
    return rows.agg(
        F.sum("issued").cast("long").alias("books_issued_today"),
        F.sum("returned").cast("long").alias("books_returned_today"),
        F.sum("active").cast("long").alias("currently_active_loans"),
        F.sum("overdue").cast("long").alias("total_overdue"),
        F.sum("members").cast("long").alias("active_members"),
        F.sum("shelf").cast("long").alias("total_available_books"),
        F.sum("pending").cast("long").alias("pending_reservations"),
        money_sum(F.coalesce(F.sum("unpaid"), zero_money())).alias("total_unpaid_fines"),
    ).select(
        F.coalesce("books_issued_today", F.lit(0)).cast("long").alias("books_issued_today"),
        F.coalesce("books_returned_today", F.lit(0)).cast("long").alias("books_returned_today"),
        F.coalesce("currently_active_loans", F.lit(0)).cast("long").alias("currently_active_loans"),
        F.coalesce("total_overdue", F.lit(0)).cast("long").alias("total_overdue"),
        F.coalesce("active_members", F.lit(0)).cast("long").alias("active_members"),
        "total_available_books",
        F.coalesce("pending_reservations", F.lit(0)).cast("long").alias("pending_reservations"),
        "total_unpaid_fines",
    )


def member_current_loans(t: Tables, member_id: int = 1) -> DataFrame:
    """One member's loans with status Active (Overdue ones are not included)."""
    return t["loans"].where((F.col("member_id") == F.lit(member_id)) & status_is("status", "Active"))


def top_books(t: Tables, k: int = 10) -> DataFrame:
    """The k most borrowed books (ties by smaller id); never-borrowed books can qualify.

    Ranking keeps only k rows per partition before the final merge (top-k, not a full
    sort); the author lookup then touches just those k rows.
    """
    counts = t["books"].select("book_id", "title", "author_id").join(loan_counts_by_book(t), "book_id", "left")
    times = F.coalesce(F.col("times_borrowed"), F.lit(0)).cast("long")
    top = (
        counts.select("book_id", "title", "author_id", times.alias("times_borrowed"))
        .orderBy(F.desc("times_borrowed"), "book_id")
        .limit(k)
    )
    return (
        top.join(author_names(t), "author_id", "left")
        .orderBy(F.desc("times_borrowed"), "book_id")
        .select("title", "author", "times_borrowed")
    )


def overdue_books(t: Tables, as_of: dt.date | str | Column) -> DataFrame:
    """Loans stored as Overdue with borrower names, title, due date and days overdue; no order."""
    loans = t["loans"].where(status_is("status", "Overdue")).select("book_id", "member_id", "due_date")
    return (
        loans.join(t["members"].select("member_id", "first_name", "last_name"), "member_id", "inner")
        .join(t["books"].select("book_id", "title"), "book_id", "inner")
        .select(
            "first_name",
            "last_name",
            "title",
            "due_date",
            days_between(_date(as_of), F.col("due_date")).alias("days_overdue"),
        )
    )


def member_activity(t: Tables, fanout: bool = True) -> DataFrame:
    """Every member's loans, Overdue loans and fines of any status.

    ``fanout=True`` keeps the stored query's join inflation (loans x fines per member),
    computed from per-member aggregates. ``fanout=False`` gives true counts and adds
    ``member_id``.
    """
    loans = _loan_counts_by_member(t)
    fines = _fine_totals_by_member(t, unpaid_only=False)
    joined = t["members"].select("member_id", "first_name", "last_name").join(loans, "member_id", "left").join(
        fines, "member_id", "left"
    )
    L = F.coalesce(F.col("n_loans"), F.lit(0)).cast("long")
    O = F.coalesce(F.col("n_overdue"), F.lit(0)).cast("long")
    n_f = F.coalesce(F.col("n_fines"), F.lit(0)).cast("long")
    S = F.coalesce(F.col("fine_sum"), zero_money())
    name = full_name("first_name", "last_name").alias("member_name")
    if fanout:
        return joined.select(
            name,
            _inflate(L, n_f).alias("total_books_borrowed"),
            _inflate(O, n_f).alias("overdue_count"),
            money_sum(S * F.greatest(L, F.lit(1))).alias("total_fines"),
        )
    return joined.select(
        "member_id",
        name,
        L.alias("total_books_borrowed"),
        O.alias("overdue_count"),
        money_sum(S).alias("total_fines"),
    )


# Reference SQL (DuckDB dialect) stating what each report returns, over views named after
# the tables. Tests compare the DataFrame results with these. ``||`` keeps SQL's
# null-propagating concatenation; two-place rounding is done on integers so that it is
# exact (hundredths = (200 n + d) div 2d, signs applied after).
AS_OF_SQL = "(SELECT max(loan_date) FROM loans)"

CURRENT_INVENTORY_SQL = """
SELECT b.book_id, b.title, b.isbn, a.first_name || ' ' || a.last_name AS author, c.category_name,
       b.publication_year, b.publisher, b.total_copies, b.available_copies,
       b.total_copies - b.available_copies AS copies_on_loan,
       CASE WHEN b.available_copies = 0 THEN 'Not Available'
            WHEN b.available_copies <= 2 THEN 'Low Stock' ELSE 'Available' END AS availability_status,
       b.price
FROM books b LEFT JOIN authors a ON b.author_id = a.author_id
LEFT JOIN categories c ON b.category_id = c.category_id
"""

AVAILABLE_BOOKS_SQL = f"SELECT * FROM ({CURRENT_INVENTORY_SQL}) WHERE available_copies > 0"

ACTIVE_MEMBERS_SQL = f"""
SELECT m.member_id, m.first_name || ' ' || m.last_name AS member_name, m.email, m.phone, m.membership_date,
       CAST(date_diff('day', m.membership_date, {AS_OF_SQL}) AS INTEGER) AS days_as_member,
       CAST(count(l.loan_id) AS BIGINT) AS active_loans,
       CAST(coalesce(sum(f.fine_amount), 0) AS DECIMAL(20,2)) AS unpaid_fines
FROM members m
LEFT JOIN loans l ON l.member_id = m.member_id AND lower(l.status) = 'active'
LEFT JOIN fines f ON f.member_id = m.member_id AND lower(f.payment_status) = 'unpaid'
WHERE lower(m.membership_status) = 'active'
GROUP BY m.member_id, m.first_name, m.last_name, m.email, m.phone, m.membership_date
"""

ACTIVE_MEMBERS_EXACT_SQL = f"""
SELECT m.member_id, m.first_name || ' ' || m.last_name AS member_name, m.email, m.phone, m.membership_date,
       CAST(date_diff('day', m.membership_date, {AS_OF_SQL}) AS INTEGER) AS days_as_member,
       CAST((SELECT count(*) FROM loans l WHERE l.member_id = m.member_id AND lower(l.status) = 'active') AS BIGINT)
         AS active_loans,
       CAST(coalesce((SELECT sum(f.fine_amount) FROM fines f
                      WHERE f.member_id = m.member_id AND lower(f.payment_status) = 'unpaid'), 0)
            AS DECIMAL(20,2)) AS unpaid_fines
FROM members m WHERE lower(m.membership_status) = 'active'
"""

OVERDUE_LOANS_SQL = f"""
SELECT l.loan_id, b.title AS book_title, m.first_name || ' ' || m.last_name AS member_name, m.email, m.phone,
       l.loan_date, l.due_date,
       CAST(date_diff('day', l.due_date, {AS_OF_SQL}) AS INTEGER) AS days_overdue,
       CAST(date_diff('day', l.due_date, {AS_OF_SQL}) AS DECIMAL(20,2)) AS calculated_fine,
       CAST(coalesce(f.fine_amount, 0) AS DECIMAL(20,2)) AS recorded_fine,
       coalesce(f.payment_status, 'Not Recorded') AS payment_status
FROM loans l JOIN books b ON l.book_id = b.book_id JOIN members m ON l.member_id = m.member_id
LEFT JOIN fines f ON f.loan_id = l.loan_id
WHERE lower(l.status) = 'overdue'
ORDER BY days_overdue DESC, l.loan_id, f.fine_id
"""

BOOK_POPULARITY_SQL = """
WITH counts AS (SELECT book_id, count(*) AS n FROM loans GROUP BY book_id)
SELECT b.book_id, b.title, a.first_name || ' ' || a.last_name AS author, c.category_name,
       CAST(coalesce(n.n, 0) AS BIGINT) AS times_borrowed, b.total_copies, b.available_copies,
       CASE WHEN b.total_copies IS NULL OR b.total_copies = 0 THEN NULL
            ELSE sign(coalesce(n.n, 0)) * sign(b.total_copies)
                 * ((200 * coalesce(n.n, 0) + abs(b.total_copies)) // (2 * abs(b.total_copies))) / 100.0
       END AS borrows_per_copy
FROM books b LEFT JOIN counts n ON n.book_id = b.book_id
LEFT JOIN authors a ON b.author_id = a.author_id
LEFT JOIN categories c ON b.category_id = c.category_id
ORDER BY times_borrowed DESC, b.book_id
"""

FINANCIAL_SUMMARY_SQL = """
WITH m AS (
  SELECT strftime(fine_date, '%Y-%m') AS month, count(*) AS total_fines,
         sum(fine_amount) AS total, sum(CASE WHEN lower(payment_status) = 'paid' THEN fine_amount ELSE 0 END) AS paid,
         sum(CASE WHEN lower(payment_status) = 'unpaid' THEN fine_amount ELSE 0 END) AS unpaid,
         sum(CASE WHEN lower(payment_status) = 'waived' THEN fine_amount ELSE 0 END) AS waived
  FROM fines GROUP BY 1)
SELECT month, CAST(total_fines AS BIGINT) AS total_fines, CAST(total AS DECIMAL(20,2)) AS total_fine_amount,
       CAST(paid AS DECIMAL(20,2)) AS collected, CAST(unpaid AS DECIMAL(20,2)) AS pending,
       CAST(waived AS DECIMAL(20,2)) AS waived,
       CASE WHEN total = 0 THEN NULL
            ELSE sign(paid) * sign(total) * ((20000 * abs(CAST(paid * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
                 // (2 * abs(CAST(total * 100 AS HUGEINT)))) / 100.0
       END AS collection_rate_percent
FROM m ORDER BY month DESC
"""

DAILY_ACTIVITY_SQL = f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE loan_date = {AS_OF_SQL}) AS books_issued_today,
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE return_date = {AS_OF_SQL}) AS books_returned_today,
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE lower(status) = 'active') AS currently_active_loans,
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE lower(status) = 'overdue') AS total_overdue,
  (SELECT CAST(count(*) AS BIGINT) FROM members WHERE lower(membership_status) = 'active') AS active_members,
  (SELECT CAST(sum(available_copies) AS BIGINT) FROM books) AS total_available_books,
  (SELECT CAST(count(*) AS BIGINT) FROM reservations WHERE lower(status) = 'pending') AS pending_reservations,
  (SELECT CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(20,2)) FROM fines
    WHERE lower(payment_status) = 'unpaid') AS total_unpaid_fines
"""

MEMBER_CURRENT_LOANS_SQL = "SELECT * FROM loans WHERE member_id = 1 AND lower(status) = 'active'"

TOP_BOOKS_SQL = """
WITH counts AS (SELECT book_id, count(*) AS n FROM loans GROUP BY book_id)
SELECT b.title, a.first_name || ' ' || a.last_name AS author, CAST(coalesce(n.n, 0) AS BIGINT) AS times_borrowed
FROM books b LEFT JOIN counts n ON n.book_id = b.book_id LEFT JOIN authors a ON a.author_id = b.author_id
ORDER BY times_borrowed DESC, b.book_id LIMIT 10
"""

OVERDUE_BOOKS_SQL = f"""
SELECT m.first_name, m.last_name, b.title, l.due_date,
       CAST(date_diff('day', l.due_date, {AS_OF_SQL}) AS INTEGER) AS days_overdue
FROM loans l JOIN members m ON l.member_id = m.member_id JOIN books b ON l.book_id = b.book_id
WHERE lower(l.status) = 'overdue'
"""

MEMBER_ACTIVITY_SQL = """
SELECT m.first_name || ' ' || m.last_name AS member_name,
       CAST(count(l.loan_id) AS BIGINT) AS total_books_borrowed,
       CAST(count(CASE WHEN lower(l.status) = 'overdue' THEN 1 END) AS BIGINT) AS overdue_count,
       CAST(coalesce(sum(f.fine_amount), 0) AS DECIMAL(20,2)) AS total_fines
FROM members m LEFT JOIN loans l ON l.member_id = m.member_id LEFT JOIN fines f ON f.member_id = m.member_id
GROUP BY m.member_id, m.first_name, m.last_name
"""

MEMBER_ACTIVITY_EXACT_SQL = """
SELECT m.member_id, m.first_name || ' ' || m.last_name AS member_name,
       CAST((SELECT count(*) FROM loans l WHERE l.member_id = m.member_id) AS BIGINT) AS total_books_borrowed,
       CAST((SELECT count(*) FROM loans l WHERE l.member_id = m.member_id AND lower(l.status) = 'overdue') AS BIGINT)
         AS overdue_count,
       CAST(coalesce((SELECT sum(fine_amount) FROM fines f WHERE f.member_id = m.member_id), 0) AS DECIMAL(20,2))
         AS total_fines
FROM members m
"""
