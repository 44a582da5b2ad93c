"""Data-quality checks for the declared rules, and completion of new rows.

Spark's Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so each
rule is a job that returns its violations: one row per failing value with the table, the
row's key and the column or rule. Checks read each table once where they can.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import folded, in_domain_or_null
from shelfline.model import (
    EMAIL_PATTERN,
    EMAIL_PATTERN_STRICT,
    ENUM_COLUMNS,
    FOREIGN_KEYS,
    MSG_INVALID_EMAIL,
    MSG_STOCK_ABOVE_TOTAL,
    MSG_STOCK_NEGATIVE,
    PRIMARY_KEYS,
    SCHEMAS,
    TEXT_LIMITS,
    UNIQUE_KEYS,
)

Tables = Mapping[str, DataFrame]

# Declared column defaults, applied to columns a new row does not carry.
TABLE_DEFAULTS = {
    "books": {"total_copies": 1, "available_copies": 1},
    "members": {"membership_status": "Active"},
    "loans": {"status": "Active"},
    "fines": {"payment_status": "Unpaid"},
    "reservations": {"status": "Pending"},
}


def distinct_changes(feed: DataFrame, key: str = "seq") -> DataFrame:
    """A change feed with repeated deliveries removed (rows equal in ``key`` are copies)."""
    return feed.dropDuplicates([key])


def member_inserts(t: Tables) -> DataFrame:
    """New-member rows of the member change feed, each delivery once."""
    feed = t["member_updates"].where(F.lower(F.col("op")) == "insert")
    return distinct_changes(feed)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _explode_failures(df: DataFrame, id_col: Column, checks: list[tuple[str, Column]], table: str) -> DataFrame:
    """One scan, one output row per (row, failing check name)."""
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return df.select(
        F.lit(table).alias("table_name"),
        id_col.alias("row_id"),
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check"),
    )


def check_not_null(t: Tables) -> DataFrame:
    """Change rows that leave a required column empty (empty strings are not null)."""
    loans = distinct_changes(t["loan_updates"])
    members = distinct_changes(t["member_updates"])
    loan_checks = [(c, F.col(c).isNull()) for c in ("book_id", "member_id", "loan_date", "due_date")]
    member_checks = [(c, F.col(c).isNull()) for c in ("first_name", "last_name", "email", "membership_date")]
    member_checks.append(("member_id", (F.lower(F.col("op")) == "update") & F.col("member_id").isNull()))
    return _union_all(
        [
            _explode_failures(loans, F.col("seq"), loan_checks, "loan_updates"),
            _explode_failures(members, F.col("seq"), member_checks, "member_updates"),
        ]
    ).select("table_name", F.col("row_id").alias("seq"), F.col("check").alias("column_name"))


def check_enums(t: Tables) -> DataFrame:
    """Status values outside their domain (case is ignored; padding fails; null passes)."""
    by_table: dict[str, list[str]] = {}
    for (table, column) in ENUM_COLUMNS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        key = PRIMARY_KEYS[table]
        df = t[table]
        if table in ("loan_updates", "member_updates"):
            df = distinct_changes(df)
        values = F.array(
            *[
                F.when(~in_domain_or_null(c, ENUM_COLUMNS[(table, c)]), F.struct(F.lit(c).alias("c"), F.col(c).alias("v")))
                for c in columns
            ]
        )
        frames.append(
            df.select(F.col(key).alias("row_id"), F.explode(F.filter(values, lambda x: x.isNotNull())).alias("bad"))
            .select(F.lit(table).alias("table_name"), "row_id", F.col("bad.c").alias("column_name"), F.col("bad.v").alias("value"))
        )
    return _union_all(frames)


def check_types(t: Tables) -> DataFrame:
    """Text values longer than their declared length, counted in code points as stored."""
    frames = []
    for table, limits in TEXT_LIMITS.items():
        key = PRIMARY_KEYS[table]
        over = F.array(
            *[
                F.when(F.char_length(c) > limit, F.struct(F.lit(c).alias("c"), F.char_length(c).alias("n")))
                for c, limit in limits.items()
            ]
        )
        frames.append(
            t[table]
            .select(F.col(key).alias("row_id"), F.explode(F.filter(over, lambda x: x.isNotNull())).alias("bad"))
            .select(
                F.lit(table).alias("table_name"),
                "row_id",
                F.col("bad.c").alias("column_name"),
                F.col("bad.n").cast("int").alias("length"),
            )
        )
    return _union_all(frames)


def _first_holder(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Smallest id per folded value."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(folded(value_col).alias("__v"))
        .agg(F.min(id_col).alias("__first"))
    )


def check_unique(t: Tables) -> DataFrame:
    """Values clashing on a unique key under case- and accent-blind comparison.

    A row clashes with the smallest id holding an equal value. New member emails clash
    with an existing member's email first, else with an earlier insert of the batch.
    """
    frames = []
    for table, column in UNIQUE_KEYS:
        key = PRIMARY_KEYS[table]
        rows = t[table].select(F.col(key).alias("row_id"), F.col(column).alias("value"))
        first = _first_holder(rows, "row_id", "value")
        clashes = (
            rows.where(F.col("value").isNotNull())
            .join(first, folded("value") == F.col("__v"), "inner")
            .where(F.col("row_id") > F.col("__first"))
        )
        frames.append(
            clashes.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_id", F.col("__first").alias("clash_id")
            )
        )
    inserts = member_inserts(t).select(F.col("seq").alias("row_id"), F.col("email").alias("value")).where(
        F.col("value").isNotNull()
    )
    members = t["members"].select(F.col("member_id").alias("row_id"), F.col("email").alias("value"))
    existing = _first_holder(members, "row_id", "value").withColumnRenamed("__first", "__member")
    earlier = _first_holder(inserts, "row_id", "value").withColumnRenamed("__first", "__seq")
    new_clashes = (
        inserts.join(existing, folded("value") == F.col("__v"), "left")
        .drop("__v")
        .join(earlier, folded("value") == F.col("__v"), "left")
        .select(
            "row_id",
            F.when(F.col("__member").isNotNull(), F.col("__member"))
            .when(F.col("__seq") < F.col("row_id"), F.col("__seq"))
            .alias("clash_id"),
        )
        .where(F.col("clash_id").isNotNull())
    )
    frames.append(
        new_clashes.select(
            F.lit("member_updates").alias("table_name"), F.lit("email").alias("column_name"), "row_id", "clash_id"
        )
    )
    return _union_all(frames)


def row_rules() -> dict[str, tuple[tuple[str, Column], ...]]:
    """The six declared row checks, by table, as (name, predicate)."""
    return {
    "books": (
        ("books_available_nonnegative", F.col("available_copies") >= 0),
        ("books_available_within_total", F.col("available_copies") <= F.col("total_copies")),
    ),
    "loans": (
        ("loans_due_after_loan", F.col("due_date") > F.col("loan_date")),
        ("loans_return_not_before_loan", F.col("return_date").isNull() | (F.col("return_date") >= F.col("loan_date"))),
    ),
    "fines": (
        ("fines_amount_nonnegative", F.col("fine_amount") >= 0),
        ("fines_paid_not_before_fine", F.col("payment_date").isNull() | (F.col("payment_date") >= F.col("fine_date"))),
    ),
    }


def check_row_rules(t: Tables) -> DataFrame:
    """Rows breaking the six declared row checks."""
    frames = []
    for table, rules in row_rules().items():
        failures = [(name, F.coalesce(~rule, F.lit(False))) for name, rule in rules]
        frames.append(_explode_failures(t[table], F.col(PRIMARY_KEYS[table]), failures, table))
    return _union_all(frames).select("table_name", "row_id", F.col("check").alias("rule"))


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    frames = []
    for fk in FOREIGN_KEYS:
        child = t[fk.child].select(F.col(PRIMARY_KEYS[fk.child]).alias("row_id"), F.col(fk.column).alias("ref"))
        parents = t[fk.parent].select(F.col(fk.parent_key).alias("ref"))
        frames.append(
            child.where(F.col("ref").isNotNull())
            .join(parents, "ref", "left_anti")
            .select(
                F.lit(fk.child).alias("table_name"),
                "row_id",
                F.lit(fk.column).alias("column_name"),
                F.col("ref").alias("missing_id"),
            )
        )
    return _union_all(frames)


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime | Column) -> DataFrame:
    """Give new rows the table's columns, filling only columns they do not carry.

    An explicit null stays null, as in SQL, where a default applies only to an omitted
    column. The key is left null until ids are assigned, and ``created_at`` is ``now``.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    key = PRIMARY_KEYS[table]
    defaults = TABLE_DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        name = field.name
        if name in rows.columns and name != key:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        elif name == key:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        elif name == "created_at":
            cols.append(now_col.alias(name))
        elif name in defaults:
            cols.append(F.lit(defaults[name]).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    extra = [c for c in ("seq",) if c in rows.columns]
    return rows.select(*extra, *cols)


def id_base(existing: DataFrame, key: str, order: DataFrame, order_col: str = "seq") -> int:
    """Offset that turns source sequence numbers into new ids above every existing id.

    ``new id = offset + seq`` is unique, increases with ``seq``, exceeds every existing
    key, and is the same on every run; no shuffle or global ranking is needed. Ids are
    not consecutive, which the key does not require.
    """
    top = existing.agg(F.max(key)).first()[0] or 0
    low = order.agg(F.min(order_col)).first()[0]
    low = 1 if low is None else low
    return int(top) - int(low) + 1


def assign_ids(rows: DataFrame, existing: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """New surrogate keys above the existing ones, in source order, repeatable."""
    base = id_base(existing, key, rows, order_col)
    return rows.withColumn(key, (F.lit(base) + F.col(order_col)).cast("long"))


def check_stock_bounds(books: DataFrame) -> DataFrame:
    """Books whose counters break the stock rule, with the rule's message."""
    reason = F.when(F.col("available_copies") < 0, F.lit(MSG_STOCK_NEGATIVE)).when(
        F.col("available_copies") > F.col("total_copies"), F.lit(MSG_STOCK_ABOVE_TOTAL)
    )
    return books.select("book_id", "available_copies", "total_copies", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_member_email(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Accept or reject new members' emails by the email rule; a null email is not this rule's concern."""
    pattern = EMAIL_PATTERN_STRICT if strict else EMAIL_PATTERN
    ok = F.col("email").isNull() | F.col("email").rlike(pattern)
    return rows.select(
        "seq", "email", ok.alias("accepted"), F.when(~ok, F.lit(MSG_INVALID_EMAIL)).alias("reason")
    )



# Reference SQL (DuckDB dialect) for the checks above.
CHECK_NOT_NULL_SQL = """
WITH lu AS (SELECT DISTINCT * FROM loan_updates), mu AS (SELECT DISTINCT * FROM member_updates)
SELECT 'loan_updates' AS table_name, seq, 'book_id' AS column_name FROM lu WHERE book_id IS NULL
UNION ALL SELECT 'loan_updates', seq, 'member_id' FROM lu WHERE member_id IS NULL
UNION ALL SELECT 'loan_updates', seq, 'loan_date' FROM lu WHERE loan_date IS NULL
UNION ALL SELECT 'loan_updates', seq, 'due_date' FROM lu WHERE due_date IS NULL
UNION ALL SELECT 'member_updates', seq, 'first_name' FROM mu WHERE first_name IS NULL
UNION ALL SELECT 'member_updates', seq, 'last_name' FROM mu WHERE last_name IS NULL
UNION ALL SELECT 'member_updates', seq, 'email' FROM mu WHERE email IS NULL
UNION ALL SELECT 'member_updates', seq, 'membership_date' FROM mu WHERE membership_date IS NULL
UNION ALL SELECT 'member_updates', seq, 'member_id' FROM mu WHERE member_id IS NULL AND lower(op) = 'update'
"""

CHECK_ENUMS_SQL = """
SELECT 'members' AS table_name, member_id AS row_id, 'membership_status' AS column_name, membership_status AS value
FROM members WHERE lower(membership_status) NOT IN ('active', 'inactive', 'suspended')
UNION ALL SELECT 'member_status_audit', audit_id, 'old_status', old_status FROM member_status_audit
  WHERE lower(old_status) NOT IN ('active', 'inactive', 'suspended')
UNION ALL SELECT 'member_status_audit', audit_id, 'new_status', new_status FROM member_status_audit
  WHERE lower(new_status) NOT IN ('active', 'inactive', 'suspended')
UNION ALL SELECT 'loans', loan_id, 'status', status FROM loans
  WHERE lower(status) NOT IN ('active', 'returned', 'overdue')
UNION ALL SELECT 'fines', fine_id, 'payment_status', payment_status FROM fines
  WHERE lower(payment_status) NOT IN ('unpaid', 'paid', 'waived')
UNION ALL SELECT 'reservations', reservation_id, 'status', status FROM reservations
  WHERE lower(status) NOT IN ('pending', 'fulfilled', 'cancelled')
UNION ALL SELECT DISTINCT 'loan_updates', seq, 'status', status FROM loan_updates
  WHERE lower(status) NOT IN ('active', 'returned', 'overdue')
UNION ALL SELECT DISTINCT 'member_updates', seq, 'membership_status', membership_status FROM member_updates
  WHERE lower(membership_status) NOT IN ('active', 'inactive', 'suspended')
"""

CHECK_TYPES_SQL = """
SELECT 'authors' AS table_name, author_id AS row_id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length
FROM authors WHERE length(first_name) > 50
UNION ALL SELECT 'authors', author_id, 'last_name', length(last_name) FROM authors WHERE length(last_name) > 50
UNION ALL SELECT 'authors', author_id, 'nationality', length(nationality) FROM authors WHERE length(nationality) > 50
UNION ALL SELECT 'categories', category_id, 'category_name', length(category_name) FROM categories
  WHERE length(category_name) > 50
UNION ALL SELECT 'books', book_id, 'title', length(title) FROM books WHERE length(title) > 200
UNION ALL SELECT 'books', book_id, 'isbn', length(isbn) FROM books WHERE length(isbn) > 13
UNION ALL SELECT 'books', book_id, 'publisher', length(publisher) FROM books WHERE length(publisher) > 100
UNION ALL SELECT 'members', member_id, 'first_name', length(first_name) FROM members WHERE length(first_name) > 50
UNION ALL SELECT 'members', member_id, 'last_name', length(last_name) FROM members WHERE length(last_name) > 50
UNION ALL SELECT 'members', member_id, 'email', length(email) FROM members WHERE length(email) > 100
UNION ALL SELECT 'members', member_id, 'phone', length(phone) FROM members WHERE length(phone) > 15
UNION ALL SELECT 'staff', staff_id, 'first_name', length(first_name) FROM staff WHERE length(first_name) > 50
UNION ALL SELECT 'staff', staff_id, 'last_name', length(last_name) FROM staff WHERE length(last_name) > 50
UNION ALL SELECT 'staff', staff_id, 'email', length(email) FROM staff WHERE length(email) > 100
UNION ALL SELECT 'staff', staff_id, 'phone', length(phone) FROM staff WHERE length(phone) > 15
UNION ALL SELECT 'staff', staff_id, 'position', length(position) FROM staff WHERE length(position) > 50
"""

# Folding for unique keys: accents stripped after decomposition, then case folded.
CHECK_UNIQUE_SQL = """
WITH k AS (
  SELECT 'categories' AS table_name, 'category_name' AS column_name, category_id AS row_id,
         lower(strip_accents(category_name)) AS v FROM categories
  UNION ALL SELECT 'books', 'isbn', book_id, lower(strip_accents(isbn)) FROM books
  UNION ALL SELECT 'members', 'email', member_id, lower(strip_accents(email)) FROM members
  UNION ALL SELECT 'staff', 'email', staff_id, lower(strip_accents(email)) FROM staff),
firsts AS (SELECT table_name, v, min(row_id) AS first_id FROM k WHERE v IS NOT NULL GROUP BY 1, 2),
ins AS (SELECT DISTINCT seq, lower(strip_accents(email)) AS v FROM member_updates
        WHERE lower(op) = 'insert' AND email IS NOT NULL),
ins_first AS (SELECT v, min(seq) AS first_seq FROM ins GROUP BY v),
mem_first AS (SELECT v, first_id FROM firsts WHERE table_name = 'members')
SELECT k.table_name, k.column_name, k.row_id, f.first_id AS clash_id
FROM k JOIN firsts f ON f.table_name = k.table_name AND f.v = k.v WHERE k.row_id > f.first_id
UNION ALL
SELECT 'member_updates', 'email', i.seq,
       CASE WHEN m.first_id IS NOT NULL THEN m.first_id WHEN s.first_seq < i.seq THEN s.first_seq END
FROM ins i LEFT JOIN mem_first m ON m.v = i.v LEFT JOIN ins_first s ON s.v = i.v
WHERE m.first_id IS NOT NULL OR s.first_seq < i.seq
"""

CHECK_ROW_RULES_SQL = """
SELECT 'books' AS table_name, book_id AS row_id, 'books_available_nonnegative' AS rule FROM books
  WHERE available_copies < 0
UNION ALL SELECT 'books', book_id, 'books_available_within_total' FROM books WHERE available_copies > total_copies
UNION ALL SELECT 'loans', loan_id, 'loans_due_after_loan' FROM loans WHERE NOT (due_date > loan_date)
UNION ALL SELECT 'loans', loan_id, 'loans_return_not_before_loan' FROM loans WHERE return_date < loan_date
UNION ALL SELECT 'fines', fine_id, 'fines_amount_nonnegative' FROM fines WHERE fine_amount < 0
UNION ALL SELECT 'fines', fine_id, 'fines_paid_not_before_fine' FROM fines WHERE payment_date < fine_date
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'books' AS table_name, book_id AS row_id, 'author_id' AS column_name, author_id AS missing_id FROM books
  WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors)
UNION ALL SELECT 'books', book_id, 'category_id', category_id FROM books
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'loans', loan_id, 'book_id', book_id FROM loans
  WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
UNION ALL SELECT 'loans', loan_id, 'member_id', member_id FROM loans
  WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
UNION ALL SELECT 'loans', loan_id, 'staff_id', staff_id FROM loans
  WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL SELECT 'fines', fine_id, 'loan_id', loan_id FROM fines
  WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL SELECT 'fines', fine_id, 'member_id', member_id FROM fines
  WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
UNION ALL SELECT 'reservations', reservation_id, 'book_id', book_id FROM reservations
  WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
UNION ALL SELECT 'reservations', reservation_id, 'member_id', member_id FROM reservations
  WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT seq, NULL::BIGINT AS member_id, first_name, last_name, email, phone, address, membership_date,
       membership_status, timezone('UTC', CAST((SELECT max(loan_date) FROM loans) + 1 AS TIMESTAMP)) AS created_at
FROM member_updates WHERE lower(op) = 'insert'
"""

CHECK_STOCK_BOUNDS_SQL = """
SELECT book_id, available_copies, total_copies,
       CASE WHEN available_copies < 0 THEN 'Available copies cannot be negative'
            ELSE 'Available copies cannot exceed total copies' END AS reason
FROM books WHERE available_copies < 0 OR available_copies > total_copies
"""

VALIDATE_MEMBER_EMAIL_SQL = """
SELECT DISTINCT seq, email,
       email IS NULL OR regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}') AS accepted,
       CASE WHEN NOT (email IS NULL OR regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}'))
            THEN 'Invalid email format' END AS reason
FROM member_updates WHERE lower(op) = 'insert'
"""

VALIDATE_MEMBER_EMAIL_STRICT_SQL = VALIDATE_MEMBER_EMAIL_SQL.replace("]+.[A-Za-z]", "]+[.][A-Za-z]")
