"""Declared data model of the lending library: schemas, domains, limits and keys.

Every table is read with an explicit schema (nothing is inferred). Keys are 64-bit,
money is ``decimal(10,2)`` and timestamps are UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
# Sums of money are widened so that aggregates over large tables cannot overflow.
MONEY_SUM = DecimalType(20, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_LOAN_COLUMNS = (
    ("loan_id", LongType()),
    ("book_id", LongType()),
    ("member_id", LongType()),
    ("staff_id", LongType()),
    ("loan_date", DateType()),
    ("due_date", DateType()),
    ("return_date", DateType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)

_MEMBER_VALUE_COLUMNS = (
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("membership_date", DateType()),
    ("membership_status", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "categories": _schema(
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("description", StringType()),
        ("created_at", TimestampType()),
    ),
    "authors": _schema(
        ("author_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("birth_year", IntegerType()),
        ("nationality", StringType()),
        ("created_at", TimestampType()),
    ),
    "books": _schema(
        ("book_id", LongType()),
        ("title", StringType()),
        ("isbn", StringType()),
        ("author_id", LongType()),
        ("category_id", LongType()),
        ("publication_year", IntegerType()),
        ("publisher", StringType()),
        ("total_copies", IntegerType()),
        ("available_copies", IntegerType()),
        ("price", MONEY),
        ("created_at", TimestampType()),
    ),
    "members": _schema(
        ("member_id", LongType()),
        *_MEMBER_VALUE_COLUMNS,
        ("created_at", TimestampType()),
    ),
    "staff": _schema(
        ("staff_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("position", StringType()),
        ("hire_date", DateType()),
        ("salary", MONEY),
        ("created_at", TimestampType()),
    ),
    "loans": _schema(*_LOAN_COLUMNS),
    "fines": _schema(
        ("fine_id", LongType()),
        ("loan_id", LongType()),
        ("member_id", LongType()),
        ("fine_amount", MONEY),
        ("fine_date", DateType()),
        ("payment_status", StringType()),
        ("payment_date", DateType()),
        ("created_at", TimestampType()),
    ),
    "reservations": _schema(
        ("reservation_id", LongType()),
        ("book_id", LongType()),
        ("member_id", LongType()),
        ("reservation_date", DateType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
    ),
    "member_status_audit": _schema(
        ("audit_id", LongType()),
        ("member_id", LongType()),
        ("old_status", StringType()),
        ("new_status", StringType()),
        ("changed_at", TimestampType()),
    ),
    # Change feeds: a source sequence number, the full new row image, and two clocks.
    "loan_updates": _schema(
        ("seq", LongType()),
        *_LOAN_COLUMNS,
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
    "member_updates": _schema(
        ("seq", LongType()),
        ("op", StringType()),
        ("member_id", LongType()),
        *_MEMBER_VALUE_COLUMNS,
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
    "book_updates": _schema(
        ("seq", LongType()),
        ("batch_id", LongType()),
        ("op", StringType()),
        ("book_id", LongType()),
        ("title", StringType()),
        ("isbn", StringType()),
        ("author_id", LongType()),
        ("category_id", LongType()),
        ("publication_year", IntegerType()),
        ("publisher", StringType()),
        ("total_copies", IntegerType()),
        ("available_copies", IntegerType()),
        ("price", MONEY),
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
    "new_staff": _schema(
        ("seq", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("position", StringType()),
        ("hire_date", DateType()),
        ("salary", MONEY),
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
    "desk_requests": _schema(
        ("request_id", LongType()),
        ("kind", StringType()),
        ("book_id", LongType()),
        ("member_id", LongType()),
        ("staff_id", LongType()),
        ("loan_id", LongType()),
        ("fine_id", LongType()),
        ("reservation_id", LongType()),
        ("requested_at", TimestampType()),
        ("received_at", TimestampType()),
        ("note", StringType()),
    ),
    "pickups": _schema(
        ("pickup_id", LongType()),
        ("reservation_id", LongType()),
        ("reserve_request_id", LongType()),
        ("member_id", LongType()),
        ("staff_id", LongType()),
        ("picked_up_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
}

# The nine stored tables; the others are feeds of changes.
STORED_TABLES = (
    "categories",
    "authors",
    "books",
    "members",
    "staff",
    "loans",
    "fines",
    "reservations",
    "member_status_audit",
)
FEEDS = ("loan_updates", "member_updates", "desk_requests")

PRIMARY_KEYS = {
    "categories": "category_id",
    "authors": "author_id",
    "books": "book_id",
    "members": "member_id",
    "staff": "staff_id",
    "loans": "loan_id",
    "fines": "fine_id",
    "reservations": "reservation_id",
    "member_status_audit": "audit_id",
    "loan_updates": "seq",
    "member_updates": "seq",
    "desk_requests": "request_id",
}

# Enumerated status domains, in their declared spelling.
MEMBER_STATUSES = ("Active", "Inactive", "Suspended")
LOAN_STATUSES = ("Active", "Returned", "Overdue")
PAYMENT_STATUSES = ("Unpaid", "Paid", "Waived")
RESERVATION_STATUSES = ("Pending", "Fulfilled", "Cancelled")

# (table, column) -> domain of allowed values.
ENUM_COLUMNS = {
    ("members", "membership_status"): MEMBER_STATUSES,
    ("member_status_audit", "old_status"): MEMBER_STATUSES,
    ("member_status_audit", "new_status"): MEMBER_STATUSES,
    ("loans", "status"): LOAN_STATUSES,
    ("fines", "payment_status"): PAYMENT_STATUSES,
    ("reservations", "status"): RESERVATION_STATUSES,
    ("loan_updates", "status"): LOAN_STATUSES,
    ("member_updates", "membership_status"): MEMBER_STATUSES,
}

# Declared text lengths (VARCHAR sizes) in characters.
TEXT_LIMITS = {
    "authors": {"first_name": 50, "last_name": 50, "nationality": 50},
    "categories": {"category_name": 50},
    "books": {"title": 200, "isbn": 13, "publisher": 100},
    "members": {"first_name": 50, "last_name": 50, "email": 100, "phone": 15},
    "staff": {"first_name": 50, "last_name": 50, "email": 100, "phone": 15, "position": 50},
}

# Columns declared NOT NULL, besides the primary key.
REQUIRED_COLUMNS = {
    "authors": ("first_name", "last_name"),
    "categories": ("category_name",),
    "books": ("title", "isbn"),
    "members": ("first_name", "last_name", "email", "membership_date"),
    "staff": ("first_name", "last_name", "email", "hire_date"),
    "loans": ("book_id", "member_id", "loan_date", "due_date"),
    "fines": ("loan_id", "member_id", "fine_amount", "fine_date"),
    "reservations": ("book_id", "member_id", "reservation_date"),
    "member_status_audit": ("member_id",),
}

# Unique keys other than primary keys.
UNIQUE_KEYS = (
    ("categories", "category_name"),
    ("books", "isbn"),
    ("members", "email"),
    ("staff", "email"),
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str  # "cascade" or "set null"


FOREIGN_KEYS = (
    ForeignKey("books", "author_id", "authors", "author_id", "set null"),
    ForeignKey("books", "category_id", "categories", "category_id", "set null"),
    ForeignKey("loans", "book_id", "books", "book_id", "cascade"),
    ForeignKey("loans", "member_id", "members", "member_id", "cascade"),
    ForeignKey("loans", "staff_id", "staff", "staff_id", "set null"),
    ForeignKey("fines", "loan_id", "loans", "loan_id", "cascade"),
    ForeignKey("fines", "member_id", "members", "member_id", "cascade"),
    ForeignKey("reservations", "book_id", "books", "book_id", "cascade"),
    ForeignKey("reservations", "member_id", "members", "member_id", "cascade"),
)

# Messages raised by the change rules, kept verbatim as rejection reasons.
MSG_BOOK_ON_LOAN = "Cannot delete book: Active loans exist for this book"
MSG_INVALID_EMAIL = "Invalid email format"
MSG_STOCK_NEGATIVE = "Available copies cannot be negative"
MSG_STOCK_ABOVE_TOTAL = "Available copies cannot exceed total copies"

# Email rules for new members. The stored rule writes its dot unescaped inside a string
# literal, so that position matches any character; the strict rule needs a real dot.
# Both must match the whole value: ``\z`` anchors at the very end, where ``$`` would also
# accept a trailing newline.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}\z"
EMAIL_PATTERN_STRICT = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Fine accrued per day late.
DAILY_RATE = "1.00"
