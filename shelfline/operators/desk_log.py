"""The whole desk log as one sequence: nine kinds of request, each seeing what earlier ones changed.

Requests touch many tables, but what they can change about each other is narrow, so the log
is settled in three waves instead of one long replay:

1. Members and staff leave with the first request to remove them, whatever else happens.
   That fixes the moment from which they, their loans and their reservations are gone.
2. Given these moments, requests about different books do not affect each other. Issues,
   returns, reservations, cancellations and withdrawals of one book are judged in order, with
   its counters, its waiting reservations and its open loans as the state. Books are
   spread over the cluster; a member with very many loans is spread with them. Rows stream through,
   so a popular book needs memory for its waiting reservations and its answered loans only.
3. With the withdrawn books known, fines are settled by the first valid request for each.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import keyword, status_in, status_is, utc_date
from shelfline.model import MSG_BOOK_ON_LOAN, MSG_STOCK_ABOVE_TOTAL, SCHEMAS
from shelfline.operators.circulation import LOAN_DAYS
from shelfline.operators.desk import first_reason
from shelfline.operators.transitions import largest

ABOUT_BOOKS, ABOUT_FINES = ("issue", "return", "reserve", "cancel", "withdraw"), ("pay", "waive")
BOOK, OPEN_LOANS, WAITING, REQUEST = range(4)
GONE = "gone"

EVENT_COLUMNS = ("request_id", "kind", "at", "day", "book_id", "subject", "frees_copy", "is_open", "leaves", "static", "unknown", "member_id", "staff_id")
VERDICT_SCHEMA = "request_id long, verdict string, shelved boolean, reservation_id long, reserve_request_id long"


@dataclass
class AcceptedChanges:
    """What accepted requests changed, with the day of each change."""

    issued: DataFrame  # book_id, member_id, day
    returned: DataFrame  # loan_id, returned_on
    shelf: DataFrame  # book_id, day, copies: copies put on the shelf or taken from it
    settled: DataFrame  # fine_id, settled_on, settled_as
    closed: DataFrame  # member_id, closed_on
    withdrawn: DataFrame  # book_id, withdrawn_on


@dataclass
class DeskLogResult:
    answers: DataFrame  # request_id, kind, accepted, reason
    tables: dict[str, DataFrame]  # books, members, staff, loans, fines and reservations after the log
    routed: DataFrame  # per returned copy that went to a reservation: the return and the reservation
    changes: AcceptedChanges


@dataclass
class BookState:
    """One book while its requests are judged. Moments are pairs of time and request id."""

    available: int | None = None
    total: int | None = None
    withdrawn: bool = False
    open_loans: Counter = field(default_factory=Counter)  # by the moment their member leaves, if any
    stored: deque = field(default_factory=deque)  # waiting reservations: (date, id, member leaves)
    added: deque = field(default_factory=deque)
    settled: set = field(default_factory=set)  # stored reservations fulfilled or cancelled here
    returned: set = field(default_factory=set)

    def judge(self, now: tuple, row: dict) -> tuple:
        """``verdict, shelved, reservation_id, reserve_request_id`` of a request; no verdict if accepted."""
        if self.withdrawn:
            return GONE, False, None, None
        return getattr(self, f"_{row['kind']}")(now, row)

    def _issue(self, now: tuple, row: dict) -> tuple:
        if (self.available or 0) <= 0:
            return "no copy available", False, None, None
        self.available -= 1
        self.open_loans[row["leaves"]] += 1
        return None, False, None, None

    def _return(self, now: tuple, row: dict) -> tuple:
        if row["subject"] in self.returned:
            return "already returned", False, None, None
        shelved, reservation, request = False, None, None
        if row["frees_copy"]:
            queue = self._oldest(now)
            if queue is self.stored:
                reservation = queue.popleft()[1]
                self.settled.add(reservation)
            elif queue is self.added:
                request = queue.popleft()[1]
            elif None not in (self.available, self.total) and self.available >= self.total:
                return MSG_STOCK_ABOVE_TOTAL, False, None, None
            else:
                shelved = True
                self.available = None if self.available is None else self.available + 1
        self.returned.add(row["subject"])
        if row["is_open"]:
            self.open_loans[row["leaves"]] -= 1
        return None, shelved, reservation, request

    def _oldest(self, now: tuple) -> deque | None:
        """The queue whose first reservation is served next; stored ones go before new ones of the same day."""
        for queue in (self.stored, self.added):
            while queue and ((queue is self.stored and queue[0][1] in self.settled) or (queue[0][2] or now) < now):
                queue.popleft()
        if self.stored and (not self.added or self.stored[0][0] <= self.added[0][0]):
            return self.stored
        return self.added if self.added else None

    def _reserve(self, now: tuple, row: dict) -> tuple:
        if (self.available or 0) > 0:
            return "copies available", False, None, None
        self.added.append((row["day"], row["number"], row["leaves"]))
        return None, False, None, None

    def _cancel(self, now: tuple, row: dict) -> tuple:
        if row["subject"] in self.settled:
            return "not pending", False, None, None
        self.settled.add(row["subject"])
        return None, False, None, None

    def _withdraw(self, now: tuple, row: dict) -> tuple:
        if any(n > 0 and (leaves is None or leaves > now) for leaves, n in self.open_loans.items()):
            return MSG_BOOK_ON_LOAN, False, None, None
        self.withdrawn = True
        return None, False, None, None


def judge_books(batches):
    """Run the requests of each book in order; rows come sorted by book, phase and moment."""
    import pyarrow as pa

    book_id, book = None, BookState()
    for batch in batches:
        verdicts = []
        for row in batch.to_pylist():
            if row["book_id"] != book_id:
                book_id, book = row["book_id"], BookState()
            row["leaves"] = None if row["leaves_at"] is None else (row["leaves_at"], row["leaves_id"])
            if row["phase"] == BOOK:
                book.available, book.total = row["available"], row["total"]
            elif row["phase"] == OPEN_LOANS:
                book.open_loans[row["leaves"]] += row["number"]
            elif row["phase"] == WAITING:
                book.stored.append((row["at"], row["number"], row["leaves"]))
            else:
                verdicts.append((row["number"], *book.judge((row["at"], row["number"]), row)))
        types = (pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64())
        names = ("request_id", "verdict", "shelved", "reservation_id", "reserve_request_id")
        yield pa.RecordBatch.from_arrays([pa.array([v[k] for v in verdicts], t) for k, t in enumerate(types)], names)


def _leavers(requests: DataFrame, kind: str, key: str, table: DataFrame) -> DataFrame:
    """``key, left_at``: the first request to remove each known member or staff."""
    asked = requests.where((F.col("kind") == kind) & F.col(key).isNotNull())
    return asked.join(table.select(key), key, "left_semi").groupBy(key).agg(F.min("at").alias("left_at"))


def _known(table: DataFrame, key: str, left: DataFrame, prefix: str) -> DataFrame:
    return table.select(key).join(left, key, "left").select(
        key, F.lit(True).alias(f"{prefix}_known"), F.col("left_at").alias(f"{prefix}_left")
    )


def _asked_loans(requests: DataFrame, loans: DataFrame, fines: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The stored loans that decide requests: returned ones, those of ``fines``, and open ones of books to withdraw.

    The whole table is read once here, and the steps that look up loans read this part of it.
    """
    named = requests.where("kind = 'return'").select("loan_id").unionByName(fines.select("loan_id")).dropna().distinct()
    books = requests.where("kind = 'withdraw'").select("book_id").dropna().distinct()
    found = (
        loans.select("loan_id", "book_id", "member_id", "status", "return_date")
        .join(keep(books, "books_to_withdraw").withColumn("may_go", F.lit(True)), "book_id", "left")
        .join(keep(named, "named_loans").withColumn("named", F.lit(True)), "loan_id", "left")
    )
    is_open = status_in("status", ("Active", "Overdue"))
    return keep(found.where(F.col("named") | (F.col("may_go") & is_open)).drop("may_go", "named"), "asked_loans")


def _book_events(requests: DataFrame, t: Mapping[str, DataFrame], loans: DataFrame, closed: DataFrame, retired: DataFrame) -> DataFrame:
    """Requests about a book, with the reason that refuses them whatever happened to the book."""
    books = t["books"].select("book_id", F.lit(True).alias("book_known"))
    at = F.col("at")
    nothing = {"subject": F.lit(None).cast("long"), "frees_copy": F.lit(False), "is_open": F.lit(False)}

    asked = (
        requests.where(F.col("kind").isin("issue", "reserve"))
        .join(books, "book_id", "left")
        .join(_known(t["members"], "member_id", closed, "member"), "member_id", "left")
        .join(_known(t["staff"], "staff_id", retired, "staff"), "staff_id", "left")
    )
    no_staff = F.col("staff_id").isNotNull() & (F.col("staff_known").isNull() | (F.col("staff_left") < at))
    asked = asked.withColumns(
        nothing
        | {
            "leaves": F.col("member_left"),
            "unknown": F.lit("unknown book"),
            "static": first_reason(
                ("missing id", F.col("book_id").isNull() | F.col("member_id").isNull()),
                ("unknown book", F.col("book_known").isNull()),
                ("unknown member", F.col("member_known").isNull() | (F.col("member_left") < at)),
                ("unknown staff", (F.col("kind") == "issue") & no_staff),
            ),
        }
    )

    leaving = closed.withColumnRenamed("left_at", "leaves")
    status = F.col("status")
    stored = loans.withColumn("known", F.lit(True))
    returns = requests.where("kind = 'return'").drop("book_id", "member_id").join(stored, "loan_id", "left").join(leaving, "member_id", "left")
    returns = returns.withColumns(
        {
            "subject": F.col("loan_id"),
            "frees_copy": status.isNotNull(),
            "is_open": status_in("status", ("Active", "Overdue")),
            "unknown": F.lit("unknown loan"),
            "static": first_reason(
                ("missing id", F.col("loan_id").isNull()),
                ("unknown loan", F.col("known").isNull() | (F.col("leaves") < at)),
                ("already returned", F.col("return_date").isNotNull() | status_is("status", "Returned")),
            ),
        }
    )

    held = t["reservations"].select("reservation_id", "book_id", "member_id", "status", F.lit(True).alias("known"))
    cancels = requests.where("kind = 'cancel'").drop("book_id", "member_id").join(held, "reservation_id", "left").join(leaving, "member_id", "left")
    cancels = cancels.withColumns(
        nothing
        | {
            "subject": F.col("reservation_id"),
            "unknown": F.lit("unknown reservation"),
            "static": first_reason(
                ("missing id", F.col("reservation_id").isNull()),
                ("unknown reservation", F.col("known").isNull() | (F.col("leaves") < at)),
                ("not pending", ~status_is("status", "Pending")),
            ),
        }
    )

    withdrawals = requests.where("kind = 'withdraw'").join(books, "book_id", "left")
    withdrawals = withdrawals.withColumns(
        nothing
        | {
            "leaves": F.lit(None).cast(dict(closed.dtypes)["left_at"]),
            "unknown": F.lit("unknown book"),
            "static": first_reason(("missing id", F.col("book_id").isNull()), ("unknown book", F.col("book_known").isNull())),
        }
    )
    parts = [part.select(*EVENT_COLUMNS) for part in (asked, returns, cancels, withdrawals)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _judge(events: DataFrame, t: Mapping[str, DataFrame], loans: DataFrame, closed: DataFrame) -> DataFrame:
    """What became of the requests that depend on their book's earlier ones."""
    open_events = events.where("static is null")
    leaving = closed.withColumnRenamed("left_at", "leaves")

    def of_books(table: DataFrame, which: Column) -> DataFrame:
        return table.join(open_events.where(which).select("book_id").distinct(), "book_id", "left_semi")

    def rows(df: DataFrame, phase: int, at: Column, number: str, **others: Column) -> DataFrame:
        columns = {
            "kind": F.lit(None).cast("string"),
            "day": F.lit(None).cast("int"),
            "subject": F.lit(None).cast("long"),
            "frees_copy": F.lit(False),
            "is_open": F.lit(False),
            "available": F.lit(None).cast("int"),
            "total": F.lit(None).cast("int"),
            "leaves_at": F.lit(None).cast("long"),
            "leaves_id": F.lit(None).cast("long"),
        } | others
        return df.select(
            "book_id", F.lit(phase).alias("phase"), at.cast("long").alias("at"), F.col(number).cast("long").alias("number"),
            *(c.alias(name) for name, c in columns.items()),
        )

    leaves = {"leaves_at": F.unix_micros("leaves.requested_at"), "leaves_id": F.col("leaves.request_id")}
    books = of_books(t["books"], F.lit(True))
    open_loans = of_books(loans.where(status_in("status", ("Active", "Overdue"))), F.col("kind") == "withdraw")
    open_loans = open_loans.join(leaving, "member_id", "left").groupBy("book_id", "leaves").agg(F.count("*").alias("n"))
    waiting = of_books(t["reservations"].where(status_is("status", "Pending")), F.col("frees_copy")).join(leaving, "member_id", "left")
    same = {name: F.col(name) for name in ("kind", "subject", "frees_copy", "is_open")}
    everything = (
        rows(books, BOOK, F.lit(0), "book_id", available=F.col("available_copies"), total=F.col("total_copies"))
        .unionByName(rows(open_loans, OPEN_LOANS, F.lit(0), "n", **leaves))
        .unionByName(rows(waiting, WAITING, F.unix_date("reservation_date"), "reservation_id", **leaves))
        .unionByName(rows(open_events, REQUEST, F.unix_micros("at.requested_at"), "request_id", day=F.unix_date("day"), **same, **leaves))
    )
    in_order = everything.repartition("book_id").sortWithinPartitions("book_id", "phase", "at", "number")
    return in_order.mapInArrow(judge_books, VERDICT_SCHEMA)


def _fines_asked(requests: DataFrame, fines: DataFrame) -> DataFrame:
    """Requests to pay or waive a fine, with what is stored of it."""
    stored = fines.select("fine_id", "loan_id", "member_id", "payment_status", "fine_date", F.lit(True).alias("known"))
    return requests.where(F.col("kind").isin(*ABOUT_FINES)).select("request_id", "kind", "at", "day", "fine_id").join(stored, "fine_id", "left")


def _settle(
    fines_asked: DataFrame, loans: DataFrame, closed: DataFrame, withdrawn: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Requests to pay or waive a fine: the first valid one settles it, if it has not gone with its loan or member."""
    borrowers = closed.select(F.col("member_id").alias("borrower_id"), F.col("left_at").alias("borrower_left"))
    asked = (
        fines_asked.join(loans.select("loan_id", "book_id", F.col("member_id").alias("borrower_id")), "loan_id", "left")
        .join(closed, "member_id", "left")
        .join(borrowers, "borrower_id", "left")
        .join(withdrawn, "book_id", "left")
    )
    gone = F.least("left_at", "borrower_left", "withdrawn_at") < F.col("at")
    checked = asked.select(
        "request_id", "kind", "at", "day", "fine_id",
        first_reason(
            ("missing id", F.col("fine_id").isNull()),
            ("unknown fine", F.col("known").isNull() | gone),
            ("not unpaid", ~status_is("payment_status", "Unpaid")),
            ("payment before fine", (F.col("kind") == "pay") & (F.col("day") < F.col("fine_date"))),
        ).alias("static"),
    )
    checked = keep(checked, "checked_fines")
    first = checked.where("static is null").groupBy("fine_id").agg(F.min("at").alias("settled_at"))
    late = F.coalesce(F.col("at") > F.col("settled_at"), F.lit(False)) & F.coalesce(~F.col("static").isin("missing id", "unknown fine"), F.lit(True))
    return checked.join(first, "fine_id", "left").select(
        "request_id", "kind", "day", "fine_id", F.when(late, F.lit("not unpaid")).otherwise(F.col("static")).alias("reason")
    )


def process_desk_log(
    desk_requests: DataFrame,
    tables: Mapping[str, DataFrame],
    keep: Callable[[DataFrame, str], DataFrame],
    loan_days: int = LOAN_DAYS,
) -> DeskLogResult:
    """Work through all requests in order of ``requested_at``, then ``request_id``.

    ``tables`` holds books, members, staff, loans, fines and reservations. Repeated deliveries
    count once. ``keep(df, name)`` stores frames that several outputs read. New loans and
    reservations are numbered like those of the single jobs: the largest stored id plus the request id.
    """
    t = tables
    requests = desk_requests.dropDuplicates(["request_id"]).withColumns(
        {"kind": keyword("kind"), "day": utc_date("requested_at"), "at": F.struct("requested_at", "request_id")}
    ).drop("note", "received_at")
    requests = keep(requests, "requests")
    closed = keep(_leavers(requests, "close", "member_id", t["members"]), "closed")
    retired = keep(_leavers(requests, "retire", "staff_id", t["staff"]), "retired")

    fines_asked = keep(_fines_asked(requests, t["fines"]), "fines_asked")
    loans = _asked_loans(requests, t["loans"], fines_asked, keep)

    events = keep(_book_events(requests, t, loans, closed, retired), "events")
    judged = keep(events.join(_judge(events, t, loans, closed), "request_id", "left"), "judged")
    accepted_events = F.col("static").isNull() & F.col("verdict").isNull()
    withdrawn = keep(judged.where((F.col("kind") == "withdraw") & accepted_events).select("book_id", F.col("at").alias("withdrawn_at")), "withdrawn")
    book_gone = (F.col("withdrawn_at") < F.col("at")) & ~F.col("static").eqNullSafe("missing id")
    about_books = keep(
        judged.join(withdrawn, "book_id", "left").withColumn(
            "reason", F.when(book_gone, F.col("unknown")).otherwise(F.coalesce("static", "verdict"))
        ),
        "about_books",
    )
    about_fines = keep(_settle(fines_asked, loans, closed, withdrawn, keep), "about_fines")

    kind, at = F.col("kind"), F.col("at")
    others = (
        requests.where(~F.coalesce(kind.isin(*ABOUT_BOOKS, *ABOUT_FINES), F.lit(False)))
        .join(closed.withColumnRenamed("left_at", "closed_at"), "member_id", "left")
        .join(retired.withColumnRenamed("left_at", "retired_at"), "staff_id", "left")
    )
    no_member = first_reason(("missing id", F.col("member_id").isNull()), ("unknown member", ~F.col("closed_at").eqNullSafe(at)))
    no_staff = first_reason(("missing id", F.col("staff_id").isNull()), ("unknown staff", ~F.col("retired_at").eqNullSafe(at)))
    reason = F.when(kind == "close", no_member).when(kind == "retire", no_staff).otherwise(F.lit("unknown kind"))
    answers = (
        about_books.select("request_id", "kind", "reason")
        .unionByName(about_fines.select("request_id", "kind", "reason"))
        .unionByName(others.select("request_id", "kind", reason.alias("reason")))
        .select("request_id", "kind", F.col("reason").isNull().alias("accepted"), "reason")
    )
    done, settled = about_books.where("reason is null"), about_fines.where("reason is null")
    return DeskLogResult(
        answers,
        _new_tables(t, done, settled, closed, retired, withdrawn, loan_days),
        _routed(requests, t, done),
        _changes(done, settled, closed, withdrawn),
    )


def refusals(answers: DataFrame) -> DataFrame:
    """``table_name, request_id, reasons`` of the requests that were not accepted."""
    return answers.where("not accepted").select(F.lit("desk_requests").alias("table_name"), "request_id", F.array("reason").alias("reasons"))


def _changes(done: DataFrame, settled: DataFrame, closed: DataFrame, withdrawn: DataFrame) -> AcceptedChanges:
    issued = F.col("kind") == "issue"
    return AcceptedChanges(
        done.where(issued).select("request_id", "book_id", "day", "member_id"),
        done.where("kind = 'return'").select(F.col("subject").alias("loan_id"), F.col("day").alias("returned_on")),
        done.where(issued | F.col("shelved")).select("book_id", "day", F.when(issued, -1).otherwise(1).alias("copies")),
        settled.select("fine_id", F.col("day").alias("settled_on"), F.when(F.col("kind") == "pay", "Paid").otherwise("Waived").alias("settled_as")),
        closed.select("member_id", utc_date("left_at.requested_at").alias("closed_on")),
        withdrawn.select("book_id", utc_date("withdrawn_at.requested_at").alias("withdrawn_on")),
    )


def _routed(requests: DataFrame, t: Mapping[str, DataFrame], done: DataFrame) -> DataFrame:
    """Returns whose copy went to a reservation, which is either stored or made by a request of the log."""
    returns = done.where("kind = 'return'").select("request_id", "book_id", "reservation_id", "reserve_request_id", F.col("at.requested_at").alias("ready_at"))
    stored = returns.where("reservation_id is not null").join(t["reservations"].select("reservation_id", "member_id", "reservation_date"), "reservation_id")
    asked = requests.select(F.col("request_id").alias("reserve_request_id"), "member_id", F.col("day").alias("reservation_date"))
    return stored.unionByName(returns.where("reserve_request_id is not null").join(asked, "reserve_request_id"))


def _new_tables(
    t: Mapping[str, DataFrame], done: DataFrame, settled: DataFrame,
    closed: DataFrame, retired: DataFrame, withdrawn: DataFrame, loan_days: int,
) -> dict[str, DataFrame]:
    """The tables after all accepted requests, without anything that went with a member, staff or book."""
    members, staff, books = closed.select("member_id"), retired.select("staff_id"), withdrawn.select("book_id")

    def columns(table: str, **changed: Column) -> list[Column]:
        return [changed.get(f.name, F.col(f.name)).alias(f.name) for f in SCHEMAS[table].fields]

    def without_leavers(df: DataFrame) -> DataFrame:
        return df.join(members, "member_id", "left_anti").join(books, "book_id", "left_anti")

    base = {"loan_id": largest(t["loans"], "loan_id"), "reservation_id": largest(t["reservations"], "reservation_id")}

    moved = done.groupBy("book_id").agg((F.count_if("shelved") - F.count_if(F.col("kind") == "issue")).cast("int").alias("moved"))
    shelf = t["books"].join(books, "book_id", "left_anti").join(moved, "book_id", "left")
    new_books = shelf.select(*columns("books", available_copies=F.col("available_copies") + F.coalesce("moved", F.lit(0))))

    created_at = F.col("at.requested_at")
    issued = done.where("kind = 'issue'").select(
        *columns(
            "loans",
            loan_id=F.lit(base["loan_id"]) + F.col("request_id"),
            loan_date=F.col("day"),
            due_date=F.date_add("day", loan_days),
            return_date=F.lit(None).cast("date"),
            created_at=created_at,
            status=F.lit("Active"),
        )
    )
    returned = done.where("kind = 'return'").select(F.col("subject").alias("loan_id"), F.col("day").alias("returned_on"))
    unlinked = staff.withColumn("retired", F.lit(True))
    back = F.col("returned_on").isNotNull()
    new_loans = (
        without_leavers(t["loans"].join(returned, "loan_id", "left").unionByName(issued, allowMissingColumns=True))
        .join(unlinked, "staff_id", "left")
        .select(
            *columns(
                "loans",
                staff_id=F.when(F.col("retired").isNull(), F.col("staff_id")),
                return_date=F.coalesce("returned_on", "return_date"),
                status=F.when(back, F.lit("Returned")).otherwise(F.col("status")),
            )
        )
    )

    with_member, with_book = members.withColumn("closed", F.lit(True)), books.withColumn("withdrawn", F.lit(True))
    lost = t["loans"].join(with_member, "member_id", "left").join(with_book, "book_id", "left").where("closed or withdrawn").select("loan_id")
    payments = settled.select("fine_id", F.col("kind").alias("how"), "day")
    new_fines = (
        t["fines"].join(members, "member_id", "left_anti").join(lost, "loan_id", "left_anti").join(payments, "fine_id", "left").select(
            *columns(
                "fines",
                payment_status=F.when(F.col("how") == "pay", F.lit("Paid")).when(F.col("how") == "waive", F.lit("Waived")).otherwise(F.col("payment_status")),
                payment_date=F.when(F.col("how") == "pay", F.col("day")).when(F.col("how").isNull(), F.col("payment_date")),
            )
        )
    )

    cancels = F.col("kind") == "cancel"
    ended = done.where(cancels | F.col("reservation_id").isNotNull()).select(
        F.when(cancels, F.col("subject")).otherwise(F.col("reservation_id")).alias("reservation_id"),
        F.when(cancels, F.lit("Cancelled")).otherwise(F.lit("Fulfilled")).alias("now"),
    )
    served = done.where("reserve_request_id is not null").select(F.col("reserve_request_id").alias("request_id"), F.lit("Fulfilled").alias("now"))
    reserved = done.where("kind = 'reserve'").join(served, "request_id", "left").select(
        *columns(
            "reservations",
            reservation_id=F.lit(base["reservation_id"]) + F.col("request_id"),
            reservation_date=F.col("day"),
            status=F.coalesce("now", F.lit("Pending")),
            created_at=created_at,
        )
    )
    kept = t["reservations"].join(ended, "reservation_id", "left").select(
        *columns("reservations", status=F.coalesce("now", "status"))
    )
    return {
        "books": new_books,
        "members": t["members"].join(members, "member_id", "left_anti").select(*columns("members")),
        "staff": t["staff"].join(staff, "staff_id", "left_anti").select(*columns("staff")),
        "loans": new_loans,
        "fines": new_fines,
        "reservations": without_leavers(kept.unionByName(reserved)).select(*columns("reservations")),
    }
