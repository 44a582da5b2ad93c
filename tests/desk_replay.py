"""A plain replay of the desk log, one request at a time over dictionaries, for tests."""

from __future__ import annotations

import datetime as dt


def _is(value, name):
    return value is not None and value.lower() == name


def replay(requests, t, loan_days=14, routes=None):
    """``t`` maps table names to lists of row dictionaries. Returns the answers and the changed tables.

    ``routes``, if given, receives the reservation that each returned copy went to.
    """
    books, members, staff, loans, fines, held = (
        {r[key]: dict(r) for r in t[name]}
        for name, key in (("books", "book_id"), ("members", "member_id"), ("staff", "staff_id"), ("loans", "loan_id"), ("fines", "fine_id"), ("reservations", "reservation_id"))
    )
    new_loans, new_held, answers = {}, {}, {}
    base = {"loan": max(loans, default=0), "reservation": max(held, default=0)}

    def drop(table, which):
        for key in [k for k, r in table.items() if which(r)]:
            del table[key]

    def issue(r, day):
        if r["book_id"] is None or r["member_id"] is None:
            return "missing id"
        if r["book_id"] not in books:
            return "unknown book"
        if r["member_id"] not in members:
            return "unknown member"
        if r["staff_id"] is not None and r["staff_id"] not in staff:
            return "unknown staff"
        book = books[r["book_id"]]
        if (book["available_copies"] or 0) <= 0:
            return "no copy available"
        book["available_copies"] -= 1
        key = base["loan"] + r["request_id"]
        new_loans[key] = {
            "loan_id": key, "book_id": r["book_id"], "member_id": r["member_id"], "staff_id": r["staff_id"], "loan_date": day,
            "due_date": day + dt.timedelta(loan_days), "return_date": None, "status": "Active", "created_at": r["requested_at"],
        }

    def take_back(r, day):
        if r["loan_id"] is None:
            return "missing id"
        loan = loans.get(r["loan_id"])
        if loan is None:
            return "unknown loan"
        if loan["return_date"] is not None or _is(loan["status"], "returned"):
            return "already returned"
        if loan["status"] is not None:
            waiting = [(x["reservation_date"], 0, k, x) for k, x in held.items() if x["book_id"] == loan["book_id"] and _is(x["status"], "pending")]
            waiting += [(x["reservation_date"], 1, i, x) for i, x in enumerate(new_held.values()) if x["book_id"] == loan["book_id"] and x["status"] == "Pending"]
            book = books.get(loan["book_id"])
            if waiting:
                served = min(waiting, key=lambda w: w[:3])[3]
                served["status"] = "Fulfilled"
                if routes is not None:
                    routes[r["request_id"]] = dict(served)
            elif book and book["available_copies"] is not None:
                if book["total_copies"] is not None and book["available_copies"] + 1 > book["total_copies"]:
                    return "Available copies cannot exceed total copies"
                book["available_copies"] += 1
        loan["status"], loan["return_date"] = "Returned", day

    def reserve(r, day):
        if r["book_id"] is None or r["member_id"] is None:
            return "missing id"
        if r["book_id"] not in books:
            return "unknown book"
        if r["member_id"] not in members:
            return "unknown member"
        if (books[r["book_id"]]["available_copies"] or 0) > 0:
            return "copies available"
        key = base["reservation"] + r["request_id"]
        new_held[key] = {
            "reservation_id": key, "book_id": r["book_id"], "member_id": r["member_id"], "reservation_date": day, "status": "Pending", "created_at": r["requested_at"],
        }

    def cancel(r, day):
        if r["reservation_id"] is None:
            return "missing id"
        if r["reservation_id"] not in held:
            return "unknown reservation"
        if not _is(held[r["reservation_id"]]["status"], "pending"):
            return "not pending"
        held[r["reservation_id"]]["status"] = "Cancelled"

    def settle(r, day):
        if r["fine_id"] is None:
            return "missing id"
        fine = fines.get(r["fine_id"])
        if fine is None:
            return "unknown fine"
        if not _is(fine["payment_status"], "unpaid"):
            return "not unpaid"
        if r["kind"] == "pay" and day < fine["fine_date"]:
            return "payment before fine"
        fine["payment_status"], fine["payment_date"] = ("Paid", day) if r["kind"] == "pay" else ("Waived", None)

    def withdraw(r, day):
        book = r["book_id"]
        if book is None:
            return "missing id"
        if book not in books:
            return "unknown book"
        if any(x["book_id"] == book and (_is(x["status"], "active") or _is(x["status"], "overdue")) for x in [*loans.values(), *new_loans.values()]):
            return "Cannot delete book: Active loans exist for this book"
        gone = {k for k, x in loans.items() if x["book_id"] == book}
        del books[book]
        drop(fines, lambda x: x["loan_id"] in gone)
        for table in (loans, new_loans, held, new_held):
            drop(table, lambda x: x["book_id"] == book)

    def close(r, day):
        member = r["member_id"]
        if member is None:
            return "missing id"
        if member not in members:
            return "unknown member"
        gone = {k for k, x in loans.items() if x["member_id"] == member}
        del members[member]
        drop(fines, lambda x: x["loan_id"] in gone or x["member_id"] == member)
        for table in (loans, new_loans, held, new_held):
            drop(table, lambda x: x["member_id"] == member)

    def retire(r, day):
        if r["staff_id"] is None:
            return "missing id"
        if r["staff_id"] not in staff:
            return "unknown staff"
        del staff[r["staff_id"]]
        for loan in [*loans.values(), *new_loans.values()]:
            if loan["staff_id"] == r["staff_id"]:
                loan["staff_id"] = None

    steps = {
        "issue": issue, "return": take_back, "reserve": reserve, "cancel": cancel, "pay": settle, "waive": settle,
        "withdraw": withdraw, "close": close, "retire": retire,
    }
    for r in sorted({r["request_id"]: r for r in requests}.values(), key=lambda r: (r["requested_at"], r["request_id"])):
        kind = r["kind"].strip(" ").lower()
        day = r["requested_at"].date()
        reason = steps[kind](r | {"kind": kind}, day) if kind in steps else "unknown kind"
        answers[r["request_id"]] = (kind, reason is None, reason)
    return answers, {
        "books": books, "members": members, "staff": staff, "loans": loans | new_loans, "fines": fines, "reservations": held | new_held,
    }
