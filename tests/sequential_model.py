"""A plain sequential model of the loan update rules, one change at a time, for tests.

It follows the rules as written, with Python dictionaries for the tables, so it shares
no code or strategy with the distributed implementation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

DOMAIN = {"active": "Active", "returned": "Returned", "overdue": "Overdue"}


def _canon(status):
    if status is None:
        return None
    return DOMAIN.get(status.lower())


def apply_updates(loans, books, fines, changes, order_key=lambda c: c["seq"], late=False):
    """loans: {loan_id: row}; books: {book_id: row}; fines: set of fined loan ids;
    changes: list of dicts. With ``late``, a change whose seq is not above the largest seq
    taken before it for its loan (accepted or not) is refused. Returns {seq: (loan_id, accepted, status_after, restocked, fine_amount)}."""
    loans = {k: dict(v) for k, v in loans.items()}
    avail = {k: v["available_copies"] for k, v in books.items()}
    total = {k: v["total_copies"] for k, v in books.items()}
    fined = set(fines)
    last_seq = {}
    out = {}
    seen = set()
    for c in sorted(changes, key=order_key):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        lid = c["loan_id"]
        cur = loans.get(lid)
        if cur is None:
            out[c["seq"]] = (lid, False, None, False, None)
            continue
        ok = True
        if late and c["seq"] <= last_seq.get(lid, -(2**63)):
            ok = False
        if late:
            last_seq[lid] = max(last_seq.get(lid, -(2**63)), c["seq"])
        for f in ("book_id", "member_id", "loan_date"):
            if c[f] != cur[f]:
                ok = False
        canon = _canon(c["status"])
        if c["status"] is not None and canon is None:
            ok = False
        if c["due_date"] is not None and c["loan_date"] is not None and c["due_date"] <= c["loan_date"]:
            ok = False
        if c["return_date"] is not None and c["loan_date"] is not None and c["return_date"] < c["loan_date"]:
            ok = False
        if not ok:
            out[c["seq"]] = (lid, False, cur["status"], False, None)
            continue
        day = c["changed_at"].astimezone(dt.timezone.utc).date()
        new = canon
        if c["return_date"] is None and c["due_date"] is not None and c["due_date"] < day and new not in (None, "Overdue"):
            new = "Overdue"
        prev = _canon(cur["status"]) if cur["status"] is not None else None
        prev_nonnull = cur["status"] is not None
        restock = prev_nonnull and prev != "Returned" and new == "Returned"
        enters_o = prev_nonnull and prev != "Overdue" and new == "Overdue"
        book = cur["book_id"]
        if restock and book in avail and avail[book] is not None:
            after = avail[book] + 1
            if after < 0 or (total[book] is not None and after > total[book]):
                out[c["seq"]] = (lid, False, cur["status"], False, None)
                continue
        fine = None
        if enters_o and lid not in fined:
            if c["due_date"] is None:
                out[c["seq"]] = (lid, False, cur["status"], False, None)
                continue
            days = (day - c["due_date"]).days
            if days < 0:
                out[c["seq"]] = (lid, False, cur["status"], False, None)
                continue
            fine = Decimal(days).quantize(Decimal("0.01"))
            fined.add(lid)
        if restock and book in avail and avail[book] is not None:
            avail[book] += 1
        cur = dict(c)
        cur["status"] = new
        loans[lid] = {k: cur[k] for k in ("book_id", "member_id", "loan_date", "status")}
        out[c["seq"]] = (lid, True, new, restock, fine)
    return out, avail
