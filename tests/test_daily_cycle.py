"""The daily cycle against running every day by itself over dictionaries."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from shelfline.operators.daily_cycle import close_days
from shelfline.operators.integrity import distinct_changes
from shelfline.plans import loans as jobs
from shelfline.sources.tables import Tables
from tests.conftest import scale_dir

DOMAIN = ("active", "returned", "overdue")


def utc_day(moment):
    return moment.astimezone(dt.timezone.utc).date()


def before(a, b):
    """Whether a date is known to lie before another."""
    return a is not None and b is not None and a < b


def run_days(loans, books, fines, changes):
    """Day after day: changes in order, then a look at every loan. Returns the figures of each day."""
    fined, days, refused = {f["loan_id"] for f in fines}, {}, Counter()

    def fine(loan, day, figures):
        if loan["loan_id"] not in fined:
            fined.add(loan["loan_id"])
            figures["fines"] += 1
            figures["amount"] += (day - loan["due_date"]).days

    def accept(c, day, figures):
        loan = loans.get(c["loan_id"])
        status = c["status"] and c["status"].lower()
        if loan is None or any(loan[k] != c[k] for k in ("book_id", "member_id", "loan_date")) or (status and status not in DOMAIN):
            return False
        if c["due_date"] == c["loan_date"] or before(c["due_date"], c["loan_date"]) or before(c["return_date"], c["loan_date"]):
            return False
        if c["return_date"] is None and before(c["due_date"], day) and status:
            status = "overdue"
        was, book = loan["status"] and loan["status"].lower(), books.get(loan["book_id"])
        restocks = was not in (None, "returned") and status == "returned"
        if restocks and book and book["available_copies"] is not None:
            after = book["available_copies"] + 1
            if after < 0 or (book["total_copies"] is not None and after > book["total_copies"]):
                return False
        if was not in (None, "overdue") and status == "overdue" and loan["loan_id"] not in fined:
            if c["due_date"] is None or c["due_date"] > day:
                return False
            fine(c, day, figures)
        if restocks:
            figures["restocked"] += 1
            if book and book["available_copies"] is not None:
                book["available_copies"] += 1
        loan |= {k: c[k] for k in loan} | {"status": status and status.capitalize()}
        return True

    by_day = {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        by_day.setdefault(utc_day(c["changed_at"]), []).append(c)
    day = min(by_day)
    while day <= max(by_day):
        figures = Counter()
        for c in by_day.get(day, []):
            figures["accepted" if accept(c, day, figures) else "rejected"] += 1
        for loan in loans.values():
            late = loan["return_date"] is None and before(loan["due_date"], day) and loan["status"] and loan["status"].lower() != "overdue"
            if late and before(loan["loan_date"], loan["due_date"]):
                loan["status"] = "Overdue"
                figures["swept"] += 1
                fine(loan, day, figures)
        count = Counter(loan["status"].lower() for loan in loans.values() if loan["status"])
        days[day] = (
            *(figures[k] for k in ("accepted", "rejected", "restocked", "swept", "fines")), Decimal(figures["amount"]).quantize(Decimal("0.01")), count["active"], count["overdue"],
        )
        day += dt.timedelta(1)
    return days


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_days_equal_running_each_one(spark, scale):
    t = Tables.from_folder(spark, scale_dir(scale))
    changes = distinct_changes(t["loan_updates"])
    result = close_days(t["loans"], t["books"], t["fines"], changes, lambda df, name: df.persist())
    loans = {r["loan_id"]: r.asDict() for r in t["loans"].collect()}
    books = {r["book_id"]: r.asDict() for r in t["books"].collect()}
    expected = run_days(loans, books, [r.asDict() for r in t["fines"].collect()], [r.asDict() for r in changes.collect()])
    found = {r["day"]: tuple(r)[1:] for r in result.days.collect()}
    assert found == expected
    assert {r["loan_id"]: r.asDict() for r in result.loans.collect()} == loans
    assert {r["book_id"]: r["available_copies"] for r in result.books.collect()} == {k: b["available_copies"] for k, b in books.items()}
    fines = result.fines.select("fine_id").collect()
    assert len(fines) == len(set(fines)) == t["fines"].count() + sum(d[4] for d in expected.values())
    assert result.rejected.count() == sum(d[1] for d in expected.values())
    assert result.rejected.where("size(reasons) = 0 or reasons[0] is null").count() == 0


def test_job_writes_its_tables(spark, tmp_path):
    days = jobs.close_days(spark, scale_dir("sf0.001"), out=str(tmp_path / "out"))
    assert days.count() == days.select("day").distinct().count() > 80
    assert spark.read.parquet(str(tmp_path / "out/loans.parquet")).count() == spark.read.parquet(f"{scale_dir('sf0.001')}/loans.parquet").count()
    for name in ("books", "fines", "rejected"):
        assert spark.read.parquet(str(tmp_path / f"out/{name}.parquet")).count() > 0


def test_without_changes_there_are_no_days(spark):
    t = Tables.from_folder(spark, scale_dir("sf0.001"))
    result = close_days(t["loans"], t["books"], t["fines"], t["loan_updates"].limit(0), lambda df, name: df.persist())
    assert result.days.count() == 0 and result.fines.count() == t["fines"].count()
