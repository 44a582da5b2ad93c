import pytest
from pyspark.sql import functions as F

from shelfline.operators import cascade, circulation, desk
from shelfline.sources.tables import read_table

from .conftest import scale_dir


def _requests(spark, rows):
    schema = (
        "request_id long, kind string, book_id long, member_id long, staff_id long, loan_id long,"
        " fine_id long, reservation_id long, requested_at timestamp, received_at timestamp, note string"
    )
    return spark.createDataFrame(rows, schema)


def test_settle_refuses_early_pay_then_accepts_waive(spark):
    import datetime as dt
    from decimal import Decimal

    def at(d):
        return dt.datetime(2024, 1, d, 12)

    fines = spark.createDataFrame(
        [(1, 10, 100, Decimal("3.00"), dt.date(2024, 1, 5), "unpaid", None, at(5))],
        "fine_id long, loan_id long, member_id long, fine_amount decimal(10,2), fine_date date,"
        " payment_status string, payment_date date, created_at timestamp",
    )
    reqs = _requests(
        spark,
        [
            (1, "pay", None, None, None, None, 1, None, at(3), at(3), None),
            (2, " WAIVE ", None, None, None, None, 1, None, at(6), at(6), None),
            (3, "pay", None, None, None, None, 1, None, at(7), at(7), None),
            (4, "pay", None, None, None, None, 9, None, at(7), at(7), None),
            (5, "pay", None, None, None, None, None, None, at(7), at(7), None),
        ],
    )
    result = desk.settle_fines(reqs, fines)
    got = {r.request_id: (r.accepted, r.reason, r.payment_status_after) for r in result.answers.collect()}
    assert got == {
        1: (False, "payment before fine", "unpaid"),
        2: (True, None, "Waived"),
        3: (False, "not unpaid", "Waived"),
        4: (False, "unknown fine", None),
        5: (False, "missing id", None),
    }
    (row,) = result.table.collect()
    assert (row.payment_status, row.payment_date) == ("Waived", None)


def test_retire_staff_keeps_every_loan(spark):
    folder = scale_dir("sf0.01")
    loans = read_table(spark, folder, "loans")
    result = desk.retire_staff(read_table(spark, folder, "desk_requests"), read_table(spark, folder, "staff"), loans)
    assert result.loans.count() == loans.count()
    gone = [r.staff_id for r in result.answers.where(F.col("outcome") == "deleted").collect()]
    assert result.loans.where(F.col("staff_id").isin(gone)).count() == 0
    assert result.staff.where(F.col("staff_id").isin(gone)).count() == 0


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def test_issue_lowers_stock_by_granted_count(spark):
    folder = scale_dir("odd")
    desk_requests, books, members, staff, loans = _tables(
        spark, folder, "desk_requests", "books", "members", "staff", "loans"
    )
    result = circulation.issue_books(desk_requests, books, members, staff, loans)
    granted = {r.book_id: r.n for r in result.new_loans.groupBy("book_id").agg(F.count("*").alias("n")).collect()}
    before = {r.book_id: r.available_copies for r in books.collect()}
    after = {r.book_id: r.available_copies for r in result.books.collect()}
    for book, n in granted.items():
        assert n <= max(before[book] or 0, 0)
        assert after[book] == before[book] - n
    assert result.new_loans.select("loan_id").distinct().count() == result.new_loans.count()
    assert result.new_loans.join(loans, "loan_id", "left_semi").count() == 0


def test_cascades_leave_no_orphans(spark):
    folder = scale_dir("odd")
    requests, books, members, loans, fines, reservations = _tables(
        spark, folder, "desk_requests", "books", "members", "loans", "fines", "reservations"
    )
    by_book = cascade.delete_books(requests, books, loans, fines, reservations).tables
    deleted = by_book["books"].select("book_id")
    gone = books.join(deleted, "book_id", "left_anti")
    assert by_book["loans"].join(gone, "book_id", "left_semi").count() == 0
    assert by_book["reservations"].join(gone, "book_id", "left_semi").count() == 0
    assert by_book["fines"].join(loans.join(gone, "book_id", "left_semi"), "loan_id", "left_semi").count() == 0
    by_member = cascade.delete_members(requests, members, loans, fines, reservations).tables
    left = members.join(by_member["members"].select("member_id"), "member_id", "left_anti")
    assert by_member["loans"].join(left, "member_id", "left_semi").count() == 0
    assert by_member["fines"].join(left, "member_id", "left_semi").count() == 0


def test_generic_delete_agrees_with_the_book_withdrawal(spark):
    folder = scale_dir("odd")
    names = ("books", "authors", "categories", "members", "staff", "loans", "fines", "reservations", "member_status_audit")
    tables = {n: read_table(spark, folder, n) for n in names}
    requests = read_table(spark, folder, "desk_requests")
    withdrawn = cascade.delete_books(requests, tables["books"], tables["loans"], tables["fines"], tables["reservations"])
    gone = withdrawn.answers.where(F.col("outcome") == "deleted").select("book_id")
    generic = cascade.delete_rows(tables, "books", gone)
    for name in ("books", "loans", "fines", "reservations"):
        assert sorted(map(tuple, generic[name].collect())) == sorted(map(tuple, withdrawn.tables[name].collect())), name


def test_deleting_an_author_clears_the_reference_and_keeps_the_books(spark):
    folder = scale_dir("odd")
    names = ("books", "authors", "categories", "members", "staff", "loans", "fines", "reservations", "member_status_audit")
    tables = {n: read_table(spark, folder, n) for n in names}
    author = tables["books"].where(F.col("author_id").isNotNull()).select("author_id").first().author_id
    keys = spark.createDataFrame([(author,)], "author_id long")
    after = cascade.delete_rows(tables, "authors", keys)
    assert after["authors"].where(F.col("author_id") == author).count() == 0
    assert after["books"].count() == tables["books"].count()
    assert after["books"].where(F.col("author_id") == author).count() == 0
    assert after["loans"].count() == tables["loans"].count()
