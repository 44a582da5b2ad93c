import datetime as dt

from pyspark.sql import functions as F

from shelfline.model import SCHEMAS
from shelfline.functions.columns import folded
from shelfline.operators.inserts import insert_rows, register_books
from shelfline.plans import registration
from shelfline.sources.tables import read_table

from .conftest import scale_dir

NAMES = ("categories", "authors", "books", "members", "staff", "loans", "fines", "reservations")


def test_book_registration_checks_every_rule(spark):
    folder = scale_dir("odd")
    tables = {n: read_table(spark, folder, n) for n in NAMES}
    taken_isbn = tables["books"].where(F.col("isbn").isNotNull()).first().isbn
    author = tables["authors"].first().author_id
    # Made-up books for the test.
    rows = spark.createDataFrame(
        [
            (1, "A new title", "9990000000001", author, None),
            (2, "Same isbn as a stored book", taken_isbn.lower(), author, None),
            (3, "Unknown author", "9990000000003", 10**12, None),
            (4, None, "9990000000004", None, 2020),
            (5, "Too long isbn", "99900000000050", None, None),
            (6, "Repeats row 1", "9990000000001", None, None),
        ],
        "seq long, title string, isbn string, author_id long, publication_year int",
    )
    result = insert_rows(tables, "books", rows, F.lit(dt.datetime(2024, 1, 1)))
    got = {r.seq: (r.accepted, list(r.reasons)) for r in result.answers.collect()}
    assert got == {
        1: (True, []),
        2: (False, ["duplicate isbn"]),
        3: (False, ["missing parent author_id"]),
        4: (False, ["missing title"]),
        5: (False, ["too long isbn"]),
        6: (False, ["duplicate isbn"]),
    }
    top = tables["books"].agg(F.max("book_id")).first()[0]
    (new,) = result.table.where(F.col("book_id") > top).collect()
    assert (new.title, new.total_copies, new.available_copies) == ("A new title", 1, 1)
    assert result.table.columns == [f.name for f in SCHEMAS["books"].fields]


def test_staff_registration_rejects_a_taken_email_ignoring_case(spark):
    folder = scale_dir("odd")
    tables = {n: read_table(spark, folder, n) for n in NAMES}
    email = tables["staff"].where(F.col("email").isNotNull()).first().email
    # Made-up staff rows for the test.
    rows = spark.createDataFrame(
        [
            (1, "Kim", "Park", email.upper(), dt.date(2024, 1, 2)),
            (2, "Lou", "Reed", "lou.reed@example.org", dt.date(2024, 1, 2)),
            (3, "Max", "Ray", "max.ray@example.org", None),
        ],
        "seq long, first_name string, last_name string, email string, hire_date date",
    )
    result = insert_rows(tables, "staff", rows, F.lit(dt.datetime(2024, 1, 1)))
    got = {r.seq: (r.accepted, list(r.reasons)) for r in result.answers.collect()}
    assert got == {1: (False, ["duplicate email"]), 2: (True, []), 3: (False, ["missing hire_date"])}


def test_unique_values_differ_by_more_than_accents_and_case(spark):
    equal = [("é", "E"), ("e\u0301", "é"), ("Straße", "STRASSE"), ("ΟΔΟΣ", "οδός"), ("ᾳ", "α"), ("A b", "a B"), ("", "")]
    different = [("ø", "o"), ("ł", "l"), ("æ", "ae"), ("a\u200b", "a"), ("a ", "a"), ("ı", "i"), ("a\n", "a")]
    rows = spark.createDataFrame(equal + different, "x string, y string")
    assert [r[0] for r in rows.select(folded("x") == folded("y")).collect()] == [True] * len(equal) + [False] * len(different)


def test_new_titles_get_the_desk_reasons(spark):
    folder = scale_dir("odd")
    tables = {n: read_table(spark, folder, n) for n in NAMES}
    day = dt.datetime(2025, 1, 1)
    # Made-up books for the test.
    rows = [
        (1, "Insert", "Kept", "9990000000001", None, 2, 2, day),
        (1, "Insert", "Kept", "9990000000001", None, 2, 2, day),
        (2, "insert", "Unknown author", "9990000000002", 10**12, 1, 5, day),
        (3, "insert", "Negative", "9990000000003", None, -3, -1, day),
        (4, "insert", "No counts", "9990000000001", None, None, None, day),
        (5, "update", "No insert", "9990000000005", None, 1, 1, day),
    ]
    schema = "seq long, op string, title string, isbn string, author_id long, total_copies int, available_copies int, changed_at timestamp"
    answers = register_books(tables, spark.createDataFrame(rows, schema)).answers.collect()
    assert {r.seq: r.reasons for r in answers} == {
        1: [],
        2: ["Available copies cannot exceed total copies", "unknown author"],
        3: ["Available copies cannot be negative"],
        4: ["duplicate isbn"],
    }
    assert len(answers) == 4


def test_registration_answers_each_row_once_and_alike_on_a_rerun(spark):
    folder = scale_dir("odd")
    for job, feed in ((registration.register_books, "book_updates"), (registration.register_staff, "new_staff")):
        rows = read_table(spark, folder, feed)
        wanted = rows.where("lower(op) = 'insert'") if feed == "book_updates" else rows
        first, again = job(spark, folder), job(spark, folder)
        assert first.count() == wanted.select("seq").distinct().count() > 0
        assert first.exceptAll(again).count() == 0 and first.where("accepted").count() > 0
