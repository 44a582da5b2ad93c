"""Catalogue edits and batches against running them one after another over dictionaries."""

import random
import unicodedata
import uuid

import pytest

from shelfline.model import SCHEMAS
from shelfline.operators.catalogue import EDITED, load_book_batches, update_books
from shelfline.plans import registration
from shelfline.plans.loans import materialise
from shelfline.sources.tables import Tables
from tests.conftest import scale_dir


def compared(isbn):
    return "".join(c for c in unicodedata.normalize("NFD", isbn) if not unicodedata.combining(c)).casefold()


class Shelves:
    """The books as they stand, with the checks of one row."""

    def __init__(self, t):
        self.books = {r["book_id"]: r.asDict() for r in t["books"].collect()}
        self.authors, self.categories = ({r[0] for r in t[name].select(key).collect()} for name, key in (("authors", "author_id"), ("categories", "category_id")))
        self.isbns = {}
        for key, book in self.books.items():
            self.isbns.setdefault(compared(book["isbn"]), set()).add(key)

    def faults(self, row, book_id):
        found = [f"missing {c}" for c in ("title", "isbn") if row[c] is None]
        found += [f"too long {c}" for c, n in (("title", 200), ("isbn", 13), ("publisher", 100)) if row[c] is not None and len(row[c]) > n]
        found += [f"unknown {c}" for c, known in (("author", self.authors), ("category", self.categories)) if row[f"{c}_id"] is not None and row[f"{c}_id"] not in known]
        total, available = row["total_copies"], row["available_copies"]
        if available is not None and available < 0:
            found.append("Available copies cannot be negative")
        elif None not in (total, available) and available > total:
            found.append("Available copies cannot exceed total copies")
        if row["isbn"] is not None and self.isbns.get(compared(row["isbn"]), set()) - {book_id}:
            found.append("duplicate isbn")
        return sorted(found)

    def put(self, book_id, row):
        """Write a row; returns what undoes it."""
        old = self.books.get(book_id)
        if old:
            self.isbns[compared(old["isbn"])].discard(book_id)
        self.books[book_id] = (old or {"book_id": book_id, "created_at": row["changed_at"]}) | {c: row[c] for c in EDITED}
        self.isbns.setdefault(compared(row["isbn"]), set()).add(book_id)
        return book_id, old

    def undo(self, book_id, old):
        self.isbns[compared(self.books.pop(book_id)["isbn"])].discard(book_id)
        if old:
            self.books[book_id] = old
            self.isbns[compared(old["isbn"])].add(book_id)


def run_edits(shelves, rows):
    answers = {}
    for row in rows:
        if row["op"].lower() == "update":
            known = row["book_id"] in shelves.books
            reasons = shelves.faults(row, row["book_id"]) if known else ["unknown book"]
            if not reasons:
                shelves.put(row["book_id"], row)
            book = shelves.books.get(row["book_id"], {})
            answers[row["seq"]] = (row["book_id"], not reasons, reasons, book.get("total_copies"), book.get("available_copies"))
    return answers


def run_batches(shelves, rows):
    stored, batches, answers = max(shelves.books), {}, {}
    known = set(shelves.books)
    for row in rows:
        batches.setdefault(row["batch_id"], []).append(row)
    for batch_id, batch in sorted(batches.items(), key=lambda b: b[1][0]["seq"]):
        done = []
        answers[batch_id] = (len(batch), True, None, [])
        for row in batch:
            op = row["op"].lower()
            book_id = row["book_id"] if op == "update" else stored + row["seq"]
            if op not in ("insert", "update"):
                reasons = ["unknown op"]
            else:
                reasons = ["unknown book"] if op == "update" and book_id not in known else shelves.faults(row, book_id)
            if reasons:
                answers[batch_id] = (len(batch), False, row["seq"], reasons)
                for step in reversed(done):
                    shelves.undo(*step)
                break
            done.append(shelves.put(book_id, row))
    return answers


def made_up_tables(spark, seed):
    """Few ISBNs, made up to clash, be given back and be swapped, within and across batches."""
    rng = random.Random(seed)
    t = Tables.from_folder(spark, scale_dir("sf0.001"))
    books = t["books"].limit(12).collect()
    isbns = [b["isbn"] for b in books] + [f"new-é{i}" for i in range(6)]
    given = [r.asDict() for r in t["book_updates"].limit(1).collect()][0]
    rows = []
    for seq in range(1, 400):
        row = given | {"seq": seq, "batch_id": seq // 3 + rng.choice([0, 0, 1]), "op": rng.choice(["update", "update", "Insert", "drop"] if rng.random() < 0.1 else ["update", "insert"])}
        row |= {"book_id": rng.choice(books)["book_id"] if row["op"] == "update" else None, "isbn": rng.choice(isbns).upper(), "title": "t", "publisher": None}
        rows.append(tuple((row | {"author_id": None, "category_id": None, "total_copies": seq, "available_copies": -1 if rng.random() < 0.03 else 0})[f.name] for f in SCHEMAS["book_updates"].fields))
    return t.replace(books=spark.createDataFrame(books, SCHEMAS["books"]), book_updates=spark.createDataFrame(rows, SCHEMAS["book_updates"]))


@pytest.fixture(scope="module", params=["odd", "sf0.01", "made up"])
def tables(spark, request):
    return made_up_tables(spark, 3) if request.param == "made up" else Tables.from_folder(spark, scale_dir(request.param))


@pytest.mark.parametrize("job, run", [(update_books, run_edits), (load_book_batches, run_batches)])
def test_job_equals_running_the_rows_in_order(spark, tmp_path, tables, job, run):
    rows = {r["seq"]: r.asDict() for r in tables["book_updates"].collect()}
    shelves = Shelves(tables)
    expected = run(shelves, [rows[seq] for seq in sorted(rows)])
    result = job(tables, tables["book_updates"], lambda df, name: materialise(spark, df, f"{tmp_path}/{name}-{uuid.uuid4().hex}"))
    assert {r[0]: tuple(r)[1:] for r in result.answers.collect()} == expected
    assert {r["book_id"]: r.asDict() for r in result.books.collect()} == shelves.books
    assert any(a[1] for a in expected.values()) and result.rejected.count() > 0


def test_jobs_write_their_tables(spark, tmp_path):
    for name in ("update_books", "load_book_batches"):
        answers = getattr(registration, name)(spark, scale_dir("sf0.001"), out=str(tmp_path / name))
        assert answers.count() > 0
        assert spark.read.parquet(str(tmp_path / name / "books.parquet")).count() > 0
