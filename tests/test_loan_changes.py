import datetime as dt
from decimal import Decimal

import pytest
from shelfline.plans import loans as jobs

from .conftest import scale_dir
from .sequential_model import apply_updates
from .support import duckdb_rows


def _records(folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    return [dict(zip(cols, r)) for r in rows]


def _model(folder):
    loans = {r["loan_id"]: r for r in _records(folder, "SELECT loan_id, book_id, member_id, loan_date, status FROM loans")}
    books = {r["book_id"]: r for r in _records(folder, "SELECT book_id, available_copies, total_copies FROM books")}
    fines = {r["loan_id"] for r in _records(folder, "SELECT DISTINCT loan_id FROM fines")}
    changes = _records(folder, "SELECT * FROM loan_updates")
    return apply_updates(loans, books, fines, changes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_loan_updates_matches_sequential_model(spark, scale):
    folder = scale_dir(scale)
    expected, avail = _model(folder)
    got = {
        r.seq: (r.loan_id, r.accepted, r.status_after, r.restocked, r.fine_amount)
        for r in jobs.apply_loan_updates(spark, folder).collect()
    }
    assert set(got) == set(expected)
    diffs = [(s, got[s], expected[s]) for s in expected if got[s] != expected[s]]
    assert not diffs, diffs[:5]


HAND_CASES = [
    # old status, due, update (status, return_date), expected new status / available / fine
    ("Active", "2024-03-15", ("Active", None), ("Overdue", 1, Decimal("5.00"))),
    ("Active", "2024-03-20", ("Active", None), ("Active", 1, None)),
    ("Active", "2024-03-15", ("Returned", "2024-03-20"), ("Returned", 2, None)),
    ("Active", "2024-03-15", ("Returned", None), ("Overdue", 1, Decimal("5.00"))),
    ("Active", "2024-03-25", ("Returned", None), ("Returned", 2, None)),
    ("Overdue", "2024-03-15", ("Overdue", "2024-03-20"), ("Overdue", 1, None)),
    ("Active", "2024-03-20", ("Overdue", None), ("Overdue", 1, Decimal("0.00"))),
    ("Active", "2024-03-25", ("Overdue", None), (None, 1, None)),
    (None, "2024-03-15", (None, None), (None, 1, None)),
    (None, "2024-03-15", ("Returned", "2024-03-20"), ("Returned", 1, None)),
]
