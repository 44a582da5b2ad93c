import datetime as dt

from shelfline.plans import desk as desk_jobs

from .conftest import scale_dir
from .support import duckdb_rows


def _records(folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    return [dict(zip(cols, r)) for r in rows]


def _replay(folder):
    """The desk day one request at a time, with plain Python structures."""
    loans = {r["loan_id"]: r for r in _records(folder, "SELECT loan_id, book_id, status, return_date FROM loans")}
    books = {r["book_id"]: r for r in _records(folder, "SELECT book_id, available_copies, total_copies FROM books")}
    queues = {}
    far = dt.date.min
    pending = _records(
        folder,
        "SELECT reservation_id, book_id, member_id, reservation_date FROM reservations WHERE lower(status) = 'pending'",
    )
    for r in sorted(pending, key=lambda r: (r["reservation_date"] or far, r["reservation_id"])):
        queues.setdefault(r["book_id"], []).append(r)
    requests = _records(folder, "SELECT DISTINCT * FROM desk_requests WHERE lower(trim(kind)) = 'return'")
    returned = set()
    avail = {b: r["available_copies"] for b, r in books.items()}
    routes = {}
    for q in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        loan = loans.get(q["loan_id"])
        if q["loan_id"] is None or loan is None or q["loan_id"] in returned:
            continue
        if loan["return_date"] is not None or (loan["status"] or "").lower() == "returned":
            continue
        book = loan["book_id"]
        restocks = loan["status"] is not None
        if not restocks:
            returned.add(q["loan_id"])
            continue
        queue = queues.get(book, [])
        if queue:
            holder = queue.pop(0)
            routes[q["request_id"]] = (holder["reservation_id"], holder["member_id"], "to reservation")
            returned.add(q["loan_id"])
            continue
        b = books.get(book)
        if b is not None and avail[book] is not None and b["total_copies"] is not None:
            if avail[book] + 1 > b["total_copies"]:
                continue
            avail[book] += 1
        routes[q["request_id"]] = (None, None, "to shelf")
        returned.add(q["loan_id"])
    return routes


def test_fulfil_matches_a_sequential_replay(spark):
    for scale in ("odd", "sf0.01"):
        folder = scale_dir(scale)
        got = {
            r.request_id: (r.reservation_id, r.member_id, r.outcome)
            for r in desk_jobs.fulfil_reservations(spark, folder).collect()
        }
        expected = _replay(folder)
        assert got == expected, scale
