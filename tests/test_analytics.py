import pytest

from shelfline.operators import analytics
from shelfline.plans import analytics as jobs

from .conftest import scale_dir
from .support import assert_same, duckdb_rows

CASES = {
    "reconcile_stock": (jobs.reconcile_stock, analytics.RECONCILE_STOCK_SQL),
    "reservation_demand": (jobs.reservation_demand, analytics.RESERVATION_DEMAND_SQL),
    "status_intervals": (jobs.status_intervals, analytics.STATUS_INTERVALS_SQL),
    "late_return_counts": (jobs.late_return_counts, analytics.LATE_RETURN_COUNTS_SQL),
    "unfined_late_returns": (jobs.unfined_late_returns, analytics.UNFINED_LATE_RETURNS_SQL),
    "repeated_fines": (jobs.repeated_fines, analytics.REPEATED_FINES_SQL),
    "loan_duration_by_category": (jobs.loan_duration_by_category, analytics.LOAN_DURATION_BY_CATEGORY_SQL),
    "audit_consistency": (jobs.audit_consistency, analytics.AUDIT_CONSISTENCY_SQL),
    "fine_accrual_gap": (jobs.fine_accrual_gap, analytics.FINE_ACCRUAL_GAP_SQL),
    "member_statement": (jobs.member_statement, analytics.MEMBER_STATEMENT_SQL),
    "monthly_circulation": (jobs.monthly_circulation, analytics.MONTHLY_CIRCULATION_SQL),
    "staff_workload": (jobs.staff_workload, analytics.STAFF_WORKLOAD_SQL),
    "author_popularity": (jobs.author_popularity, analytics.AUTHOR_POPULARITY_SQL),
    "category_overdue_rate": (jobs.category_overdue_rate, analytics.CATEGORY_OVERDUE_RATE_SQL),
    "reservation_queue": (jobs.reservation_queue, analytics.RESERVATION_QUEUE_SQL),
    "overdue_aging": (jobs.overdue_aging, analytics.OVERDUE_AGING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_match_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_borrowers_within_bound(spark, scale):
    folder = scale_dir(scale)
    got = {r.book_id: r.borrowers_est for r in jobs.approx_distinct_borrowers(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT book_id, count(DISTINCT member_id) FROM loans GROUP BY book_id")
    assert set(got) == {b for b, _ in exact}
    for book, n in exact:
        if n < 100:
            assert got[book] == n
        else:
            assert abs(got[book] - n) <= 0.05 * n


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_top_books_meets_heavy_hitter_bounds(spark, share):
    folder = scale_dir("sf0.01")
    got = {r.book_id: r.loans_est for r in jobs.approx_top_books(spark, folder, share).collect()}
    _, exact = duckdb_rows(folder, "SELECT book_id, count(*) FROM loans GROUP BY book_id")
    total = sum(n for _, n in exact)
    for book, n in exact:
        if n >= 2 * share * total:
            assert book in got
        if n < share * total / 2:
            assert book not in got
        if book in got:
            assert abs(got[book] - n) <= share * total / 2


def test_overdue_quantiles_rank_error(spark):
    folder = scale_dir("sf0.01")
    rows = jobs.approx_overdue_quantiles(spark, folder).collect()
    _, exact = duckdb_rows(
        folder,
        "SELECT b.category_id, list(date_diff('day', l.due_date, l.return_date) ORDER BY 1) "
        "FROM loans l LEFT JOIN books b ON b.book_id = l.book_id WHERE l.return_date > l.due_date GROUP BY 1",
    )
    values = {c: sorted(v) for c, v in exact}
    assert {r.category_id for r in rows} == set(values)
    for r in rows:
        vals = values[r.category_id]
        n = len(vals)
        assert r.late == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
