import pytest

from shelfline.operators import reports
from shelfline.plans import reports as jobs

from .conftest import scale_dir
from .support import assert_same

CASES = {
    "current_inventory": (jobs.current_inventory, reports.CURRENT_INVENTORY_SQL, False),
    "available_books": (jobs.available_books, reports.AVAILABLE_BOOKS_SQL, False),
    "active_members": (jobs.active_members, reports.ACTIVE_MEMBERS_SQL, False),
    "active_members_exact": (jobs.active_members_exact, reports.ACTIVE_MEMBERS_EXACT_SQL, False),
    "overdue_loans": (jobs.overdue_loans, reports.OVERDUE_LOANS_SQL, False),
    "book_popularity": (jobs.book_popularity, reports.BOOK_POPULARITY_SQL, False),
    "financial_summary": (jobs.financial_summary, reports.FINANCIAL_SUMMARY_SQL, True),
    "daily_activity": (jobs.daily_activity, reports.DAILY_ACTIVITY_SQL, True),
    "member_current_loans": (jobs.member_current_loans, reports.MEMBER_CURRENT_LOANS_SQL, False),
    "top_books": (jobs.top_books, reports.TOP_BOOKS_SQL, True),
    "overdue_books": (jobs.overdue_books, reports.OVERDUE_BOOKS_SQL, False),
    "member_activity": (jobs.member_activity, reports.MEMBER_ACTIVITY_SQL, False),
    "member_activity_exact": (jobs.member_activity_exact, reports.MEMBER_ACTIVITY_EXACT_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    folder = scale_dir(scale)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_sorted_reports_keep_their_order(spark):
    rows = jobs.book_popularity(spark, scale_dir("sf0.01")).collect()
    counts = [r.times_borrowed for r in rows]
    assert counts == sorted(counts, reverse=True)
    od = [r.days_overdue for r in jobs.overdue_loans(spark, scale_dir("sf0.01")).collect()]
    assert od == sorted(od, reverse=True)


def test_collection_rate_is_rounded_once(spark):
    from shelfline.functions.columns import round_half_up_ratio

    rows = spark.sql("select cast(123589.00 as decimal(22,2)) a, cast(10011.26 as decimal(20,2)) b union all select -1, 8 union all select 1, 0")
    assert [r[0] for r in rows.select(round_half_up_ratio("a", "b")).collect()] == [12.34, -0.13, None]
