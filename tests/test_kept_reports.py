"""Reports carried through the desk log against the same reports computed anew."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.functions.columns import utc_date
from shelfline.operators import kept_reports, reports
from shelfline.operators.desk_log import process_desk_log
from shelfline.plans import publish
from shelfline.plans.loans import materialise
from shelfline.sources.tables import Tables
from tests.conftest import scale_dir

FIGURES = {
    "active_members_exact": ("member_id", ["active_loans", "unpaid_fines"]),
    "book_popularity": ("book_id", ["times_borrowed", "available_copies"]),
    "financial_summary": ("month", ["total_fines", "total_fine_amount", "collected", "pending", "waived"]),
}


def computed_anew(t):
    frames = {
        "active_members_exact": reports.active_members(t, dt.date(2025, 1, 1), fanout=False),
        "book_popularity": reports.book_popularity(t),
        "financial_summary": reports.financial_summary(t),
    }
    return {
        (name, str(row[key]), figure): row[figure]
        for name, (key, figures) in FIGURES.items()
        for row in frames[name].collect()
        for figure in figures
        if row[figure] is not None
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_of_any_day_equal_new_ones(spark, scale, tmp_path):
    folder, out = scale_dir(scale), str(tmp_path / "out")
    t = Tables.from_folder(spark, folder)
    changed = publish.refresh_reports(spark, folder, out).collect()
    assert max(Counter((r.day, r.report, r.row_key, r.figure) for r in changed).values()) == 1
    assert {r.report for r in changed} == set(FIGURES)
    periods = spark.read.parquet(f"{out}/figures.parquet")
    carried = computed_anew(t)
    done = dt.date(2024, 12, 31)
    for day in (dt.date(2025, 2, 3), dt.date(2025, 4, 1)):
        for row in sorted(changed, key=lambda r: r.day):
            if done < row.day <= day:
                key = (row.report, row.row_key, row.figure)
                assert carried.pop(key, None) == row.value_before != row.value_after
                if row.value_after is not None:
                    carried[key] = row.value_after
        done = day
        requests = t["desk_requests"].where(utc_date("requested_at") <= F.lit(day))
        log = process_desk_log(requests, t, lambda df, name: materialise(spark, df, f"{out}/{day}/{name}"))
        tables = {name: materialise(spark, log.tables[name], f"{out}/{day}/new_{name}") for name in ("books", "members", "loans", "fines")}
        expected = computed_anew(t.replace(**tables))
        assert carried == expected
        assert {(r.report, r.row_key, r.figure): r.value for r in kept_reports.figures_on(periods, F.lit(day)).collect()} == expected
