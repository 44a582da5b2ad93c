import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfline.model import SCHEMAS
from shelfline.operators import demand
from shelfline.plans import demand as jobs
from shelfline.sources.tables import Tables
from tests.conftest import scale_dir
from tests.desk_replay import replay
from tests.support import assert_same
from tests.test_desk_log import TABLES, plain


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_copy_demand_equals_counting_every_day(spark, scale):
    assert assert_same(jobs.copy_demand(spark, scale_dir(scale)), scale_dir(scale), demand.COPY_DEMAND_SQL) > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_also_borrowed_equals_counting_all_pairs(spark, scale):
    assert assert_same(jobs.also_borrowed(spark, scale_dir(scale)), scale_dir(scale), demand.ALSO_BORROWED_SQL) > 0


@pytest.mark.parametrize("large_account", [0, 3, 8, 20, 100])
@pytest.mark.parametrize("min_shared", [1, 2])
def test_large_accounts_count_like_others(spark, large_account, min_shared):
    """Whatever counts as a large account, and with more of them than are kept as bits, the result is the same."""
    borrowed = {(m, b) for m in range(25) for b in range(40) if (m * 7 + b * b) % 25 <= m}
    shared = Counter()
    for m in range(25):
        shared.update(combinations(sorted(b for n, b in borrowed if n == m), 2))
    others = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= min_shared:
            others[a].append((-n, b))
            others[b].append((-n, a))
    expected = {(a, i + 1, b, -n) for a, found in others.items() for i, (n, b) in enumerate(sorted(found)[:4])}
    rows = [*borrowed, *list(borrowed)[:9], (None, 1), (3, None)]
    loans = spark.createDataFrame(rows, "member_id long, book_id long")
    found = demand.also_borrowed(loans, lambda df, name: df.persist(), 4, min_shared, large_account).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def shuffled_rows(df):
    """The most rows that one exchange of the plan wrote when ``df`` was collected."""
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
        kind, children = node.getClass().getSimpleName(), node.children()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [children.apply(i) for i in range(children.size())]
    return most


def test_pairs_of_titles_are_not_shuffled(spark):
    """30 members with 200 titles each have 597,000 pairs of them; they are counted in blocks of titles."""
    borrowed = {(m, (m * m + b * (m % 4 + 1)) % 1000) for m in range(30) for b in range(200)}
    shared = Counter()
    for m in range(30):
        shared.update(combinations(sorted(b for n, b in borrowed if n == m), 2))
    others = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= 2:
            others[a].append((-n, b))
            others[b].append((-n, a))
    expected = {(a, i + 1, b, -n) for a, found in others.items() for i, (n, b) in enumerate(sorted(found)[:3])}
    found = demand.also_borrowed(spark.createDataFrame(list(borrowed), "member_id long, book_id long"), lambda df, name: df.persist(), 3)
    assert set(map(tuple, found.collect())) == expected
    assert 0 < shuffled_rows(found) < 50_000


@pytest.mark.parametrize("pairs_in_task", [50, 1000])
def test_blocks_of_titles_do_not_change_the_result(spark, pairs_in_task, monkeypatch):
    monkeypatch.setattr(demand, "PAIRS_AT_ONCE", 40)
    loans = spark.createDataFrame([(m, b) for m in range(20) for b in range(60) if (m * 7 + b * b) % 23 <= m], "member_id long, book_id long")
    in_one, in_many = (
        sorted(map(tuple, demand.also_borrowed(loans, lambda df, name: df.persist(), 4, 1, 20, n).collect())) for n in (10**6, pairs_in_task)
    )
    assert in_one == in_many != []


def test_loans_are_not_repeated_for_each_pair_of_blocks(spark):
    """Members borrowed from all of the many blocks, yet no step of the comparison shuffles more rows than there are loans."""
    borrowed = {(m, (m * m + b * (m % 4 + 1)) % 500) for m in range(60) for b in range(200)}
    loans = spark.createDataFrame(list(borrowed), "member_id long, book_id long")
    found = demand.also_borrowed(loans, lambda df, name: df.persist(), 1, pairs_in_task=100_000)
    assert len(found.collect()) == len({b for _, b in borrowed})
    assert 0 < shuffled_rows(found) <= len(borrowed)


@pytest.mark.parametrize("members", [0, 3])
def test_no_loans_but_those_of_large_accounts(spark, members):
    loans = spark.createDataFrame([(m, b) for m in range(members) for b in range(m, 5)] + [(None, 1), (3, None)], "member_id long, book_id long")
    found = demand.also_borrowed(loans, lambda df, name: df.persist(), 1, large_account=0).collect()
    assert sorted(map(tuple, found)) == ([(1, 1, 2, 2), (2, 1, 3, 3), (3, 1, 2, 3), (4, 1, 2, 3)] if members else [])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pickups_equal_a_replay(spark, scale):
    t = Tables.from_folder(spark, scale_dir(scale))
    routes = {}
    replay(plain(t["desk_requests"].collect()), {name: plain(t[name].collect()) for name in TABLES}, routes=routes)
    stored = {r.reservation_id for r in t["reservations"].collect()}
    base = max(stored)
    at = {r["request_id"]: r["requested_at"] for r in plain(t["desk_requests"].collect())}
    pickups = plain(t["pickups"].collect())
    expected = {}
    for request, held in routes.items():
        key = held["reservation_id"]
        slip = (key, None) if key in stored else (None, key - base)
        last = at[request].date() + dt.timedelta(7)
        times = [
            p["picked_up_at"]
            for p in pickups
            if (p["reservation_id"], p["reserve_request_id"]) == slip and p["member_id"] == held["member_id"]
            and at[request] <= p["picked_up_at"] and p["picked_up_at"].date() <= last
        ]
        picked = True if times else None if last >= dt.date(2025, 4, 1) else False
        wait = (at[request].date() - held["reservation_date"]).days
        expected[request] = (held["book_id"], *slip, held["member_id"], wait, min(times, default=None), picked)
    found = plain(jobs.reservation_pickups(spark, scale_dir(scale)).collect())
    assert len(found) == len(expected) > 0
    assert {r["request_id"]: tuple(r.values())[1:] for r in found} == expected
    assert {True, False} <= {r["picked_up"] for r in found}


def test_holds_at_their_limits(spark):
    ready = dt.datetime(2025, 3, 20, 12)
    routed = spark.createDataFrame(
        [(i, 1, i if i != 2 else None, 2 if i == 2 else None, ready, 5, dt.date(2025, 3, 1)) for i in range(1, 6)],
        "request_id long, book_id long, reservation_id long, reserve_request_id long, ready_at timestamp, member_id long, reservation_date date",
    )
    came = [
        (1, None, 5, dt.datetime(2025, 3, 27, 23, 59)), (1, None, 5, dt.datetime(2025, 3, 20, 11)),
        (2, None, 5, ready),  # the stored reservation 2, not the one of request 2
        (3, None, 6, ready), (4, None, 5, dt.datetime(2025, 3, 28)), (None, 5, 5, ready), (None, None, 5, ready),
    ]
    rows = [(i, r, q, m, None, at, at) for i, (r, q, m, at) in enumerate(came)]
    pickups = spark.createDataFrame(rows, SCHEMAS["pickups"])
    for as_of, missed in ((dt.date(2025, 3, 27), None), (dt.date(2025, 3, 28), False)):
        found = {r.request_id: r.picked_up for r in demand.reservation_pickups(routed, pickups, as_of).collect()}
        assert found == {1: True, 2: missed, 3: missed, 4: missed, 5: missed}
