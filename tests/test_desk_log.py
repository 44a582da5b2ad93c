"""The whole desk log against a replay of one request at a time."""

import datetime as dt
import random
import re

import pytest

from shelfline.model import SCHEMAS
from shelfline.operators.desk_log import process_desk_log
from shelfline.plans import desk
from shelfline.plans.loans import materialise
from shelfline.sources.tables import Tables
from tests.conftest import scale_dir
from tests.desk_replay import replay

TABLES = ("books", "members", "staff", "loans", "fines", "reservations")


def plain(rows):
    return [{k: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for k, v in r.asDict().items()} for r in rows]


def compare(result, requests, t):
    answers, tables = replay(plain(requests.collect()), {name: plain(t[name].collect()) for name in TABLES})
    assert {r["request_id"]: (r["kind"], r["accepted"], r["reason"]) for r in result.answers.collect()} == answers
    for name in TABLES:
        key = SCHEMAS[name].fields[0].name
        found = plain(result.tables[name].collect())
        assert len(found) == len(tables[name])
        assert {r[key]: r for r in found} == tables[name], name
    return answers


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_log_equals_a_replay(spark, scale):
    t = Tables.from_folder(spark, scale_dir(scale))
    result = process_desk_log(t["desk_requests"], t, lambda df, name: df.persist())
    answers = compare(result, t["desk_requests"], t)
    assert {kind for kind, accepted, _ in answers.values() if accepted} >= {"issue", "return", "reserve"}


def test_dense_made_up_log_equals_a_replay(spark):
    """Few books, members and staff and many requests, so that all of them meet."""
    rng = random.Random(5)
    day, now = dt.date(2024, 12, 1), dt.datetime(2025, 1, 1)
    names = {name: [f.name for f in SCHEMAS[name].fields] for name in (*TABLES, "desk_requests")}
    values = {
        "books": [{"book_id": i, "title": "t", "isbn": str(i), "total_copies": rng.choice([1, 2, 3, None]), "available_copies": rng.choice([0, 0, 1, None, -1])} for i in range(8)],
        "members": [{"member_id": i, "first_name": "a", "last_name": "b", "email": f"{i}", "membership_date": day} for i in range(12)],
        "staff": [{"staff_id": i, "first_name": "a", "last_name": "b", "email": f"{i}", "hire_date": day} for i in range(4)],
        "loans": [
            {"loan_id": i, "book_id": rng.randrange(9), "member_id": rng.randrange(13), "staff_id": rng.randrange(5), "loan_date": day, "due_date": day, "status": rng.choice(["Active", "overdue", "Returned", None])}
            for i in range(60)
        ],
        "fines": [{"fine_id": i, "loan_id": rng.randrange(60), "member_id": rng.randrange(13), "fine_amount": None, "fine_date": rng.choice([day, dt.date(2025, 1, 2)]), "payment_status": rng.choice(["Unpaid", "Paid"])} for i in range(40)],
        "reservations": [{"reservation_id": i, "book_id": rng.randrange(9), "member_id": rng.randrange(13), "reservation_date": day + dt.timedelta(rng.choice([0, 1, 31])), "status": rng.choice(["Pending", "pending", "Cancelled", None])} for i in range(40)],
        "desk_requests": [],
    }
    weights = {"issue": 9, " RETURN": 12, "reserve": 6, "cancel": 4, "pay": 4, "waive": 3, "withdraw": 2, "close": 0.4, "retire": 0.2, "lend": 0.3}
    for i in range(900):
        def some(n):
            return rng.choice([None, *range(n)] if rng.random() < 0.1 else range(n))

        values["desk_requests"].append(
            {"request_id": i, "kind": rng.choices([*weights], [*weights.values()])[0], "book_id": some(9), "member_id": some(13), "staff_id": some(5), "loan_id": some(62), "fine_id": some(41), "reservation_id": some(41), "requested_at": now + dt.timedelta(minutes=rng.randrange(3000)), "received_at": now}
        )
    t = {name: spark.createDataFrame([tuple(r.get(c) for c in names[name]) for r in rows], SCHEMAS[name]) for name, rows in values.items()}
    requests = t["desk_requests"].unionByName(t["desk_requests"].limit(50))
    answers = compare(process_desk_log(requests, t, lambda df, name: df.persist()), requests, t)
    assert {kind for kind, accepted, _ in answers.values() if accepted} == {"issue", "return", "reserve", "cancel", "pay", "waive", "withdraw", "close", "retire"}


def test_job_writes_tables_without_orphans(spark, tmp_path):
    out = str(tmp_path / "out")
    answers = desk.process_desk_log(spark, scale_dir("sf0.001"), out=out)
    assert answers.columns == ["request_id", "kind", "accepted", "reason"]
    read = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in (*TABLES, "rejected")}
    gone = spark.read.parquet(f"{scale_dir('sf0.001')}/members.parquet").join(read["members"], "member_id", "left_anti")
    assert gone.count() > 0
    for name in ("loans", "fines", "reservations"):
        assert read[name].join(gone, "member_id", "left_semi").count() == 0
    assert read["rejected"].count() == answers.where("not accepted").count()


def test_whole_loans_table_is_read_few_times(spark, tmp_path):
    """Once for the loans that decide requests, once for those that go with a member or book, once for the new table."""
    t = Tables.from_folder(spark, scale_dir("sf0.001"))
    plans = []

    def keep(df, name):
        plans.append(df)
        return materialise(spark, df, str(tmp_path / name))

    result = process_desk_log(t["desk_requests"], t, keep)
    plans += [result.answers, *result.tables.values()]
    reads = [re.findall(r"\bRelation \[loan_id\S*due_date", df._jdf.queryExecution().optimizedPlan().toString()) for df in plans]
    assert sum(map(len, reads)) == 3
