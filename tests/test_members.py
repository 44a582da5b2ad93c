import pytest
from pyspark.sql import functions as F

from shelfline.operators import members
from shelfline.plans import members as member_jobs
from shelfline.sources.tables import read_table

from .conftest import scale_dir
from .support import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_register_members_matches_reference_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same(member_jobs.register_members(spark, folder), folder, members.REGISTER_MEMBERS_SQL)


def test_registered_members_have_new_unique_ids_and_emails(spark):
    folder = scale_dir("odd")
    stored = read_table(spark, folder, "members")
    result = members.register_members(read_table(spark, folder, "member_updates"), stored)
    new = result.new_members
    assert new.columns == stored.columns
    top = stored.agg(F.max("member_id")).first()[0]
    assert new.where(F.col("member_id") <= top).count() == 0
    assert new.select("member_id").distinct().count() == new.count()
    emails = new.select(F.lower("email").alias("e"))
    assert emails.distinct().count() == new.count()
    assert new.where(~F.col("membership_status").isin("Active", "Inactive", "Suspended")).count() == 0


def _fold(text):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _sequential_updates(folder):
    """Member updates one row at a time, with plain Python structures."""
    from .support import duckdb_rows

    cols, rows = duckdb_rows(folder, "SELECT member_id, email FROM members")
    email = {m: e for m, e in rows}
    holders = {}
    for m, e in email.items():
        if e is not None:
            holders.setdefault(_fold(e), set()).add(m)
    cols, rows = duckdb_rows(folder, "SELECT DISTINCT * FROM member_updates WHERE lower(op) = 'update'")
    updates = sorted((dict(zip(cols, r)) for r in rows), key=lambda r: r["seq"])
    limits = {"first_name": 50, "last_name": 50, "email": 100, "phone": 15}
    out = {}
    for u in updates:
        reasons = []
        if u["member_id"] not in email:
            reasons.append("unknown member")
        for c in ("first_name", "last_name", "email", "membership_date"):
            if u[c] is None:
                reasons.append(f"missing {c}")
        status = u["membership_status"]
        if status is not None and status.lower() not in ("active", "inactive", "suspended"):
            reasons.append("bad status")
        for c, n in limits.items():
            if u[c] is not None and len(u[c]) > n:
                reasons.append(f"too long {c}")
        if u["email"] is not None and holders.get(_fold(u["email"]), set()) - {u["member_id"]}:
            reasons.append("duplicate email")
        out[u["seq"]] = (u["member_id"], not reasons, sorted(reasons))
        if not reasons:
            old = email[u["member_id"]]
            if old is not None:
                holders[_fold(old)].discard(u["member_id"])
            email[u["member_id"]] = u["email"]
            holders.setdefault(_fold(u["email"]), set()).add(u["member_id"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_update_members_matches_a_sequential_walk(spark, scale):
    folder = scale_dir(scale)
    got = {r.seq: (r.member_id, r.accepted, list(r.reasons)) for r in member_jobs.update_members(spark, folder).collect()}
    expected = _sequential_updates(folder)
    assert set(got) == set(expected)
    diffs = [(s, got[s], expected[s]) for s in expected if got[s] != expected[s]]
    assert not diffs, diffs[:5]


def test_update_members_chain_of_email_swaps(spark):
    import datetime as dt

    # Made-up members and addresses for the test.
    members_rows = [
        (1, "Ann", "Lee", "a@x.org", None, None, dt.date(2020, 1, 1), "Active", None),
        (2, "Bob", "Ray", "b@x.org", None, None, dt.date(2020, 1, 1), "Active", None),
    ]
    stored = spark.createDataFrame(members_rows, members.SCHEMAS["members"])
    at = dt.datetime(2024, 1, 1)

    def change(seq, member, mail):
        return (seq, "update", member, "N", "M", mail, None, None, dt.date(2020, 1, 1), "active", at, at)

    log = spark.createDataFrame(
        [
            change(1, 1, "B@X.org"),  # clashes: member 2 holds it
            change(2, 2, "c@x.org"),  # frees b@x.org
            change(3, 1, "b@x.org"),  # now free
            change(4, 2, "A@x.org"),  # free again since seq 3 moved member 1 away
        ],
        members.SCHEMAS["member_updates"],
    )
    audit = spark.createDataFrame([], members.SCHEMAS["member_status_audit"])
    result = members.update_members(log, stored, audit)
    got = {r.seq: r.accepted for r in result.answers.collect()}
    assert got == {1: False, 2: True, 3: True, 4: True}
    final = {r.member_id: r.email for r in result.members.collect()}
    assert final == {1: "b@x.org", 2: "A@x.org"}
