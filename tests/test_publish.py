import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.model import SCHEMAS
from shelfline.plans import publish
from shelfline.plans.common import business_day, open_tables
from shelfline.sources import snapshot
from shelfline.sources.tables import read_table

from .conftest import scale_dir
from .support import assert_same


def test_snapshot_round_trip_is_exact(spark):
    folder = scale_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    counts = publish.write_snapshot(spark, folder, out)
    assert_same(counts, folder, publish.WRITE_SNAPSHOT_SQL)
    assert os.path.exists(os.path.join(out, snapshot.MARKER))
    for name in publish.SNAPSHOT_TABLES:
        back = snapshot.read_snapshot_table(spark, out, name)
        assert back.schema == SCHEMAS[name]
        original = read_table(spark, folder, name)
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect())), name
    assert any(d.startswith("status=") for d in os.listdir(os.path.join(out, "loans.parquet")))
    assert any(d.startswith("payment_status=") for d in os.listdir(os.path.join(out, "fines.parquet")))


def test_empty_statuses_stay_empty(spark, tmp_path):
    loans = read_table(spark, scale_dir("odd"), "loans").limit(30)
    status = F.when(F.col("loan_id") % 3 == 0, "").when(F.col("loan_id") % 3 == 1, F.col("status"))
    loans = spark.createDataFrame(loans.withColumn("status", status).collect(), SCHEMAS["loans"])
    out = str(tmp_path / "snapshot")
    snapshot.write_snapshot(spark, {"loans": loans}, out)
    back = snapshot.read_snapshot_table(spark, out, "loans")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, loans.collect()))
    assert {"", None} < {r.status for r in back.collect()}
    assert back.where("status = ''").count() == loans.where("status = ''").count() > 0


def test_snapshot_never_overwrites(spark):
    folder = scale_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    publish.write_snapshot(spark, folder, out)
    try:
        publish.write_snapshot(spark, folder, out)
    except FileExistsError:
        pass
    else:
        raise AssertionError("a complete snapshot was written twice")


def test_published_reports_match_their_queries(spark):
    folder = scale_dir("sf0.01")
    as_of = business_day(open_tables(spark, folder))
    out = os.path.join(tempfile.mkdtemp(prefix="reports-"), "reports")
    counts = {r.view_name: r.rows for r in publish.publish_reports(spark, folder, as_of, out).collect()}
    frames = publish.report_frames(spark, folder, as_of)
    for name in publish.REPORT_VIEWS:
        named = spark.table(f"library_reports.{name}")
        assert counts[name] == named.count() == frames[name].count()
        assert named.columns == frames[name].columns
        assert Counter(map(tuple, named.collect())) == Counter(map(tuple, frames[name].collect())), name


def test_all_names_switch_together(spark, tmp_path, monkeypatch):
    """A run that fails at any of its writes leaves every name on the version before."""
    folder, out, database = scale_dir("sf0.001"), str(tmp_path / "reports"), "switching_reports"
    early, late = dt.date(2024, 6, 1), dt.date(2024, 12, 1)

    def shown():
        return {name: Counter(map(tuple, spark.table(f"{database}.{name}").collect())) for name in publish.REPORT_VIEWS}

    publish.publish_reports(spark, folder, early, out, database)
    before = shown()
    write, switch = snapshot.write_table, publish._switch_to
    for failing in range(1, len(publish.REPORT_VIEWS) + 2):
        writes = iter(range(1, 100))

        def stop_or(step):
            def run(*args):
                if next(writes) == failing:
                    raise OSError("made up for the test")
                step(*args)

            return run

        monkeypatch.setattr(snapshot, "write_table", stop_or(write))
        monkeypatch.setattr(publish, "_switch_to", stop_or(switch))
        with pytest.raises(OSError):
            publish.publish_reports(spark, folder, late, out, database)
        assert shown() == before
    monkeypatch.undo()
    publish.publish_reports(spark, folder, late, out, database)
    frames = publish.report_frames(spark, folder, late)
    assert shown() == {name: Counter(map(tuple, df.collect())) for name, df in frames.items()} != before


def test_views_answer_sql_by_name(spark):
    folder = scale_dir("sf0.01")
    names = publish.register_views(spark, folder)
    assert set(publish.REPORT_VIEWS) <= set(names)
    n = spark.sql("SELECT count(*) AS n FROM current_inventory WHERE availability_status = 'Available'").first().n
    frames = publish.report_frames(spark, folder, business_day(open_tables(spark, folder)))
    assert n == frames["current_inventory"].where("availability_status = 'Available'").count()
    assert spark.sql("SELECT count(*) AS n FROM loans").first().n == read_table(spark, folder, "loans").count()
