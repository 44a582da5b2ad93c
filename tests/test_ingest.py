import os
import tempfile

from pyspark.sql import functions as F

from shelfline.operators import integrity
from shelfline.operators.ingest import LOAD_ORDER
from shelfline.plans import ingest
from shelfline.sources.snapshot import read_snapshot_table
from shelfline.sources.tables import Tables, read_table

from .conftest import scale_dir


def test_ingest_keeps_only_rows_that_pass_every_rule(spark):
    folder = scale_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "snapshot")
    summary = {r.table_name: r for r in ingest.ingest_tables(spark, folder, out).collect()}
    assert set(summary) == set(LOAD_ORDER)
    frames = {name: read_snapshot_table(spark, out, name) for name in LOAD_ORDER}
    for name in LOAD_ORDER:
        distinct = read_table(spark, folder, name).distinct().count()
        row = summary[name]
        assert row.rows_kept + row.rows_quarantined == distinct, name
        assert frames[name].count() == row.rows_kept
    t = Tables({**frames, "member_updates": read_table(spark, folder, "member_updates").limit(0),
                "loan_updates": read_table(spark, folder, "loan_updates").limit(0)})
    assert integrity.check_row_rules(t).count() == 0
    assert integrity.check_foreign_keys(t).count() == 0
    assert integrity.check_types(t).count() == 0
    assert integrity.check_unique(t).count() == 0
    assert integrity.check_enums(t).count() == 0
    quarantine = spark.read.parquet(os.path.join(out, "_quarantine", "*.parquet"))
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert sum(r.rows_quarantined for r in summary.values()) > 0
    reasons = {r[0] for r in quarantine.select(F.explode("reasons")).distinct().collect()}
    assert "quarantined parent member_id" in reasons
    lost = quarantine.where(F.array_contains("reasons", "missing parent member_id") & (F.col("table_name") == "loans"))
    lost = lost.select(F.get_json_object("row", "$.member_id").cast("long").alias("member_id"))
    assert lost.join(read_table(spark, folder, "members"), "member_id").count() == 0
