import math

from pyspark.sql import functions as F

from shelfline.operators import risk
from shelfline.plans import risk as risk_jobs
from shelfline.sources.tables import read_table

from .conftest import scale_dir


def _log_loss(rows):
    eps = 1e-9
    total = sum(-(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps))) for y, p in rows)
    return total / len(rows)


def test_model_beats_the_base_rate_on_held_out_returns(spark):
    """Held-out loans lose their return before any feature is computed."""
    folder = scale_dir("sf0.1")
    loans, books, members, fines = (read_table(spark, folder, n) for n in ("loans", "books", "members", "fines"))
    since = risk.cut_off(loans)
    held_out = (F.col("loan_date") >= F.lit(since)) & F.col("return_date").isNotNull() & (F.abs(F.xxhash64("loan_id")) % 3 == 0)
    truth = loans.where(held_out).select("loan_id", (F.col("return_date") > F.col("due_date")).cast("double").alias("truth"))
    hidden = loans.withColumn("return_date", F.when(~F.coalesce(held_out, F.lit(False)), F.col("return_date")))
    hidden_fines = fines.join(truth, "loan_id", "left_anti")
    result = risk.late_return_risk(hidden, books, members, hidden_fines, lambda rows: rows.persist())
    scored = [(r.truth, r.late_risk) for r in result.scores.join(truth.where("truth is not null"), "loan_id").collect()]
    known = hidden.where((F.col("loan_date") >= F.lit(since)) & F.col("return_date").isNotNull())
    base = known.agg(F.avg((F.col("return_date") > F.col("due_date")).cast("double"))).first()[0]
    assert len(scored) > 1000
    assert _log_loss(scored) < _log_loss([(y, base) for y, _ in scored])


def test_every_open_loan_gets_a_probability(spark):
    folder = scale_dir("odd")
    scores = risk_jobs.late_return_risk(spark, folder)
    loans = read_table(spark, folder, "loans")
    assert scores.count() == loans.where(F.col("return_date").isNull()).count()
    bad = scores.where(F.col("late_risk").isNull() | (F.col("late_risk") < 0) | (F.col("late_risk") > 1))
    assert bad.count() == 0
