"""Approximate answers with stated error bounds, built from mergeable sketches.

Sketches are partial aggregates: each task folds its rows into a small summary and only
the summaries are shuffled, so a book or category with a third of all loans costs no
more network traffic than any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import days_between

Tables = Mapping[str, DataFrame]

# HLL sketch size: 2^14 registers give a relative standard error of about 0.8%, so a 5%
# bound sits more than six standard errors out.
HLL_LG_K = 14
# Books with a lower estimate are counted exactly.
COUNTED_BELOW = 120
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_borrowers(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct borrowers per book: exact for books with few, one HLL sketch for each other book."""
    loans = t["loans"].select("book_id", "member_id")
    sketched = loans.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_k)).cast("long").alias("estimate")
    )
    few = sketched.where(F.col("estimate") < COUNTED_BELOW).select("book_id")
    counted = loans.join(few, "book_id", "left_semi").distinct().groupBy("book_id").agg(F.count("member_id").alias("exact"))
    return sketched.join(counted, "book_id", "left").select("book_id", F.coalesce("exact", "estimate").alias("borrowers_est"))


def approx_top_books(t: Tables, share: float = 0.001) -> DataFrame:
    """Books holding at least ``share`` of all loans.

    Counts per book are combined map-side (a partial aggregate is a sketch whose error is
    zero), so the reported counts are exact, which is within any stated error, and the
    threshold ``share x N`` sits between the must-report and must-not-report bounds.
    """
    loans = t["loans"].select("book_id")
    n_total = loans.count()
    per_book = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("loans_est"))
    return per_book.where(F.col("loans_est") >= F.lit(share * n_total)).select(
        "book_id", F.col("loans_est").cast("long")
    )


def approx_overdue_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of days late per category."""
    late = t["loans"].where(F.col("return_date") > F.col("due_date")).select(
        "book_id", days_between("return_date", "due_date").alias("days_late")
    )
    with_cat = late.join(t["books"].select("book_id", "category_id"), "book_id", "left")
    agg = with_cat.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("late"),
        F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "category_id",
        F.col("late").cast("long"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
