"""Late-return risk: the chance that an open loan comes back after its due date.

Learned with a logistic regression from Spark ML, whose fitting is distributed (gradients
are tree-aggregated over the partitions). What is known is split at a cut-off date, so the
model learns from nothing that a loan's own outcome has touched:

* histories come from loans returned before the cut-off: the late-return rate of the
  member, of the book and of its category, each smoothed towards the overall rate with
  ``SMOOTHING`` pseudo-loans, so a member with two returns is not scored as 0% or 100%
  late; the member's number of returns (log scale); and fines from before the cut-off that are
  Unpaid;
* the model is fitted on loans that began on or after it (label: returned after the due date);
* open loans are scored with the same histories.

The loan period in days (``due_date - loan_date``) and the membership age in years at the loan
date are features too. Every history is one grouped aggregate joined back by key; nothing
is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import status_is

# Pseudo-loans at the overall rate added to every history.
SMOOTHING = 10.0
# The model is fitted on loans of so many days up to the latest loan.
RECENT_DAYS = 365
FEATURES = (
    "loan_days",
    "member_rate",
    "book_rate",
    "category_rate",
    "member_returns_log",
    "member_unpaid_fines",
    "membership_years",
)


def labelled_loans(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans with their category and, for returned ones, ``late`` as 0 or 1."""
    return loans.join(books.select("book_id", "category_id"), "book_id", "left").select(
        "loan_id",
        "member_id",
        "book_id",
        "category_id",
        "loan_date",
        "due_date",
        "return_date",
        F.when(F.col("return_date").isNotNull(), (F.col("return_date") > F.col("due_date")).cast("double")).alias(
            "late"
        ),
    )


def _history(returned: DataFrame, key: str) -> DataFrame:
    return returned.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("double").alias(f"{key}__n"), F.sum("late").alias(f"{key}__late")
    )


def _smoothed(key: str, prior: float) -> Column:
    """Smoothed late rate of ``key``'s history."""
    n, late = (F.coalesce(F.col(f"{key}__{part}"), F.lit(0.0)) for part in ("n", "late"))
    return (late + F.lit(SMOOTHING * prior)) / (n + F.lit(SMOOTHING))


def cut_off(loans: DataFrame) -> dt.date:
    """``RECENT_DAYS`` before the latest loan."""
    latest = loans.agg(F.max("loan_date")).first()[0] or dt.date.today()
    return latest - dt.timedelta(days=RECENT_DAYS)


def features(loans: DataFrame, books: DataFrame, members: DataFrame, fines: DataFrame, since: dt.date) -> DataFrame:
    """Open loans, and those that began on or after ``since``, with the model's features and label.

    ``late`` is null for open loans. Histories hold only what was known before ``since``.
    """
    all_loans = labelled_loans(loans, books)
    returned = all_loans.where(F.col("late").isNotNull() & (F.col("return_date") < F.lit(since)))
    wanted = all_loans.where(F.col("return_date").isNull() | (F.col("loan_date") >= F.lit(since)))
    prior = returned.agg(F.avg("late")).first()[0]
    prior = 0.0 if prior is None else float(prior)
    unpaid = (
        fines.where(status_is("payment_status", "Unpaid") & (F.col("fine_date") < F.lit(since)))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).cast("double").alias("member_unpaid_fines"))
    )
    joined = (
        wanted.join(_history(returned, "member_id"), "member_id", "left")
        .join(_history(returned, "book_id"), "book_id", "left")
        .join(_history(returned, "category_id"), "category_id", "left")
        .join(unpaid, "member_id", "left")
        .join(members.select("member_id", "membership_date"), "member_id", "left")
    )
    return joined.select(
        "loan_id",
        "member_id",
        "book_id",
        "loan_date",
        "due_date",
        "return_date",
        "late",
        F.coalesce(F.datediff("due_date", "loan_date").cast("double"), F.lit(0.0)).alias("loan_days"),
        _smoothed("member_id", prior).alias("member_rate"),
        _smoothed("book_id", prior).alias("book_rate"),
        _smoothed("category_id", prior).alias("category_rate"),
        F.log1p(F.coalesce("member_id__n", F.lit(0.0))).alias("member_returns_log"),
        F.coalesce(F.col("member_unpaid_fines"), F.lit(0.0)).alias("member_unpaid_fines"),
        F.coalesce(F.datediff("loan_date", "membership_date") / F.lit(365.25), F.lit(0.0)).alias("membership_years"),
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the scaled logistic regression on labelled feature rows."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="__raw", handleInvalid="keep"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="__features", labelCol="late", probabilityCol="__prob", regParam=0.001, maxIter=100
            ),
        ]
    )
    return pipeline.fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``late_risk``, the predicted chance of a late return."""
    scored = model.transform(rows)
    return scored.withColumn("late_risk", vector_to_array(F.col("__prob"))[1]).drop(
        "__raw", "__features", "rawPrediction", "__prob", "prediction"
    )


@dataclass
class RiskResult:
    scores: DataFrame  # loan_id, member_id, book_id, loan_date, due_date, late_risk
    model: PipelineModel


def late_return_risk(
    loans: DataFrame,
    books: DataFrame,
    members: DataFrame,
    fines: DataFrame,
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> RiskResult:
    """Score every open loan (no return date) with a model fitted on recent returned loans.

    ``store`` keeps the feature rows, which fitting reads many times.
    """
    rows = store(features(loans, books, members, fines, cut_off(loans)))
    model = fit(rows.where(F.col("late").isNotNull()))
    scored = score(model, rows.where(F.col("return_date").isNull()))
    return RiskResult(
        scored.select("loan_id", "member_id", "book_id", "loan_date", "due_date", "late_risk"), model
    )
