"""Mix sources to target weights by repeating documents a random number of times.

Each source has a target share of the mix. A document of a source with ``n`` documents is
repeated ``share * total / n`` times on average: its number of copies is read off the Poisson
distribution with that mean at a point fixed by the document's id and the seed, so a run
can be repeated. The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import read, small_side

FLATTENING = 0.5
LARGEST_STEP = 500.0


def poisson_inverse(mean: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Smallest k with P(X <= k) > point for Poisson X; means up to ``LARGEST_STEP``."""
    copies = np.zeros(len(mean), np.int64)
    term = np.exp(-mean)
    reached = term.copy()
    open_ = np.flatnonzero(point >= reached)
    k = 0
    while len(open_):
        k += 1
        term[open_] *= mean[open_] / k
        copies[open_] = k
        reached[open_] += term[open_]
        open_ = open_[(point[open_] >= reached[open_]) & ((k < mean[open_]) | (term[open_] > 1e-18))]
    return copies


def poisson_copies(mean: pd.Series, hashes: pd.Series) -> pd.Series:
    """Copies of each row by its hash; a large mean is drawn as a sum of equal smaller ones.

    Each part has a point of its own, from the row's hash and the part's number.
    """
    mean, hashes = mean.to_numpy(np.float64), hashes.to_numpy(np.int64).view(np.uint64)
    parts = np.maximum(1, np.ceil(mean / LARGEST_STEP)).astype(np.int64)
    total = np.zeros(len(mean), np.int64)
    for i in range(int(parts.max(initial=0))):
        rows = np.flatnonzero(parts > i)
        total[rows] += poisson_inverse(mean[rows] / parts[rows], points_of(hashes[rows], i))
    return pd.Series(total)


def points_of(hashes: np.ndarray, part: int) -> np.ndarray:
    """Points in [0, 1) that are independent between parts."""
    mixed = hashes + np.uint64(part * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(12)) / float(1 << 52)


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None) -> DataFrame:
    """``source_key, mean_copies``: how often a document of each source is repeated on average.

    Without ``weights``, a source's share is its number of documents to the power
    ``FLATTENING``, so small sources gain. A source missing from ``weights`` gets no copies.
    ``total`` is the size of the mix, by default that of the input.
    """
    sizes = docs.groupBy(_source_key().alias("source_key")).agg(F.count("*").alias("n"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("n", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame([(f"={k}", float(w)) for k, w in weights.items()], "source_key string, weight double")
        wanted = sizes.join(given, "source_key", "left").fillna(0.0, ["weight"])
    sums = wanted.agg(F.sum("weight").alias("weights"), F.sum("n").alias("all"))
    size = F.col("all") if total is None else F.lit(total)
    return wanted.join(F.broadcast(sums)).select(
        "source_key", F.coalesce(F.try_divide(F.col("weight") * size, F.col("weights") * F.col("n")), F.lit(0.0)).alias("mean_copies")
    )


def _source_key():
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in random order.

    Adds ``copy_number`` (from 1; a column of that name is replaced). Documents without a
    source form a source of their own. Repeated rows count as often as they stand and get
    equal numbers of copies; null and empty texts are treated like others. An empty table
    gives an empty mix. Skew does no harm: the small table of rates is broadcast (joined by a
    shuffle above the size limit), and copies are dealt out by a hash of id and number.
    """
    rates = small_side(source_rates(docs, weights, total))
    copies = F.pandas_udf(poisson_copies, "long")
    # The input's columns travel in a struct, so that their names cannot clash with those used here.
    row = F.struct(*(f"`{c}`" for c in docs.columns if c != "copy_number")).alias("row")
    drawn = (
        docs.select(row, _source_key().alias("source_key"), F.xxhash64("doc_id", F.lit(seed)).alias("hash"))
        .join(rates, "source_key")
        .withColumn("copies", copies("mean_copies", "hash"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy_number"))
        .withColumn("place", F.xxhash64("row.doc_id", "copy_number", F.lit(seed + 1)))
    )
    return drawn.repartition("place").sortWithinPartitions("place").select("row.*", "copy_number")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed with flattened source weights."""
    return mix_sources(read(spark, folder, "documents"))
