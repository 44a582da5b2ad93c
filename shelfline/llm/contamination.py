"""Find passages of benchmark items in training documents by a positional inverted index.

The index lists, for every word that occurs in a benchmark item, where it stands in every
document. An item's passage of ``window`` words can only stand where its rarest words stand,
so the short lists of those words, each moved back by the word's place in the item, are
intersected first and give the few places to look at. There the lists of the item's other
words follow. Unbroken runs of at least ``window`` matching words are exact matches; rare
words of an item that stand close to each other without such a run are proximity matches.

Everything runs in Spark's own operators; no Python code sees the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import read, small_side, stored, stores_result
from shelfline.llm.words import LOWER, SPLIT_PATTERN, UPPER

WINDOW = 10
SLOP = 20
NEAR_TERMS = 4
RARE = 2
END = -1


def words_of(text) -> F.Column:
    """The words of a text column, in order; null and empty texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SPLIT_PATTERN), "")


@dataclass(frozen=True)
class PositionalIndex:
    """``items``: item, item_id, place, term, length. ``postings``: doc, doc_id, place, term.

    ``doc`` numbers the rows of the documents, so rows with equal or null ids stay apart.
    Every document has one more posting, of the term ``END``, at its number of words.
    """

    items: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, benchmark: DataFrame) -> PositionalIndex:
    """Index all words that benchmark items and documents share, and store the lists."""
    benchmark = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = benchmark.distinct().withColumn("item", F.monotonically_increasing_id())
    words = stored(
        words.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")), "benchmark-words"
    )
    ending = docs.sparkSession.createDataFrame([("", END)], "word string, term long")
    terms = stored(words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).unionByName(ending), "benchmark-terms")
    postings = (
        docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
        .select("doc", "doc_id", F.posexplode(F.array_append(words_of(F.col("text")), F.lit(""))).alias("place", "word"))
        .join(small_side(terms), "word")
        .select("doc", "doc_id", "place", "term")
    )
    return PositionalIndex(words.join(terms, "word").drop("word"), stored(postings, "postings"))


def rarest_terms(index: PositionalIndex, window: int, rare: int = RARE) -> DataFrame:
    """For each window of each item, its ``rare`` rarest terms: ``item, at, term``.

    Windows with a term that no document holds are left out.
    """
    counts = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    terms = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("place").alias("at"), "term")).over(ahead))
    return (
        index.items.join(counts, "term", "left")
        .withColumn("terms", terms)
        .where((F.col("place") <= F.col("length") - window) | (F.col("place") == 0))
        .where("terms[0].n > 0")
        .select("item", F.explode(F.slice("terms", 1, rare)).alias("rarest"))
        .select("item", "rarest.at", "rarest.term")
        .distinct()
    )


def candidate_places(index: PositionalIndex, window: int = WINDOW) -> DataFrame:
    """``doc, item, start, at``: where items would start, by the postings of their rarest terms.

    ``at`` lists the places in the item of the rare terms that agree on the start.
    """
    found = index.postings.join(small_side(rarest_terms(index, window)), "term")
    return found.groupBy("doc", "item", (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("at"))


def exact_matches(index: PositionalIndex, candidates: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, item_id, first, last``: unbroken runs of at least ``window`` words of an item.

    An item with fewer words matches as a whole.
    """
    lengths = index.items.where("place = 0").select("item", F.least("length", F.lit(RARE)).alias("needed"))
    likely = candidates.join(small_side(lengths), "item").where(F.size("at") >= F.col("needed")).select("doc", "item", "start")
    expected = (
        likely.join(small_side(index.items), "item")
        .select("doc", "item", "item_id", "length", "start", "term", (F.col("start") + F.col("place")).alias("place"))
        .where("place >= 0")
    )
    docs = small_side(likely.select("doc").distinct())
    postings = index.postings.join(docs, "doc", "left_semi").select("doc", "place", "term")
    in_order = Window.partitionBy("doc", "item", "start").orderBy("place")
    return (
        expected.join(postings, ["doc", "place", "term"])
        .withColumn("run", F.col("place") - F.row_number().over(in_order))
        .groupBy("doc", "item", "item_id", "length", "start", "run")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= F.least(F.col("length"), F.lit(window)))
        .select("doc", "item_id", "first", "last")
    )


def proximity_matches(candidates: DataFrame, slop: int = SLOP, terms: int = NEAR_TERMS) -> DataFrame:
    """``doc, item``: ``terms`` rare terms of an item stand within ``slop`` words of their order in it."""
    near = Window.partitionBy("doc", "item").orderBy("start").rangeBetween(0, slop)
    close = candidates.withColumn("close", F.size(F.array_distinct(F.flatten(F.collect_list("at").over(near)))))
    return close.where(F.col("close") >= terms).select("doc", "item").distinct()


@stores_result
def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items``.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive words of an item
    (of the whole item, if it is shorter); ``n_items`` the items concerned, whose ids, sorted as
    text and joined by commas, ``items_sha256`` digests. Documents and items without words match
    nothing. An item without an id counts for hits only. Repeated rows are judged one by one.
    """
    index = build_index(docs, benchmark)
    candidates = stored(candidate_places(index, window), "contamination-candidates")
    hits = stored(exact_matches(index, candidates, window), "contamination-matches")
    words = hits.select("doc", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    items = hits.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    near = proximity_matches(candidates).groupBy("doc").agg(F.count("*").alias("n_near_items"))
    result = index.postings.where(F.col("term") == END).select("doc", "doc_id", F.col("place").cast("long").alias("n_words"))
    for part in (words, items, near):
        result = result.join(part, "doc", "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return result.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
