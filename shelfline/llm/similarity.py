"""Group documents whose sets of word 5-grams overlap by a Jaccard similarity of 0.8 or more.

Documents are paired through the n-grams that they share: a task holds the n-grams of one hash range
and works through each one's documents in a stream. The shared n-grams only name candidates; their
overlaps are then counted from the whole texts, pair by pair. Bounds that follow from the sets' sizes
keep almost all pairs from being formed:

* Two sets can only be similar if they share one of their rarest n-grams, the first fifth in
  an order by frequency. Only those are looked at.
* Sizes may differ by a fifth at most, and the place of the rarest shared n-gram in both orders
  limits how many can be shared.

Equal sets count as one document. For each n-gram, documents are first paired only with its
first document, then with their neighbours in a random order. Only those that are not
connected by such pairs are paired with all others, so a group of many near copies costs about as
much as its size. All these pairs are counted exactly, and no link between groups is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.grams import distinct_grams
from shelfline.llm.tables import add_up_sections, map_arrow, read, small_side, stored, stores_result

SIMILAR_PERCENT = 80
COUNTERS, SECTIONS = 1 << 20, 64


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n, sum1, sum2`` (equal for equal sets), and how often n-grams occur.

    The frequencies stand in rows of their own, with ``section`` and ``sums``: counters of hashed
    n-grams, added up per task.
    """
    schema = "doc_id long, n long, sum1 long, sum2 long, section int, sums binary"
    names = ["doc_id", "n", "sum1", "sum2", "section", "sums"]
    types = [pa.int64()] * 4 + [pa.int32(), pa.binary()]

    def batch_of(*columns):
        size = max(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else pa.array(c, t) for c, t in zip(columns, types)], names)

    def describe(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            n, sum1, sum2 = [], [], []
            for text in batch.column("text"):
                grams = distinct_grams(text.as_py())
                np.add.at(counts, grams % np.uint64(COUNTERS), 1)
                n.append(len(grams))
                sum1.append(int(_signed(grams.sum(keepdims=True))[0]))
                sum2.append(int(_signed((grams * (grams | np.uint64(1))).sum(keepdims=True))[0]))
            yield batch_of(batch.column("doc_id").to_pylist(), n, sum1, sum2, None, None)
        yield batch_of(None, None, None, None, range(SECTIONS), [p.tobytes() for p in counts.reshape(SECTIONS, -1)])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(describe, schema)


def rare_grams(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``gram, doc, size, place`` of each document's rarest n-grams; ``place`` counts from the rarest."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def select(batch):
        columns = {"gram": [], "doc": [], "size": [], "place": []}
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            grams = distinct_grams(text.as_py())
            if not len(grams):
                continue
            least = -(-len(grams) * SIMILAR_PERCENT // 100)
            count = len(grams) - least + 1
            first = np.lexsort((grams, shared.value[grams % np.uint64(COUNTERS)]))[:count]
            columns["gram"].append(_signed(grams[first]))
            columns["doc"].append(np.full(count, doc))
            columns["size"].append(np.full(count, len(grams), np.int32))
            columns["place"].append(np.arange(count, dtype=np.int32))
        return {k: np.concatenate(v) if v else [] for k, v in columns.items()}

    return map_arrow(docs.select("doc_id", "text"), select, "gram long, doc long, size int, place int")


def paired_in_columns(entries: DataFrame, order: Column | str, with_first: bool) -> DataFrame:
    """Each document of an n-gram with another one of it, whose values are in columns ``other_*``.

    That is the n-gram's first document in the given order, or else the one before. N-grams of
    one document are left out. Rows stream through in order, so an n-gram may have any number of
    documents.
    """
    values = [f for f in entries.schema if f.name != "gram"]
    names = ["gram", *(f"other_{f.name}" for f in values), *(f.name for f in values)]
    kinds = [f.dataType.simpleString() for f in values] * 2
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, ["bigint", *kinds]))

    def pair(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if last is not None:
                columns = [np.concatenate([x, c]) for x, c in zip(last, columns)]
            places = np.arange(len(columns[0]))
            new = np.append(True, columns[0][1:] != columns[0][:-1])
            other = np.maximum.accumulate(np.where(new, places, 0)) if with_first else places - 1
            rest = np.flatnonzero(~new)
            last = [c[other[-1:]] if with_first else c[-1:] for c in columns]
            data = [columns[0][rest], *(c[other[rest]] for c in columns[1:]), *(c[rest] for c in columns[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(d) for d in data], names)

    rows = entries.select("gram", *(f.name for f in values))
    return rows.repartition("gram").sortWithinPartitions("gram", order).mapInArrow(pair, schema)


def may_be_similar(size1: str, place1: str, size2: str, place2: str) -> Column:
    """False where two sets cannot be similar if this is the rarest n-gram that they share.

    Then nothing before its places is shared, and what follows must suffice. Similar sets pass
    with their rarest shared n-gram, so rows of the others need not be kept.
    """
    s1, p1, s2, p2 = map(F.col, (size1, place1, size2, place2))
    near = F.least(s1, s2) * 100 >= F.greatest(s1, s2) * SIMILAR_PERCENT
    return near & (F.least(s1 - p1, s2 - p2) * (100 + SIMILAR_PERCENT) >= (s1 + s2) * SIMILAR_PERCENT)


@stores_result
def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (columns ``a, b``) whose whole sets are similar, by exact counting."""
    pairs = stored(pairs, "similar-candidates")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similar-documents")

    texts = stored(docs.select("doc_id", "text").join(small_side(wanted), "doc_id", "left_semi"), "similar-texts")

    def compare(batch):
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = distinct_grams(x.as_py()), distinct_grams(y.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both > 0 and both * 100 >= (len(x) + len(y) - both) * SIMILAR_PERCENT)
        return {"a": batch.column("a"), "b": batch.column("b"), "similar": keep}

    # Texts are joined rather than their sets of hashes, which are larger and do not compress.
    with_x = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
    with_both = with_x.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    return map_arrow(with_both.select("a", "b", "x", "y"), compare, "a long, b long, similar boolean").where("similar").select("a", "b")


@stores_result
def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``, from its whole text.

    ``component_id`` is the smallest ``doc_id`` that can be reached from link to link. Texts
    without words have no n-grams and link with nothing; a text of fewer than five words has one.
    Rows with equal ids count as one document that is as similar as any of them; a row without
    an id gets no component. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    described = stored(describe_sets(docs), "similar-descriptions")
    sets = described.where("section is null").select("doc_id", "n", "sum1", "sum2")
    equal = sets.where("n > 0 and doc_id is not null").groupBy("n", "sum1", "sum2").agg(F.min("doc_id").alias("first_doc"))
    copies = sets.join(equal, ["n", "sum1", "sum2"]).where("doc_id <> first_doc")
    copies = stored(copies.select(F.col("first_doc").alias("a"), F.col("doc_id").alias("b")), "similar-copies")
    counted = add_up_sections(described.where("section is not null"), "int64")
    frequencies = np.concatenate([counted[i] for i in range(SECTIONS)]) if counted else np.zeros(COUNTERS, np.int64)

    single = docs.where("doc_id is not null").join(small_side(copies.select(F.col("b").alias("doc_id"))), "doc_id", "left_anti")
    columns = stored(paired_in_columns(rare_grams(single, frequencies), "doc", True), "similar-columns")
    groups = connected_components(similar_pairs(docs, possible_pairs(columns, "other_")))
    entries = columns.select("gram", "doc", "size", "place").unionByName(
        columns.select("gram", *(F.col(f"other_{c}").alias(c) for c in ("doc", "size", "place"))).distinct()
    )
    for everyone in (False, True):
        entries = stored(unconnected_entries(entries, groups), "similar-open")
        if everyone:
            pairs = entries.join(entries.select("gram", *(F.col(c).alias(f"other_{c}") for c in entries.columns if c != "gram")), "gram")
        else:
            pairs = paired_in_columns(entries, F.xxhash64("doc", "gram"), False)
        links = similar_pairs(docs, possible_pairs(pairs.where(F.col("group") != F.col("other_group")), "other_"))
        groups = connected_components(_stars(groups).unionByName(links))
    components = connected_components(_stars(groups).unionByName(copies))
    return sets.join(components, sets["doc_id"] == components["id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def possible_pairs(rows: DataFrame, prefix: str) -> DataFrame:
    """Distinct ``a, b`` of the paired documents that may be similar."""
    near = rows.where(may_be_similar("size", "place", f"{prefix}size", f"{prefix}place"))
    return near.select(F.least("doc", f"{prefix}doc").alias("a"), F.greatest("doc", f"{prefix}doc").alias("b")).distinct()


def unconnected_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries, with their document's ``group``, of n-grams that occur in several groups."""
    group_of = groups.select(F.col("id").alias("doc"), F.col("component_id").alias("found"))
    known = entries.select("gram", "doc", "size", "place").join(group_of, "doc", "left")
    known = known.select("gram", "doc", "size", "place", F.coalesce("found", "doc").alias("group"))
    mixed = known.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return known.join(mixed.select("gram"), "gram", "left_semi")


def _stars(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("component_id").alias("a"), F.col("id").alias("b"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by similar texts."""
    return group_similar(read(spark, folder, "documents"))
