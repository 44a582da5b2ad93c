"""Remove long byte strings that occur more than once in the corpus, by suffix arrays.

A string of 400 bytes is repeated exactly if it is a common prefix of two neighbours in the
sorted order of all suffixes. That order is built in shards. Every window of 400 bytes has an
anchor, the place in it with the smallest hash of a few bytes, so equal windows have equal
anchors and go to the same shard. Windows whose surroundings of the anchor occur only once
cannot be repeated and stay behind; equal pieces of text enter a shard once. Anchors with more
different texts than a shard should hold are split into single windows, which are compared by their hashes.

1. Cut each text into runs of windows with a common anchor; find repeats inside the text.
2. Keep the runs of which the 200 bytes before or after the anchor occur again.
3. In each shard, sort the suffixes of the runs' texts by induced sorting and mark windows that
   share their whole length with a neighbour.
4. Remove all bytes that a marked window covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.grams import run_hashes
from shelfline.llm.suffixes import suffix_array
from shelfline.llm.tables import map_arrow, read, small_side, stored, stores_result

LENGTH = 400
SEED = 16
SHARD_BYTES = 2_000_000
DOCS_AT_ONCE = 100


def windows_of(letters: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` letters."""
    starts = np.arange(max(0, len(letters) - length + 1))
    return run_hashes(letters, starts, starts + length)


def anchors_of(seeds: np.ndarray, length: int) -> np.ndarray:
    """For each window, the last place in it with the smallest seed hash."""
    reach = length - SEED + 1
    least = (seeds & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(seeds), dtype=np.uint64))
    step = 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = reach - step
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)


def joined_spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans of bytes covered by windows that begin at ``starts`` (increasing)."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(starts[1:] > starts[:-1] + length) + 1
    return list(zip(starts[np.append(0, cuts)].tolist(), (starts[np.append(cuts - 1, len(starts) - 1)] + length).tolist()))


def cut_text(text: bytes, length: int):
    """Runs ``(first, last, seed, content, before, after)`` of windows with one anchor, and repeated spans.

    A window that was seen earlier in the text is in no run; all its places are in the spans.
    """
    letters = np.frombuffer(text, np.uint8)
    if len(letters) < length:
        return [np.zeros(0, np.int64)] * 6, []
    seeds = windows_of(letters, SEED)
    anchors = anchors_of(seeds, length)
    new, spans = np.ones(len(anchors), bool), []
    used = np.unique(seeds[np.unique(anchors)], return_counts=True)[1]
    if (used > 1).any():
        _, first, which, counts = np.unique(windows_of(letters, length), return_index=True, return_inverse=True, return_counts=True)
        spans = joined_spans(np.flatnonzero(counts[which] > 1), length)
        new[:] = False
        new[first] = True
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (new[1:] != new[:-1])) + 1
    first, last = np.append(0, change), np.append(change - 1, len(anchors) - 1)
    first, last = first[new[first]], last[new[first]]
    at, half = anchors[first], length // 2
    before = run_hashes(letters, np.maximum(at + SEED - half, 0), at + SEED)
    after = run_hashes(letters, at, np.minimum(at + half, len(letters)))
    content = run_hashes(letters, first, last + length)
    return [first, last, *(x.view(np.int64) for x in (seeds[at], content, before, after))], spans


def cut_documents(docs: DataFrame, length: int) -> DataFrame:
    """``doc, first, last, seed, content, side`` of all runs, a row per side of the anchor; repeated spans have no ``side``."""

    def cut(batch):
        columns = [[] for _ in range(6)]
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
            (first, last, seed, content, before, after), spans = cut_text((text.as_py() or "").encode("utf-8", "surrogatepass"), length)
            for side in (before, after):
                for column, values in zip(columns, (np.full(len(first), doc), first, last, seed, content, side)):
                    column.append(pa.array(values, pa.int64()))
            if spans:
                a, b = zip(*spans)
                for column, values in zip(columns, ([doc] * len(a), a, b, [0] * len(a), [0] * len(a), [None] * len(a))):
                    column.append(pa.array(values, pa.int64()))
        names = ("doc", "first", "last", "seed", "content", "side")
        return {n: pa.concat_arrays(c) if c else [] for n, c in zip(names, columns)}

    return map_arrow(docs.select("doc", "text"), cut, "doc long, first int, last int, seed long, content long, side long")


def occurring_again(runs: DataFrame) -> DataFrame:
    """The runs of which one side occurs at least twice. Rows stream through in order."""

    def select(batches):
        held, repeated = None, False
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if not table.num_rows:
                continue
            side = table["side"].to_numpy()
            like_before = np.append(repeated, side[1:] == side[:-1])
            yield from table.slice(0, len(side) - 1).filter(pa.array(like_before[:-1] | like_before[1:])).to_batches()
            held, repeated = table.slice(len(side) - 1), like_before[-1]
        if repeated:
            yield from held.to_batches()

    return runs.repartition("side").sortWithinPartitions("side").mapInArrow(select, runs.schema)


def texts_of_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``seed, doc, first, text``: the bytes that the windows of each run cover.

    If the different texts of a seed could exceed ``SHARD_BYTES``, each of their windows is a row instead,
    with its hash as ``seed`` and no ``text``.
    """

    def slice_texts(batch):
        columns = {"seed": [], "doc": [], "first": [], "text": []}
        for doc, text, runs_ in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("runs").to_pylist()):
            letters = text.as_py().encode("utf-8", "surrogatepass")
            for run in runs_:
                covered = letters[run["first"] : run["last"] + length]
                if run["frequent"]:
                    windows = windows_of(np.frombuffer(covered, np.uint8), length).view(np.int64).tolist()
                    columns["seed"] += windows
                    columns["doc"] += [doc] * len(windows)
                    columns["first"] += range(run["first"], run["last"] + 1)
                    columns["text"] += [None] * len(windows)
                    continue
                columns["seed"].append(run["seed"])
                columns["doc"].append(doc)
                columns["first"].append(run["first"])
                columns["text"].append(covered)
        return columns

    frequent = stored(runs.select("seed", "content").distinct().groupBy("seed").count().where(F.col("count") > SHARD_BYTES // (2 * length)), "frequent-anchors")
    runs = runs.join(small_side(frequent.select("seed", F.lit(True).alias("frequent"))), "seed", "left")
    of_doc = runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last", "seed", "frequent")).alias("runs"))
    both = docs.join(of_doc, "doc").select("doc", "text", "runs")
    arrow = pa.schema([("seed", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("text", pa.binary())])

    def slice_some(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                yield pa.RecordBatch.from_pydict(slice_texts(batch.slice(start, DOCS_AT_ONCE)), arrow)

    return both.mapInArrow(slice_some, "seed long, doc long, first int, text binary")


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places of windows that another window of the texts equals."""
    sizes = np.array([len(t) for t in texts])
    starts = np.append(0, np.cumsum(sizes + 1))
    letters = np.append(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2, 0)
    letters[starts[1:] - 1] = 1
    whole = np.zeros(len(letters), np.int64)
    np.add.at(whole, starts[:-1], 1)
    np.add.at(whole, starts[:-1] + sizes - length + 1, -1)
    whole = np.cumsum(whole) > 0
    order = suffix_array(letters, 258, length)
    order = order[whole[order]]
    windows = run_hashes(letters, order, order + length)
    same = windows[1:] == windows[:-1]
    marked = np.zeros(len(letters), bool)
    marked[order[1:][same]] = True
    marked[order[:-1][same]] = True
    return [np.flatnonzero(marked[a : a + n]) for a, n in zip(starts, sizes)]


def spans_in_shards(texts: DataFrame, length: int) -> DataFrame:
    """``doc, first, last`` (exclusive) of bytes that windows repeated in other texts cover."""

    def search(batches):
        shard: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
        size, current = 0, None
        window, held = None, []
        for batch in batches:
            again = []
            for seed, doc, first, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    if seed == window:
                        again += [*held, (doc, first, first + length)]
                        held = []
                    else:
                        window, held = seed, [(doc, first, first + length)]
                    continue
                if seed != current and size >= SHARD_BYTES:
                    yield spans_of(shard)
                    shard, size = {}, 0
                current = seed
                places = shard.setdefault(seed, {}).setdefault(text, [])
                size += 0 if places else len(text)
                places.append((doc, first))
            yield as_batch(again)
        yield spans_of(shard)

    def spans_of(shard):
        single = [(t, p) for texts_ in shard.values() if len(texts_) > 1 for t, p in texts_.items()]
        found = repeated_windows([t for t, _ in single], length) if single else []
        rows = [(doc, first, windows) for (_, places), windows in zip(single, found) if len(places) == 1 for doc, first in places]
        equal = [(t, p) for texts_ in shard.values() for t, p in texts_.items() if len(p) > 1]
        rows += [(doc, first, np.arange(len(t) - length + 1)) for t, places in equal for doc, first in places]
        return as_batch([(doc, a, b) for doc, first, windows in rows for a, b in joined_spans(first + windows, length)])

    def as_batch(spans):
        return pa.RecordBatch.from_arrays(
            [pa.array([s[i] for s in spans], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["doc", "first", "last"]
        )

    return texts.repartition("seed").sortWithinPartitions("seed").mapInArrow(search, "doc long, first int, last int")


def merged_spans(spans: DataFrame) -> DataFrame:
    """``spans`` with most of those that overlap or touch joined, so that a text has few."""

    def merge(batches):
        for batch in batches:
            doc, first, last = (c.to_numpy() for c in batch.columns)
            if len(doc):
                starts = np.append(0, np.flatnonzero((doc[1:] != doc[:-1]) | (first[1:] > last[:-1])) + 1)
                columns = [doc[starts], first[starts], np.maximum.reduceat(last, starts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], batch.schema.names)

    in_order = spans.select("doc", "first", "last").repartition("doc").sortWithinPartitions("doc", "first")
    return in_order.mapInArrow(merge, "doc long, first int, last int")


@stores_result
def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc, first, last`` (exclusive) of bytes to remove; spans may overlap."""
    runs = runs_to_compare(docs, length)
    across = spans_in_shards(texts_of_runs(docs, runs.where("seed is not null"), length), length)
    return merged_spans(runs.where("seed is null").select("doc", "first", "last").unionByName(across))


@stores_result
def runs_to_compare(docs: DataFrame, length: int) -> DataFrame:
    """``doc, first, last, seed, content`` (a hash) of runs that may be repeated; spans repeated in one text have no ``seed``."""
    cut = stored(cut_documents(docs, length), "repeats-runs")
    again = occurring_again(cut.where("side is not null")).select("doc", "first", "last", "seed", "content").distinct()
    within = cut.where("side is null").select("doc", "first", "last", F.lit(None).cast("long").alias("seed"), F.lit(0).cast("long").alias("content"))
    return again.unionByName(within)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    Every byte of the UTF-8 text that lies in a string of ``length`` bytes which also starts
    anywhere else, in this text or another, is removed; the first place is no exception.
    ``n_spans`` counts the removed runs, ``kept`` is what remains, as bytes, since a character may
    be cut. Strings never reach across texts. Null and empty texts have no bytes. Repeated rows are
    texts of their own. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    of_doc = repeated_spans(docs, length).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))

    def remove(batch):
        columns = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans_ in zip(batch.column("text"), batch.column("spans").to_pylist()):
            letters = (text.as_py() or "").encode("utf-8", "surrogatepass")
            kept, end, removed, count = [], 0, 0, 0
            for span in spans_ or ():
                if span["first"] > end or not count:
                    kept.append(letters[end : span["first"]])
                    count += 1
                    removed, end = removed + span["last"] - span["first"], span["last"]
                elif span["last"] > end:
                    removed, end = removed + span["last"] - end, span["last"]
            kept.append(letters[end:])
            for name, value in zip(list(columns)[1:], (len(letters), removed, count, b"".join(kept))):
                columns[name].append(value)
        return columns

    both = docs.join(of_doc, "doc", "left").select("doc_id", "text", "spans")
    return map_arrow(both, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    cleaned = remove_repeats(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
