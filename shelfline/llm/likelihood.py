"""Score documents by how likely a model of the corpus finds them, by context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit, from the bytes before it. For
every context of up to ``DEPTH`` bytes and every node of the binary tree over the next byte, a
Krichevsky-Trofimov estimate counts the bits that followed in the training texts. The estimates
of all depths are mixed; a context's weight against longer ones is its share in the probability
that the whole training corpus has under the tree (``mixtures``).

Both the counts and the probabilities are distributed tables that grow with the corpus. Documents are
dealt into chunks. A chunk asks for each of its distinct strings of bytes once and gets
their probabilities back, so neither texts nor strings are joined one occurrence at a time. The
counts of words for a plain word model travel along.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.samples import fold_of
from shelfline.llm.tables import read, stored, stores_result

DEPTH = 5
END = 255
CHUNK_BYTES = 20_000_000
# Texts that a task unpacks at once. Their places must fit DOC_BITS beside a byte string.
BYTES_AT_ONCE = 700_000
DOC_BITS = 10
PENDING_STRINGS = 1_000_000
# Distinct strings, with eight bits each, that a task takes.
STRINGS_IN_TASK = 250_000


def lowered(docs: pa.Table) -> Iterator[list[bytes]]:
    """The lower-cased texts of ``docs``, some at a time, so that only these are unpacked."""
    # Workers are used again: what the chunk before left in Arrow's pool goes back first.
    pa.default_memory_pool().release_unused()
    texts, size = [], 0
    for batch in docs.select(["text"]).to_batches(max_chunksize=50):
        for text in batch.column(0).to_pylist():
            texts.append((text or "").encode("utf-8", "surrogatepass").lower())
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE or len(texts) == 1 << DOC_BITS:
                yield texts
                texts, size = [], 0
    if texts:
        yield texts


def byte_strings(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its context as one number, and how many of them each text has.

    Context bytes come first, the latest one highest; the byte itself is lowest. A text is followed by
    one ``END`` (no text holds that byte) and preceded by a context of nothing else.
    """
    gap = bytes([END]) * depth
    letters = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    codes = np.zeros(len(letters) - depth, np.int64)
    for back in (*range(1, depth + 1), 0):
        codes <<= 8
        codes |= letters[depth - back : len(letters) - back]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    after = np.cumsum(sizes + depth - 1) - depth + 1
    inside = np.ones(len(codes), bool)
    inside[after[:, None] + np.arange(depth - 1)] = False
    return codes[inside], sizes


def sums_by_text(texts: list[bytes], codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of the values of its byte strings; ``codes`` are sorted and hold all of them.

    Strings are sorted together with the place of their text, so that each distinct one is looked
    up once.
    """
    strings, sizes = byte_strings(texts)
    tagged = np.sort(strings << DOC_BITS | np.repeat(np.arange(len(texts)), sizes))
    strings = tagged >> DOC_BITS
    first = np.flatnonzero(np.diff(strings, prepend=-1))
    found = values[np.searchsorted(codes, strings[first])]
    return np.bincount(tagged & ((1 << DOC_BITS) - 1), np.repeat(found, np.diff(first, append=len(strings))), len(texts))


class StringCounts:
    """Distinct strings with their counts, merged whenever enough new ones have come."""

    def __init__(self):
        self.codes, self.n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(self, codes: np.ndarray, n: np.ndarray) -> None:
        self.codes.append(codes)
        self.n.append(n)
        if sum(map(len, self.codes[1:])) > PENDING_STRINGS:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        codes, place = np.unique(np.concatenate(self.codes), return_inverse=True)
        n = np.bincount(place, np.concatenate(self.n), len(codes)).astype(np.int64)
        self.codes, self.n = [codes], [n]
        return codes, n


ASKED = "chunk int, code long, word binary, n long"


def distinct_strings(docs: pa.Table) -> pa.Table:
    """The distinct byte strings and words of a chunk, with their counts in training documents."""
    strings, words = StringCounts(), Counter()
    for trains in (True, False):
        for texts in lowered(docs.filter(pc.equal(docs.column("trains"), trains))):
            codes, n = np.unique(byte_strings(texts)[0], return_counts=True)
            strings.add(codes, n * trains)
            for text in texts:
                words.update(text.split() if trains else dict.fromkeys(text.split(), 0))
    codes, n = strings.merge()
    chunk = docs.column("chunk")[0].as_py()
    return pa.table(
        {
            "chunk": pa.array([chunk] * (len(codes) + len(words)), pa.int32()),
            "code": pa.concat_arrays([pa.array(codes), pa.nulls(len(words), pa.int64())]),
            "word": pa.concat_arrays([pa.nulls(len(codes), pa.binary()), pa.array(list(words), pa.binary())]),
            "n": pa.concat_arrays([pa.array(n), pa.array(list(words.values()), pa.int64())]),
        }
    )


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x`` above 0, by Stirling's series."""
    rising, y = x, x + 7
    for i in range(1, 7):
        rising = rising * (x + i)
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(rising)


def _weighed(nodes: DataFrame) -> DataFrame:
    """Add each node's weight against longer contexts and its probability over the corpus.

    ``n`` bits followed the context, ``ones`` of them set; ``longer`` is the logarithm of the
    probability of the same bits under all longer contexts, null at full depth.
    """
    own = log_gamma(F.col("ones") + 0.5) + log_gamma(F.col("n") - F.col("ones") + 0.5) - log_gamma(F.col("n") + 1.0) - math.log(math.pi)
    nodes = nodes.withColumn("own", own)
    both = F.greatest("own", "longer") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("longer")))) - math.log(2)
    return nodes.select(
        "node",
        "n",
        "ones",
        F.when(F.col("longer").isNull(), 1.0).otherwise(1 / (1 + F.exp(F.col("longer") - F.col("own")))).alias("weight"),
        F.when(F.col("longer").isNull(), F.col("own")).otherwise(both).alias("log_p"),
    )


def _shorter(node: Column) -> Column:
    """The same bit under the context without its earliest byte."""
    return F.shiftleft(F.shiftright(node, 16), 8).bitwiseOR(node.bitwiseAND(F.lit(255)))


def _bits(strings: DataFrame) -> DataFrame:
    """A row for each of the eight bits of the last byte: its node under the full context, and the bit."""
    byte = F.col("code").bitwiseAND(F.lit(255))
    context = F.col("code") - byte
    steps = [
        F.struct((context + F.shiftright(byte, 8 - i) + (1 << i)).alias("node"), F.shiftright(byte, 7 - i).bitwiseAND(F.lit(1)).alias("bit"))
        for i in range(8)
    ]
    return strings.select("*", F.inline(F.array(*steps)))


@stores_result
def mixtures(strings: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``code, log10_p`` for ``code, n``: the probability of each string's last byte after the others.

    ``n`` counts the string in the training texts and may be 0. Weights are summed up from the
    longest contexts to the empty one, then predictions are mixed from there on down. A context that
    never occurred in training leaves the prediction to the longest one that did.

    Strings are dealt by their context and split into bits only then, as all nodes of a context are
    in the same task. All joins sort and merge: the tables compress so well that Spark would take them for small ones
    and gather them on the driver.
    """
    n_tasks = strings.count() // STRINGS_IN_TASK + 1

    def by_context(rows: DataFrame, string: str) -> DataFrame:
        return rows.withColumn("context", F.shiftright(string, 8)).repartition(n_tasks, "context")

    counts = _bits(by_context(strings, "code")).groupBy("context", "node")
    full = counts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bit")).alias("ones")).drop("context")
    levels = [stored(_weighed(full.withColumn("longer", F.lit(None).cast("double"))), "context-weights")]
    for _ in range(depth):
        shorter = levels[-1].groupBy(_shorter(F.col("node")).alias("node")).agg(
            F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.sum("log_p").alias("longer")
        )
        levels.append(stored(_weighed(shorter), "context-weights"))

    seen, estimate = F.col("n") > 0, (F.col("ones") + 0.5) / (F.col("n") + 1)
    mixed = None
    for level in reversed(levels):
        if mixed is None:
            above = level.withColumns({"sure": F.lit(0.0), "open": F.lit(1.0), "last": F.lit(0.5)})
        else:
            above = level.withColumn("shorter", _shorter(F.col("node"))).join(
                mixed.withColumnRenamed("node", "shorter").hint("merge"), "shorter"
            )
        mixed = above.select(
            "node",
            F.when(seen, F.col("sure") + F.col("open") * F.col("weight") * estimate).otherwise(F.col("sure")).alias("sure"),
            F.when(seen, F.col("open") * (1 - F.col("weight"))).otherwise(F.col("open")).alias("open"),
            F.when(seen, estimate).otherwise(F.col("last")).alias("last"),
        )
    one = mixed.select("node", (F.col("sure") + F.col("open") * F.col("last")).alias("p"))
    # A node stands for the first bits of the last byte, after a leading 1.
    nodes = by_context(one, "node").withColumn("first_bits", F.col("node").bitwiseAND(F.lit(255)))
    nodes = nodes.withColumn("left_bits", 9 - F.length(F.bin("first_bits")))
    byte = F.col("code").bitwiseAND(F.lit(255)) + 256
    on_path = F.call_function("shiftright", byte, F.col("left_bits")) == F.col("first_bits")
    is_set = F.call_function("shiftright", byte, F.col("left_bits") - 1).bitwiseAND(F.lit(1)) == 1
    strings = by_context(strings.select("code"), "code").alias("s")
    bits = strings.join(nodes.hint("merge").alias("n"), (F.col("s.context") == F.col("n.context")) & on_path)
    likely = F.log10(F.when(is_set, F.col("p")).otherwise(1 - F.col("p")))
    return bits.groupBy("s.context", "code").agg(F.sum(likely).alias("log10_p")).drop("context")


class WordCounts(dict):
    """Counts of words; those that are not listed stand in training once, like most words."""

    def __missing__(self, word: bytes) -> int:
        return 1


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"


def _scorer(train_docs: int, train_tokens: int, vocabulary: int):
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SCORES))
    unit = math.log10(train_tokens + vocabulary + 1)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = answers.filter(pc.is_valid(answers.column("word")))
        counts = WordCounts(zip(words.column("word").to_pylist(), words.column("n").to_pylist()))
        known, base, sizes = [], [], []
        for texts in lowered(docs):
            for text in texts:
                n = np.array([*map(counts.__getitem__, text.split()), train_docs])
                known.append((len(n), int((n > 0).sum())))
                base.append(float(np.log10(n + 1.0).sum() - len(n) * unit))
                sizes.append(len(text))
        del words, counts

        codes, values = (answers.column(c).filter(pc.is_valid(answers.column("code"))).to_numpy() for c in ("code", "log10_p"))
        in_order = np.argsort(codes)
        codes, values = codes[in_order], values[in_order].astype(float)
        likely = []
        for texts in lowered(docs):
            likely += sums_by_text(texts, codes, values).tolist()
        held_out = pc.invert(docs.column("trains"))
        columns = [docs.column("doc_id"), held_out, *zip(*known), [train_tokens] * len(known), base, likely, sizes]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return score


@stores_result
def score_likelihood(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows for which ``trains`` holds.

    ``score`` is the logarithm (base 10) of the probability of the lower-cased text and its end,
    ``base_score`` that of its words (split at white space) and an end, counted in training with one
    added. ``n_tokens`` counts words and the end, ``n_known`` those found in training,
    ``train_tokens`` all of training. ``-score / log10(2) / (n_bytes + 1)`` is the code length in bits
    per byte.

    Null texts count as empty and hold an end only. Rows with equal ids are scored one by
    one; a null ``trains`` counts as true. Without training rows, all bits are equally likely. Only
    ``doc_id``, ``text`` and the columns of ``trains`` are read. A document must fit a task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trains, F.lit(True)).alias("trains"))
    size, train_docs = rows.agg(F.sum(F.octet_length("text")), F.count_if("trains")).first()
    # Small inputs are spread too, but in few chunks, as each asks for its common strings anew.
    n_chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 8, (size or 0) // CHUNK_BYTES, 1)
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_chunks)).cast("int"))
    asked = stored(dealt.groupBy("chunk").applyInArrow(distinct_strings, ASKED), "asked-strings")

    total = F.sum("n").alias("n")
    words = stored(asked.where("word is not null").groupBy("word").agg(total), "word-counts")
    n_words, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    strings = stored(asked.where("code is not null").groupBy("code").agg(total), "string-counts")
    likely = mixtures(strings)

    likelihoods = asked.where("code is not null").select("chunk", "code").join(likely.hint("merge"), "code")
    counts = asked.where("word is not null").select("chunk", "word").join(words.where("n <> 1").hint("merge"), "word")
    answers = likelihoods.withColumn("log10_p", F.col("log10_p").cast("float")).unionByName(counts, allowMissingColumns=True)
    score = _scorer(train_docs, n_words + train_docs, vocabulary + (train_docs > 0))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; ``held_out`` marks the rest."""
    return score_likelihood(read(spark, folder, "documents", "doc_id", "text"), fold_of(7) != 2)
