"""Link embeddings whose cosine similarity is at least 0.9, exactly.

On vectors of length 1 a cosine of ``c`` is a distance of ``sqrt(2 - 2c)``, so this is a range
join in a metric space. Every vector belongs to the cell of its nearest pivot. A pair from two
cells is compared in one of them, and the triangle inequality tells which vectors can have a
partner across the border, so that only those are copied there. Cells are then joined on their
own, large ones in blocks of bounded size. Links are counted where they are found and never
written out: each block only reports sums and enough links to keep its groups connected.

Where vectors have no structure, as random ones of many dimensions, almost all lie near a
border and the join comes close to comparing all pairs, in large matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfline.llm.components import connected_components
from shelfline.llm.tables import map_arrow, read, stored

COSINE = 0.9
BLOCK, MAX_PIVOTS, STRIPE = 8192, 2048, 1024
SLACK = 1e-5


def unit_rows(vectors: list[bytes], dtype: str) -> np.ndarray:
    """Vectors of length 1 in double precision, one per row."""
    rows = np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame, width: int, dtype: str) -> DataFrame:
    """``vec_id, vector``: bytes of ``width`` numbers, null where the vector can have no links."""

    def encode(batch):
        vectors = []
        for value in batch.column("embedding"):
            row = None if value.values is None else value.values.to_numpy(zero_copy_only=False).astype(dtype)
            good = row is not None and row.any() and np.isfinite(row).all()
            vectors.append(np.pad(row, (0, width - len(row))).tobytes() if good else None)
        return {"vec_id": batch.column("vec_id"), "vector": vectors}

    return map_arrow(embeddings.selectExpr("cast(vec_id as long) vec_id", "embedding"), encode, "vec_id long, vector binary")


def deal_to_cells(vectors: DataFrame, pivots: np.ndarray, cosine: float, dtype: str) -> DataFrame:
    """``cell, guest, id, copies, vector``: each vector at home, and as a guest across borders.

    With ``p`` the home pivot and ``q`` another one, a partner in the cell of ``q`` is at least as
    far away as the border between both, ``(d(v, q)^2 - d(v, p)^2) / (2 d(p, q))``.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-4
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    number = np.arange(len(pivots))
    lower = (number[:, None] + number) % 2 == 0
    compared_in_other = np.where(lower, number[:, None] > number, number[:, None] < number)

    def deal(batch):
        data = batch.column("vector").to_pylist()
        near = unit_rows(data, dtype) @ pivots.T
        home = near.argmax(1)
        border = (near[np.arange(len(home)), home][:, None] - near) / between[home]
        row, cell = np.nonzero((border <= reach) & compared_in_other[home])
        rows = np.concatenate([np.arange(len(home)), row])
        return {
            "cell": np.concatenate([home, cell]).astype(np.int32),
            "guest": np.arange(len(rows)) >= len(home),
            "id": batch.column("id").take(pa.array(rows)),
            "copies": batch.column("copies").take(pa.array(rows)),
            "vector": batch.column("vector").take(pa.array(rows)),
        }

    return map_arrow(vectors.select("id", "copies", "vector"), deal, "cell int, guest boolean, id long, copies long, vector binary")


def in_blocks(cells: DataFrame) -> DataFrame:
    """Copy each row to every pair of blocks in which it is compared: ``cell, kind, x, y, left``.

    Home vectors meet each other (kind 0) and the guests (kind 1); guests do not meet guests.
    """
    sizes = cells.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests")
    )
    pairs = """
        if(guest,
           transform(sequence(0, homes - 1), i -> struct(1 as kind, i as x, block as y, false as left)),
           concat(transform(sequence(0, homes - 1), i -> struct(0 as kind, least(i, block) as x, greatest(i, block) as y, block <= i as left)),
                  transform(filter(sequence(0, guests), i -> i < guests), i -> struct(1 as kind, block as x, i as y, true as left))))"""
    dealt = cells.join(F.broadcast(sizes), "cell").where("homes > 0")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes"))).cast("int"))
    return dealt.select("cell", F.explode(F.expr(pairs)).alias("pair"), "id", "copies", "vector").select("cell", "pair.*", "id", "copies", "vector")


def link_block(left: np.ndarray, right: np.ndarray, same: bool, cosine: float):
    """For each stripe of ``left``: its first row and the matrix of its links to ``right``."""
    left32, right32 = left.astype(np.float32), right.astype(np.float32)
    for start in range(0, len(left), STRIPE):
        near = left32[start : start + STRIPE] @ right32.T
        linked = near >= cosine
        i, j = np.nonzero(np.abs(near - np.float32(cosine)) < SLACK)
        linked[i, j] = np.einsum("ij,ij->i", left[start + i], right[j]) >= cosine
        if same:
            rows = np.arange(len(linked))
            linked[rows, start + rows] = False
        yield start, linked


def link_vectors(vectors: DataFrame, pivots: np.ndarray, cosine: float, dtype: str) -> DataFrame:
    """``a, b, links``: linked ids that keep groups connected, and numbers of links of ``a`` (``b`` null)."""

    def compare(table):
        side = table["left"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        units = unit_rows(table["vector"].to_pylist(), dtype)
        same = table["kind"][0].as_py() == 0 and table["x"][0] == table["y"][0]
        a, b = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(side), np.flatnonzero(~side))
        if not len(a) or not len(b):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        counts = np.zeros(len(ids), np.int64)
        group, linked_rows, partner = np.arange(len(b)), [], []
        for start, linked in link_block(units[a], units[b], same, cosine):
            counts[a[start : start + len(linked)]] += linked @ copies[b]
            if not same:
                counts[b] += copies[a[start : start + len(linked)]] @ linked
            for row in np.flatnonzero(linked.any(1)):
                columns = np.flatnonzero(linked[row])
                groups = group[columns]
                if groups.min() != groups.max():
                    group[np.isin(group, groups)] = groups.min()
                linked_rows.append(a[start + row])
                partner.append(columns[0])
        # Columns of one group are connected through the rows; each hangs on the group's first one.
        moved = np.flatnonzero(group != np.arange(len(b)))
        found = np.flatnonzero(counts)
        return pa.table(
            {
                "a": np.concatenate([ids[linked_rows], ids[b[moved]], ids[found]]) if linked_rows else ids[found],
                "b": pa.array([*ids[b[partner]], *ids[b[group[moved]]], *[None] * len(found)], pa.int64()),
                "links": pa.array([*[0] * (len(partner) + len(moved)), *counts[found]], pa.int64()),
            }
        )

    pairs = in_blocks(stored(deal_to_cells(vectors, pivots, cosine, dtype), "embedding-cells"))
    return pairs.groupBy("cell", "kind", "x", "y").applyInArrow(compare, "a long, b long, links long")


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``, ``component_id`` is the
    smallest ``vec_id`` that can be reached by links, and ``kept`` marks the row that bears it.
    Vectors that are null, empty, zero or hold nulls or infinite numbers have no links. Shorter
    vectors count as filled up with zeros. Equal vectors are compared once. Only ``vec_id`` and
    ``embedding`` are read.
    """
    dtype = "float32" if isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType) else "float64"
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = stored(usable_vectors(embeddings, max(width, 0), dtype).withColumn("key", F.md5("vector")), "embedding-vectors")
    equal = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    equal = stored(equal.where("id is not null"), "embedding-distinct")
    count = min(MAX_PIVOTS, -(-equal.count() // BLOCK))
    pivots = [bytes(r["vector"]) for r in equal.orderBy(F.xxhash64("id")).limit(count).collect()]
    result = rows.join(equal.select("key", "id", "copies"), "key", "left")
    if not pivots:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(link_vectors(equal, unit_rows(pivots, dtype), cosine, dtype), "embedding-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    component = F.coalesce("component_id", "id", "vec_id")
    return result.join(counts, "id", "left").join(components, "id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_embeddings(read(spark, folder, "embeddings"))
