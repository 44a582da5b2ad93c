"""Reading the text tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from contextvars import ContextVar
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import new_run_dir

BROADCAST_ROWS = 1_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stored_paths: ContextVar[list[str] | None] = ContextVar("stored_paths", default=None)


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    Cuts the lineage, so work before it is not repeated, also when executors are lost. The
    shuffle files behind the table are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    paths = _stored_paths.get()
    if paths is not None:
        paths.append(path)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stores_result(function):
    """Make ``function`` store the DataFrame it returns, then delete the tables stored on the way.

    For steps whose intermediate tables are much larger than their result. Only folders that
    ``stored`` made during the call are deleted.
    """

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        paths: list[str] = []
        outer = _stored_paths.set(paths)
        try:
            result = function(*args, **kwargs)
        finally:
            _stored_paths.reset(outer)
        result = stored(result, function.__name__.replace("_", "-"))
        _delete(result.sparkSession, paths)
        return result

    return run


def _delete(spark: SparkSession, paths: list[str]) -> None:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in paths:
        folder = hadoop.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``limit`` narrow rows.

    The rows are counted first, so ``df`` should be cheap to read twice. Above the limit
    the join stays an ordinary shuffled one, whose skewed partitions Spark splits.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` for a function from one record batch to a dict of output columns."""
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, schema)


def add_up_sections(partial: DataFrame, dtype: str) -> dict[int, np.ndarray]:
    """Sum arrays of numbers, stored as bytes in ``sums``, over all rows of each ``section``.

    Rows are added as they stream through a task, so memory does not grow with their number.
    The sums come to the driver: sections must be few and of fixed size.
    """
    import pyarrow as pa

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for section, sums in zip(batch.column("section").to_pylist(), batch.column("sums").to_pylist()):
                part = np.frombuffer(sums, dtype)
                totals[section] = totals[section] + part if section in totals else part
        yield pa.RecordBatch.from_pydict(
            {"section": pa.array(totals, pa.int32()), "sums": pa.array([t.tobytes() for t in totals.values()], pa.binary())}
        )

    rows = partial.select("section", "sums").repartition("section").mapInArrow(add, "section int, sums binary").collect()
    return {r["section"]: np.frombuffer(r["sums"], dtype) for r in rows}
