"""Writing tables and complete snapshots.

Parquet files cannot be updated in place, so every write goes to a new folder. A
snapshot is a folder with one sub-folder per table and a completion marker written last;
readers use only folders that carry the marker, so they see the previous snapshot or the
complete new one, never a part.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.model import SCHEMAS

MARKER = "_SNAPSHOT_COMPLETE"

# Tables laid out by status for status filters, and sorted by date inside files so that
# Parquet min/max statistics skip row groups on date ranges.
PARTITION_COLUMNS = {"loans": "status", "fines": "payment_status", "reservations": "status"}
SORT_COLUMNS = {
    "loans": "loan_date",
    "fines": "fine_date",
    "reservations": "reservation_date",
    "member_status_audit": "changed_at",
}

# Folder names cannot tell an empty status from none, so the files of a snapshot hold it as well.
EXACT_STATUS = "exact_status"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system (local or distributed)."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, partition_by: str | None = None, sort_by: str | None = None) -> None:
    """Write one table to a new folder; refuses to overwrite an existing one."""
    out = df
    if sort_by:
        # Spark keeps this order only if the partition column comes first.
        out = out.sortWithinPartitions(*filter(None, (partition_by, sort_by)))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    reader = spark.read
    if table is not None:
        reader = reader.schema(SCHEMAS[table])
    return reader.parquet(path)


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Persist tables as one new complete snapshot and report rows written per table.

    Each table is written once; row counts come from the written files' footers through
    a count over the new folder, not from a second evaluation of the inputs.
    """
    if exists(spark, f"{folder}/{MARKER}"):
        raise FileExistsError(f"snapshot already complete at {folder}")
    counts = []
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        status = PARTITION_COLUMNS.get(name)
        exact = df.withColumn(EXACT_STATUS, F.col(status)) if status else df
        write_table(exact, path, status, SORT_COLUMNS.get(name))
        counts.append((name, spark.read.parquet(path).count()))
    write_text(spark, f"{folder}/{MARKER}", json.dumps({"tables": dict(counts)}))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a complete snapshot with its declared schema and column order."""
    if not exists(spark, f"{folder}/{MARKER}"):
        raise FileNotFoundError(f"no complete snapshot at {folder}")
    status = PARTITION_COLUMNS.get(name)
    schema = StructType([*SCHEMAS[name].fields, *([StructField(EXACT_STATUS, StringType())] if status else [])])
    df = spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    if status:
        # Two branches instead of one expression, so that filters on the status still select folders.
        unnamed = df.where(F.col(status).isNull()).withColumn(status, F.col(EXACT_STATUS))
        df = df.where(F.col(status).isNotNull()).unionByName(unnamed)
    return df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])
