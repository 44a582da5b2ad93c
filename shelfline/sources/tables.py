"""Typed scans of the library's tables.

Each table is one Parquet dataset named after it in a folder. Reads use the declared
schema, so column pruning and filter pushdown reach the scan and nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfline.model import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables(Mapping):
    """Lazily loaded tables of one snapshot, by name.

    ``Tables.from_folder(spark, path)`` reads on first use; ``Tables(frames)`` wraps
    DataFrames already at hand (tests, or the output of an earlier step).
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(loader=lambda name: read_table(spark, folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for new versions."""
        out = Tables(self._frames, self._loader)
        out._frames.update(frames)
        return out
