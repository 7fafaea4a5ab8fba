"""Input tables of one data folder.

Every input is one Parquet dataset named after the table.  Frames are read
lazily, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "gl_lines",
    "budget_lines",
    "activity_lines",
    "view_rows",
    "fx_quotes",
    "ecb_feeds",
    "mapping_rules",
    "allocation_rules",
    "cost_objects",
    "alert_rules",
    "view_labels",
    "gl_inventory",
    "extract_files",
    "late_rates",
    "mutual_rules",
    "centre_tree",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables in ``folder``; any table can be replaced by a frame."""

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, **merged)

    @cached_property
    def names(self) -> tuple:
        return TABLE_NAMES
