"""A stored table that takes merges by key and rewrites only the buckets that a merge touches.

Rows are dealt to buckets by a hash of their key.  A merge writes the new state of the buckets it touches to a new
folder, and then one small commit record that makes all of them current together.  A merge that is interrupted
before its record leaves the earlier state readable; readers never have to compare versions of a row.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costline.session import new_run_dir

COMMIT_SCHEMA = "number bigint, bucket int, folder string, mark bigint"


class BucketStore:
    """A table under ``root``; ``key`` names the column that deals rows to ``buckets`` buckets.

    Without ``buckets`` each value of the key, which is then an integer, is a bucket of its own.  One writer at a
    time.  ``buckets`` must stay the same for all uses of one ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, key: str, buckets: int | None = 64):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)) if self.buckets else F.col(self.key)
        return rows.withColumn("bucket", bucket.cast("int"))

    def _commits(self) -> list:
        """The latest record of each bucket, of which there are as many as buckets at most."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(self.root, "commits", "*"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return log.groupBy("bucket").agg(F.max_by(F.struct("number", "folder", "mark"), "number").alias("last")).select(
            "bucket", "last.*").collect()

    def mark(self) -> int | None:
        """What the last merge was marked with; None before the first."""
        return max(((c["number"], c["mark"]) for c in self._commits()), default=(None, None))[1]

    def read(self, touched: set[int] | None = None) -> DataFrame:
        """All current rows, or those of the ``touched`` buckets."""
        paths = [os.path.join(c["folder"], f"bucket={c['bucket']}") for c in self._commits()
                 if c["folder"] and (touched is None or c["bucket"] in touched)]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: set[int], mark: int) -> None:
        """Make ``rows`` the whole content of the ``touched`` buckets, and ``mark`` the mark of the store.

        The rows may derive from ``read``: folders are never written twice.
        """
        folder = new_run_dir(self.spark, self.root, "data")
        self.with_bucket(rows).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
        filled = {r["bucket"] for r in self.spark.read.schema("bucket int").parquet(folder).distinct().collect()}
        number = max((c["number"] for c in self._commits()), default=0) + 1
        records = [(number, b, folder if b in filled else None, mark) for b in sorted(touched)]
        # A single file appears at once or not at all.
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.parquet(
            os.path.join(self.root, "commits", f"{number:010d}"))
