"""Published runs: where readers find the tables of the latest complete run.

Every run writes its tables to a folder of its own.  One record in the run log then makes all of them
current together; a run that fails leaves the earlier tables current and a record that says FAILED.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.session import ensure_checkpoint_dir, new_run_dir

LOG_SCHEMA = "run_name string, folder string, status string, recorded_at timestamp"


def _log_folder(spark: SparkSession, root: str | None) -> str:
    return os.path.join(root or ensure_checkpoint_dir(spark), "run-log")


@contextmanager
def publishing(spark: SparkSession, name: str, root: str | None = None) -> Iterator[str]:
    """Gives a new folder for a run's tables and makes it current when the block ends without an error."""
    folder = new_run_dir(spark, root, name)
    try:
        yield folder
    except Exception:
        record_run(spark, root, name, folder, "FAILED")
        raise
    record_run(spark, root, name, folder, "SUCCESS")


def record_run(spark: SparkSession, root: str | None, name: str, folder: str, status: str) -> None:
    """Add a run to the log.  With status SUCCESS its tables become current."""
    row = spark.createDataFrame([(name, folder, status, datetime.now())], LOG_SCHEMA)
    # A folder for each record, so that runs which end together do not disturb each other.
    row.coalesce(1).write.parquet(os.path.join(_log_folder(spark, root), f"run={os.path.basename(folder)}"))


def run_log(spark: SparkSession, root: str | None = None) -> DataFrame:
    """All runs under ``root`` (the shared checkpoint folder if not given); empty before the first."""
    try:
        return spark.read.parquet(_log_folder(spark, root)).drop("run")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_table(spark: SparkSession, run_name: str, table: str, root: str | None = None) -> DataFrame:
    """A table of the latest complete run of that name."""
    done = run_log(spark, root).where((F.col("run_name") == run_name) & (F.col("status") == "SUCCESS"))
    latest = done.orderBy(F.col("recorded_at").desc()).first()
    if latest is None:
        raise LookupError(f"no complete run of {run_name}")
    return spark.read.parquet(os.path.join(latest["folder"], table))
