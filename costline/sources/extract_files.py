"""Annual extracts delivered as whole CSV files: every line becomes a parsed row or a reject with its reason.

Files are cut into lines by Spark, so a broken line costs no other line, and a long file is no single record
to later steps.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.plans.views import CANONICAL_OF_SOURCE, parsed_fields
from costline.session import new_run_dir
from costline.settings import DEFAULT, Settings

# What a file of each name holds.
MEASURE_OF_FILE = {
    "adirecte_cout.csv": "DIRECT_ALLOCATION",
    "aindirecte_cout.csv": "INDIRECT_ALLOCATION",
    "cout_par_fcc.csv": "COST_CENTRE_COST",
    "recette_pf.csv": "SERVICE_REVENUE",
}
# Other names of columns.
_ALSO = {"famille": "FAMILLES", "sous_famille": "SOUS_FAMILLES"}
# Stands for a comma between fields; no text may hold this code point.
_CUT = "\uffff"
_PLACE = ["file_id", "line_no", "measure_type"]


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line whose quotes are balanced; commas within double quotes do not separate."""
    # Of the parts between quotes every other one lies outside of them.
    parts = F.transform(F.split(line, '"'), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", _CUT)).otherwise(part))
    unquoted = lambda field: F.when(field.rlike('(?s)^".*"$') & (F.length(field) > 1), F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.transform(F.split(F.array_join(parts, '"'), _CUT), unquoted)


def extract_file_lines(files: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per line after the first of each known file, with ``reason`` where it cannot be parsed.

    ``files`` holds file_id, file_name and content.  The first line names the columns.  Empty lines are left out.
    Rejected lines keep their text in ``raw_line``; parsed lines have the canonical columns of extract rows.
    """
    measures = F.create_map(*[F.lit(x) for pair in MEASURE_OF_FILE.items() for x in pair])
    lines = files.select("file_id", F.try_element_at(measures, F.col("file_name")).alias("measure_type"),
                         F.split(F.regexp_replace("content", "^\ufeff", ""), "\r?\n").alias("lines")).where("measure_type is not null")
    lines = lines.withColumn("header", csv_fields(F.get("lines", F.lit(0)))).select(
        "file_id", "measure_type", "header", F.posexplode("lines").alias("at", "line")).where("at > 0 and line <> ''")
    quotes = F.length("line") - F.length(F.translate("line", '"', ""))
    # Fields of a line with an open quote would mean nothing.
    fields = F.when(quotes % 2 == 0, csv_fields(F.col("line")))
    lines = lines.select("*", fields.alias("fields")).withColumn("reason", F.when(F.col("fields").isNull(), "BAD_QUOTE").when(
        F.size("fields") != F.size("header"), "FIELD_COUNT"))

    def value(name: str) -> Column:
        names = [n for n in (name.upper(), _ALSO.get(name)) if n]
        found = F.coalesce(*[F.nullif(F.array_position("header", n), F.lit(0).cast("bigint")) for n in names])
        return F.get("fields", (found - 1).cast("int"))

    good = F.col("reason").isNull()
    sources = [value(c).alias(c) for c in ("annee", *CANONICAL_OF_SOURCE, "montant", "devise")]
    rows = lines.select("file_id", (F.col("at") + 1).alias("line_no"), "measure_type", "reason",
                        F.when(~good, F.col("line")).alias("raw_line"), *sources)
    parsed = rows.select(*_PLACE, "reason", "raw_line", *parsed_fields(settings))
    return parsed.select(*parsed.columns[:5], *[F.when(good, F.col(c)).alias(c) for c in parsed.columns[5:]])


def load_extract_files(spark: SparkSession, files: DataFrame, folder: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write parsed rows and rejected lines to tables of their own under ``folder`` and return both."""
    folder = folder or new_run_dir(spark, name="extract-files")
    lines = extract_file_lines(files, settings)
    # One pass over the files: the folder name of each kind is a partition.
    lines.withColumn("kind", F.when(F.col("reason").isNull(), "rows").otherwise("rejects")).write.partitionBy("kind").parquet(folder)
    return spark.read.schema(lines.schema).option("basePath", folder).parquet(os.path.join(folder, "*"))
