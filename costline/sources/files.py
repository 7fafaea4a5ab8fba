"""File and database sources that land inputs in the table shapes the jobs read.

CSV files are read as text with a declared schema (never inferred) so codes
keep their leading zeros and dirty values reach the lenient parsers intact.
Only empty fields are missing; the text ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costline.functions.dates import date_to_cyyddd, to_date_value

# French extract headers (singular or plural) and the source column each one fills.
VIEW_HEADERS = {
    "annee": "annee", "annees": "annee",
    "code_cc": "code_cc", "codes_cc": "code_cc",
    "desc_cc": "desc_cc",
    "famille": "famille", "familles": "famille",
    "sous_famille": "sous_famille", "sous_familles": "sous_famille",
    "categorie": "categorie", "categories": "categorie",
    "produit_fini": "produit_fini", "produits_finis": "produit_fini",
    "compte": "compte", "comptes": "compte",
    "montant": "montant", "montants": "montant",
    "devise": "devise", "devises": "devise",
}
VIEW_SOURCE_COLUMNS = ["annee", "code_cc", "desc_cc", "famille", "sous_famille", "categorie", "produit_fini",
                       "compte", "montant", "devise"]


def _text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    header = spark.read.option("header", True).option("encoding", encoding).csv(path).columns
    schema = StructType([StructField(c, StringType(), True) for c in header])
    return (spark.read.schema(schema).option("header", True).option("encoding", encoding).option("escape", '"')
            .option("nullValue", "").option("emptyValue", "").csv(path))


def read_view_csv(spark: SparkSession, files: dict, extract_id: int = 0, encoding: str = "UTF-8",
                  default_currency: str | None = None) -> DataFrame:
    """Extract CSV files (one per view name) as landed view rows: text columns, renamed, absent ones NULL."""
    out = None
    for view, path in files.items():
        raw = _text_csv(spark, path, encoding)
        renamed = raw.select(*[F.col(f"`{c}`").alias(VIEW_HEADERS[c.strip().lower()]) for c in raw.columns
                               if c.strip().lower() in VIEW_HEADERS])
        cols = []
        for c in VIEW_SOURCE_COLUMNS:
            if c in renamed.columns:
                cols.append(F.col(c))
            elif c == "devise" and default_currency:
                cols.append(F.lit(default_currency).alias(c))
            else:
                cols.append(F.lit(None).cast("string").alias(c))
        part = renamed.select(F.lit(view).alias("view_name"), F.lit(extract_id).cast("bigint").alias("extract_id"),
                              *cols)
        out = part if out is None else out.unionByName(part)
    return out


def read_text_table(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Any loader CSV (budgets, activity, mapping rules, FX quotes) as text columns for the loaders to parse."""
    return _text_csv(spark, path, encoding)


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, date_from, date_to, ledger_type: str = "AA",
                     properties: dict | None = None, partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """General-ledger lines of one ledger type and inclusive date range from a database.

    The date bounds are encoded as CYYDDD so the predicate runs in the database, and the read is split
    into ``partitions`` ranges of the encoded date, each fetched by its own task.
    """
    lo = date_to_cyyddd(to_date_value(date_from))
    hi = date_to_cyyddd(to_date_value(date_to))
    query = f"(SELECT * FROM {table} WHERE GLDGJ BETWEEN {lo} AND {hi} AND TRIM(GLLT) = '{ledger_type}') ledger"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query).option("fetchsize", fetch_size)
    reader = reader.option("partitionColumn", "GLDGJ").option("lowerBound", lo).option("upperBound", hi + 1)
    reader = reader.option("numPartitions", partitions)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
