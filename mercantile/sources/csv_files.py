"""CSV exports of the raw tables: reading them by header name, and writing them.

Conventions: a header row; text double-quoted when needed, inner quotes
doubled, so a field may hold commas and line breaks; an empty quoted field
is empty text and an empty unquoted field is NULL; timestamps as
``YYYY-MM-DD HH:MM:SS``. Reading is ``multiLine`` so quoted line breaks stay
inside their field; Spark then splits work per file rather than per block,
so exports should be written as many files, as Spark writes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.functions.columns import strict_cast
from mercantile.sources.raw import RAW_SCHEMAS, RAW_TABLES
from mercantile.sources.tables import replace_table, write_csv

# A NULL marker no real field holds, so that only an unquoted empty field is NULL.
_NULL_MARKER = "\u0000"
# Tables whose text may hold line breaks. Their files can't be split; all others are read by several tasks each.
MULTILINE_TABLES = frozenset({"raw_reviews"})


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from a folder of CSV files, binding columns by header name.

    Every field is read as text and cast to the declared type by name;
    extra columns are ignored and a missing one is an error. A malformed
    number or time fails the job.
    """
    schema = RAW_SCHEMAS[table]
    text = (
        spark.read.option("header", True)
        .option("multiLine", table in MULTILINE_TABLES)
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema if f.name not in text.columns]
    if missing:
        raise ValueError(f"{table} export at {path} lacks columns {missing}")
    columns = []
    for field in schema:
        dtype = field.dataType.simpleString()
        col = F.col(field.name)
        columns.append((col if dtype == "string" else strict_cast(col, dtype, field.name)).alias(field.name))
    return text.select(*columns)


def load_raw_files(spark: SparkSession, csv_root: str, target_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Load ``<csv_root>/<table>/`` CSV folders into typed Parquet raw tables.

    Writes ``<target_dir>/<table>.parquet`` for each table, replacing earlier
    contents, and returns one row per table with the number of rows loaded.
    """
    counts = []
    for table in tables:
        loaded = read_raw_csv(spark, f"{csv_root.rstrip('/')}/{table}", table)
        written = replace_table(loaded, f"{target_dir.rstrip('/')}/{table}.parquet")
        counts.append(
            written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(table).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)
