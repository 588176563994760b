"""Writing core, mart and score tables, and the shared work folder.

Tables are Parquet folders replaced as a whole on each run, so a job that is
stopped and started again ends with the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a DataFrame is read several times.

    Uses a reliable checkpoint in the shared folder when one is configured,
    so the data survives the loss of an executor; otherwise keeps it in
    memory and on disk, where a lost block is recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or fully replace the Parquet table at ``path``; returns the table as written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name``, so SQL users can query the DataFrame."""
    df.createOrReplaceTempView(name)
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row, keeping text exactly (edge spaces, quotes, line breaks)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def export_scores(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list | None = None) -> None:
    """Export a score table for other tools as Parquet or CSV with a header row.

    ``sort_by`` keeps the rows best first in the exported files: the sort is
    a range-partitioned global sort, so file order follows row order.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        write_csv(out, path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def table_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written table: table_name and the row count read back from it."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        for name, path in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
