"""Writing report tables: appends, slice replacement, full reloads and exports.

Report tables are Parquet folders partitioned by their date columns. A slice
(for example ``fetch_date = L``) is one folder of the table; it is replaced
with Spark's overwrite mode, so every partition under the slice is cleared,
including those that receive no new rows, and the new rows are written.
A table's columns are kept beside it, so it can be read while it has no rows.
Running the same replacement twice leaves the same table, so a replayed load
is harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def _folder_value(value) -> str:
    """Partition folder text of a static value (dates as ISO days)."""
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    text = str(value)
    if any(ch in text for ch in '/\\=%:"') or not text:
        raise ValueError(f"unsupported static partition value: {value!r}")
    return text


def _keep_schema(df: DataFrame, path: str, static: dict[str, object] | None = None) -> None:
    """Store the table's columns, with those that only its folder names hold."""
    for name, value in (static or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    df.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}.columns")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       static: dict[str, object] | None = None, gather: bool = True) -> None:
    """Replace one slice of the partitioned Parquet table at ``path`` with ``df``.

    ``static`` gives values for a leading part of ``partition_by``; that slice's
    folder is overwritten as a whole (static overwrite), so every partition
    below it disappears unless ``df`` has rows for it again. Without ``static``,
    exactly the partitions present in ``df`` are replaced (dynamic overwrite).
    Running the same replacement twice leaves the same table.

    Rows are gathered by partition, so that each has few files. Without ``gather`` every task
    writes the rows it has, which spares a shuffle of rows that are only kept for a while.
    """
    static = static or {}
    prefix = partition_by[:len(static)]
    if set(prefix) != set(static):
        raise ValueError(f"static partitions {list(static)} must lead {partition_by}")
    dynamic = partition_by[len(static):]
    target = "/".join([path.rstrip("/"), *[f"{c}={_folder_value(static[c])}" for c in prefix]])
    rows = df.drop(*prefix)
    if dynamic and gather:
        # group rows by their target partition so each writes few files; adaptive
        # execution splits a partition that is too large and merges small ones
        rows = rows.hint("rebalance", *dynamic)
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if static else "dynamic")
    if dynamic:
        writer = writer.partitionBy(*dynamic)
    writer.parquet(target)
    _keep_schema(df, path, static)


def replace_days(df: DataFrame, path: str, column: str, days: list[dt.date]) -> None:
    """Replace the rows of ``days`` in the table at ``path``, which is partitioned by ``column``.

    ``df`` holds rows of those days only; a stored day for which it has none is cleared.
    """
    stored = set()
    if table_exists(df.sparkSession, path):
        stored = {r[0] for r in read_stored(df.sparkSession, path).where(F.col(column).isin(days))
                  .select(column).distinct().collect()}
    replace_partitions(df, path, [column])
    if stored:
        for day in stored - {r[0] for r in df.select(column).distinct().collect()}:
            replace_partitions(df.limit(0), path, [column], {column: day})


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; existing rows are never touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_schema(df, path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Empty the table and reload it whole from ``df`` (which must not read ``path``)."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_schema(df, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored report table (partition columns are restored from folder names)."""
    columns = spark.read.parquet(f"{path.rstrip('/')}.columns").schema
    return spark.read.schema(columns).option("basePath", path).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a report table was ever written at ``path``, with or without rows."""
    try:
        read_stored(spark, path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def export_report(df: DataFrame, path: str, labels: dict[str, str] | None = None,
                  fmt: str = "csv") -> None:
    """Write a report to a new folder with display headers and ISO dates, as CSV or JSON."""
    out = df
    if labels:
        out = out.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    else:
        writer.option("dateFormat", "yyyy-MM-dd").json(path)
