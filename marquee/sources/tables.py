"""Reading the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import INPUTS

INPUT_TABLES = tuple(INPUTS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as Parquet under ``root`` (``<root>/<name>.parquet``).

    Input tables are read with their declared schema: no footer is opened to
    infer it, and a file with a drifted type fails instead of changing a report.
    """
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
