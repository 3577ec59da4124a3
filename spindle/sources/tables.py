"""Reading the named input tables of a data folder with their explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spindle.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the data folder ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` as Parquet with its declared schema.

    The schema is given, not inferred, so a file with a drifted column type fails
    at the scan instead of silently changing downstream arithmetic.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def write_counts(spark: SparkSession, counts: Mapping[str, int], target: str) -> None:
    """Write how many values of each column could not be read, as ``value`` and ``n``."""
    rows = [(name, int(n)) for name, n in counts.items()]
    spark.createDataFrame(rows, "value string, n bigint").coalesce(1).write.mode("overwrite").parquet(target)
