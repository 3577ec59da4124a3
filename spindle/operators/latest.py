"""Latest version per key from feeds that re-send and re-scrape rows.

Versions of one key are the distinct rows sent for it. The current row is the greatest version
under an explicit ordering (for scrapes: newest scrape time first), so the result does not
depend on arrival order.

Nearly all rows of such feeds differ, so a task that combined the rows it reads would hold them
all, and packed files hold many. Rows are therefore dealt out by their whole content first, which
makes portions of bounded size. Copies meet there, and the versions of a key are reduced there
before they move on, so no task gets all versions of a key with a huge number of them.

Tables that take updates are plain Parquet in partitions, such as months or seasons. An update
reads and replaces only the partitions that its rows fall in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "n_versions"


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct rows, worked out after the rows are dealt out rather than in the tasks that read."""
    return rows.repartition(*rows.columns).distinct()


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_of: Callable[[DataFrame], Sequence[Column]],
) -> DataFrame:
    """One row per key: the greatest distinct version under ``order_of`` (ties broken by the
    values) and ``n_versions``."""
    distinct = _distinct(df.select(*keys, *values))
    best = F.max(F.struct(*order_of(distinct), F.struct(*values).alias("_v"))).alias("_best")
    reduced = distinct.groupBy(*keys).agg(best, F.count("*").alias(VERSIONS))
    return reduced.select(*keys, *[F.col(f"_best._v.{v}").alias(v) for v in values], VERSIONS)


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of a partitioned table; none before its first update."""
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _touched(rows: DataFrame, updates: DataFrame, part: str) -> DataFrame:
    """The rows in the partitions of the updates; partitions are few, and others are not read."""
    parts = [r[0] for r in updates.select(part).distinct().collect()]
    known = F.col(part).isin([p for p in parts if p is not None])
    return rows.where(known | F.col(part).isNull() if None in parts else known)


def _replace(rows: DataFrame, table: str, part: str) -> None:
    """Writes whole partitions; Spark puts them in place once all their files are written."""
    writer = rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part).parquet(table)


def add_versions(updates: DataFrame, table: str, part: str) -> None:
    """Adds the rows of ``updates`` that the table does not have yet; rows sent again change
    nothing. ``part`` names the column that parts the table."""
    stored = read_partitioned(updates.sparkSession, table, updates.schema)
    _replace(_distinct(_touched(stored, updates, part).union(updates)), table, part)


def replace_by_key(updates: DataFrame, table: str, keys: Sequence[str], part: str) -> None:
    """Puts each row of ``updates`` in the place of the one with its ``keys``.

    Meant for updates that carry a key's complete new value, such as the running state of a
    streaming aggregation, so replaying them is harmless. ``part`` is one of the keys."""
    stored = read_partitioned(updates.sparkSession, table, updates.schema)
    kept = _touched(stored, updates, part).join(updates.select(*keys), list(keys), "left_anti").select(*updates.columns)
    _replace(kept.union(updates), table, part)
