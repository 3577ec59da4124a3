"""Ordered selections: first rows per group, top-k, and gap-free row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each ``by`` group under ``order``, numbered 1..n in ``rank``.

    ``order`` must break all ties for the result to be deterministic. A
    ``row_number() <= n`` filter is planned with a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group however large the group is.
    """
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` first rows of the whole table under ``order``, with ranks 1..k.

    Planned as a take-ordered (each task keeps its own best ``k``), and the ranks are
    assigned over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_num") -> DataFrame:
    """Number all rows 1..N in ``order`` without moving them into one task.

    The table is range-partitioned and sorted, each row is tagged with its position
    inside its partition, and the tagged table is checkpointed so that positions
    cannot change on recomputation. Per-partition row counts (one row per partition)
    give each partition its starting offset.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), 33)
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")
    )
    return numbered.drop("_pos", "_part", "_local", "_offset")
