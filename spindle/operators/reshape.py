"""Wide-to-long reshaping without joins: one generated row per variant of each input row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    ids: Sequence[str | Column],
    name: str,
    variants: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Emit one row per (input row, variant).

    ``variants`` maps a variant name to the fields it carries, for example
    ``{"era": {"label": col("era_label")}, "whip": {"label": col("whip_label")}}``.
    All variants must carry the same field names. The rows come from an ``inline``
    generator, so the input is scanned once and nothing is shuffled.
    """
    structs = [
        F.struct(F.lit(key).alias(name), *[c.alias(field) for field, c in fields.items()])
        for key, fields in variants.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def check_counts(totals: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Turn a one-row table of counts into ``(check, n)`` rows, one per name, 0 for null."""
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n"))
                    for c in checks
                ]
            )
        )
    )
