"""Pitcher season totals kept up to date while play files arrive.

The streaming aggregation keeps, per (pitcher, season), only sums, counts and
role-presence flags in Spark's state store, which is checkpointed. Each
micro-batch emits the updated keys with their complete state (update mode); the
run-credit rule, names and rates are applied to those rows, which then replace
their keys in the result table, which is parted by season. Because the rule is applied to the full state, it
holds however a pitcher's role rows are split over batches, and no watermark drops
late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spindle.operators.latest import read_partitioned, replace_by_key
from spindle.plans.pitching import (
    SEASON_COLUMNS,
    credit_runs,
    role_rows,
    season_parts,
    with_player_names,
)
from spindle.sources.schemas import PLAYS

RESULT = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in zip(
                SEASON_COLUMNS,
                ("string", "integer", "long", "long", "long", "long", "string", "string", "integer",
                 "double", "double", "double"),
            )
        ],
    }
)


def run_pitcher_season_stream(
    spark: SparkSession,
    source: str,
    players: DataFrame,
    table: str,
    checkpoint: str,
    all_roles: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every play file now available under ``source``, then return the result table.

    ``source`` is a folder or glob of Parquet play files. Rerunning with the same
    ``checkpoint`` picks up only files not processed before.
    """
    reader = spark.readStream.schema(PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parts = season_parts(role_rows(reader.parquet(source)))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        # the upsert reads the updated keys more than once; keep them instead of recomputing
        batch.persist()
        try:
            seasons = with_player_names(credit_runs(batch, all_roles), players)
            replace_by_key(seasons.select(*SEASON_COLUMNS), table, ["pitcher_id", "year"], "year")
        finally:
            batch.unpersist()

    query = (
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_partitioned(spark, table, RESULT)
