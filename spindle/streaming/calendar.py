"""Current calendar state kept up to date while scrape files arrive.

Each micro-batch is merged into a table of all versions, from which the current rows are taken
by the same rule as in the batch job: the newest scrape wins whatever order rows arrive in,
nothing is dropped for lateness, and a replayed batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.plans.availability import CALENDAR_KEYS, CALENDAR_VALUES, current_calendar, merge_calendar
from spindle.sources.schemas import CALENDAR


def run_calendar_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge every calendar file now available under ``source``; return the current rows."""
    reader = spark.readStream.schema(CALENDAR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_calendar(batch, table)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_calendar(spark, table).select(*CALENDAR_KEYS, *CALENDAR_VALUES)
