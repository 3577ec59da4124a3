"""The streaming jobs run over a data folder's table files, to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.sources.tables import read_table, table_path
from spindle.streaming.calendar import run_calendar_stream
from spindle.streaming.pitcher_seasons import run_pitcher_season_stream
from spindle.workspace import run_dir


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: file streams take folders or patterns, not single files."""
    return path[:-1] + f"[{path[-1]}]"


def pitcher_season_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "pitcher_season_stream")
    return run_pitcher_season_stream(
        spark,
        _as_glob(table_path(root, "plays")),
        read_table(spark, root, "players"),
        f"{base}/table",
        f"{base}/checkpoint",
    )


def calendar_stream_latest_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "calendar_stream_latest")
    return run_calendar_stream(spark, _as_glob(table_path(root, "calendar")), f"{base}/table", f"{base}/checkpoint")
