"""Shared steps of the corpus operators: reading tables, fixed splits, stored
intermediate tables, and text pieces for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from spindle.workspace import run_dir

#: Words end at these characters only; other Unicode spaces belong to words.
WORD_BREAKS = "[ \\t-\\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str | Column, folds: int) -> Column:
    """A fixed fold number per key: crc32 of the key's text, modulo ``folds``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives Spark the table's true size, so
    that it broadcasts the table only if it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, with the rows dealt by ``key``, so that a join on it moves only its
    other side."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    table = f"{name}_{path.rpartition('/')[2]}".replace("-", "_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(parts, key).saveAsTable(table, path=path)
    dealt = spark.table(table)
    # Only the name goes; the files stay.
    spark.sql(f"DROP TABLE {table}")
    return dealt


def widened(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as name=type."""
    return StructType([*df.schema.fields, *(StructField(k, DataType.fromDDL(v)) for k, v in columns.items())])


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def pieces(texts: list[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Runs of neighbouring texts of about ``limit`` characters, with their first position.

    Keeps a task's working arrays small however many rows an Arrow batch has. Null is
    the empty text.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def runs(batches: Iterator[pa.RecordBatch], text: str | int = "text", limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose texts have about ``limit`` bytes, so that what a task
    derives from a run stays small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))[: batch.num_rows]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    # Spark keeps the Python process for later tasks; give back what it no longer needs.
    pa.default_memory_pool().release_unused()


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with their bits well mixed (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
