"""Delimited files whose columns differ from file to file.

Files come as rows of ``path`` and ``content``, as :func:`text_files` reads them or as a table
holds them. Each has its own header, and columns are found by name: case and outer spaces do
not count, and a space is an underscore. A file that lacks a needed column gives no records; it
is set aside under the name of that column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spindle.sources.tables import write_counts

#: Records handed to Spark at a time.
BATCH = 20_000


def text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Whole text files as rows of ``path`` and ``content``; folders are read with all below them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", F.decode("content", "UTF-8").alias("content"))


def read_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per record: ``path``, ``missing`` and the needed ``columns`` as exact text.

    Fields may be quoted, and then hold commas, line breaks and doubled quotes; lines end in LF
    or CR LF. An empty field, quoted or not, and ``NA`` are null, as are fields that a short
    record lacks. Blank lines are no records. A file without one of the columns gives a single
    row with its name in ``missing``. Each file is read in one task, in portions.
    """
    columns = list(columns)
    size = BATCH

    def read(batches: Iterator) -> Iterator:
        import csv
        import io
        import sys

        import pyarrow as pa

        csv.field_size_limit(sys.maxsize)

        def table(path: str, missing: str | None, rows: list, places: list):
            def field(row: list, i: int) -> str | None:
                return row[i] if i < len(row) and row[i] not in ("", "NA") else None

            fixed = [pa.array([x] * len(rows), pa.string()) for x in (path, missing)]
            found = [pa.array([field(row, i) for row in rows], pa.string()) for i in places]
            return pa.record_batch([*fixed, *found], ["path", "missing", *columns])

        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                # Only LF parts lines here; the reader drops the CR before it.
                records = csv.reader(io.StringIO((content.as_py() or "").removeprefix("\ufeff"), newline="\n"))
                header = [name.strip().lower().replace(" ", "_") for name in next(records, [])]
                absent = [c for c in columns if c not in header]
                if absent:
                    yield table(path, absent[0], [[]], [0] * len(columns))
                    continue
                places, rows = [header.index(c) for c in columns], []
                for record in records:
                    if record:
                        rows.append(record)
                    if len(rows) == size:
                        yield table(path, None, rows, places)
                        rows = []
                yield table(path, None, rows, places)

    schema = ", ".join(f"`{name}` string" for name in ("path", "missing", *columns))
    return files.select("path", "content").mapInArrow(read, schema)


def load_records(
    files: DataFrame, columns: Sequence[str], values: Mapping[str, Column], unreadable: Mapping[str, Column], target: str
) -> DataFrame:
    """Write the files' records to ``target`` as typed rows, and return them.

    ``values`` are the columns of the result, taken from the needed text ``columns``. Below
    ``target`` are three tables from one reading of the files: ``rows/set_aside=false``, the
    result; ``rows/set_aside=true``, the ``path`` and ``missing`` column of each file that was
    left out; and ``unreadable``, how many rows met each condition of that name.
    """
    spark = files.sparkSession
    seen = Observation()
    records = read_records(files, columns)
    observed = records.observe(seen, *[F.count_if(condition).alias(name) for name, condition in unreadable.items()])
    left_out = F.col("missing").isNotNull()
    typed = observed.select(
        F.when(left_out, F.col("path")).alias("path"), "missing", *[v.alias(k) for k, v in values.items()], left_out.alias("set_aside")
    )
    typed.write.partitionBy("set_aside").parquet(f"{target}/rows")
    write_counts(spark, seen.get, f"{target}/unreadable")
    rows = spark.read.schema(typed.schema).parquet(f"{target}/rows")
    return rows.where("not set_aside").select(*values)


def files_set_aside(spark: SparkSession, target: str) -> DataFrame:
    """``path`` and ``missing`` column of the files that :func:`load_records` left out."""
    rows = spark.read.schema("path string, missing string, set_aside boolean").parquet(f"{target}/rows")
    return rows.where("set_aside").select("path", "missing")
