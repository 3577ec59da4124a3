"""Shards of limited size by extendible hashing.

Documents are dealt by the leading bits of a hash of their id. A bucket over the byte limit
is split on one more bit, and only such buckets are, until all fit. The directory maps
leading bits to buckets, so documents find their shard by a lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import read_table, stored

LIMIT = 64 << 20
BITS = 64


def _split(keys: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """All buckets between two depths, with ``fits`` and whether it is a shard: it fits, and
    the bucket it was split from does not. ``keys`` has ``hash``, ``bytes`` and ``copies``."""
    cells = keys.groupBy(F.shiftrightunsigned("hash", BITS - high).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("ids"), F.sum("copies").alias("copies")
    )
    fits = (F.sum("bytes") <= limit) | (F.sum("ids") == 1)
    buckets = (
        cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
        .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {high} - depth)"))
        .groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("bytes"), F.sum("ids").alias("ids"), F.sum("copies").alias("copies"), fits.alias("fits"))
    )
    # A bucket and its sibling together are the bucket they were split from.
    pair = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_fits = (F.sum("bytes").over(pair) <= limit) | (F.sum("ids").over(pair) == 1)
    return buckets.withColumn("shard", F.col("fits") & ((F.col("depth") == 0) | ~parent_fits))


def _directory(keys: DataFrame, limit: int) -> tuple[int, DataFrame]:
    """Depth of the directory, and a row for each of its cells and shard in it."""
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = min(BITS - 1, math.ceil(math.log2(max(1, total / limit))) + 4)
    found, low, high, rest = None, 0, depth, keys
    while True:
        buckets = stored(_split(rest, low, high, limit), "shard-buckets")
        shards = buckets.where("shard").select("depth", "prefix", "bytes", "ids", "copies")
        found = shards if found is None else found.union(shards)
        full = buckets.where(~F.col("fits") & (F.col("depth") == high)).select("prefix")
        if high == BITS or full.isEmpty():
            break
        rest = rest.join(full, F.shiftrightunsigned("hash", BITS - high) == F.col("prefix"), "left_semi")
        low, high = high + 1, min(BITS, high + 8)
    first = F.expr(f"if(depth <= {depth}, shiftleft(prefix, {depth} - depth), shiftright(prefix, depth - {depth}))")
    last = F.expr(f"if(depth <= {depth}, shiftleft(prefix + 1, {depth} - depth) - 1, shiftright(prefix, depth - {depth}))")
    return depth, stored(found.withColumn("cell", F.explode(F.sequence(first, last))), "shard-directory")


def assign_shards(documents: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``documents`` with ``shard`` (the leading bits as text, empty if one shard holds all)
    and ``shard_bytes``, the UTF-8 size of its texts, at most ``limit``.

    A text larger than the limit is a shard of its own. Rows that repeat an id share its
    hash; where they alone exceed the limit, they are numbered and dealt by that number,
    behind a dash in the shard's name. Null ids are one such id, null texts have no bytes.
    Columns of these names are replaced.
    """
    given = documents.drop("shard", "shard_bytes", "shard_hash")
    return _assign(given.withColumn("shard_hash", F.xxhash64("doc_id")), limit, F.lit(""), True)


def _assign(hashed: DataFrame, limit: int, name, divisible: bool) -> DataFrame:
    plain = [c for c in hashed.columns if c != "shard_hash"]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keys = stored(
        hashed.groupBy(F.col("shard_hash").alias("hash")).agg(F.sum(size).alias("bytes"), F.count("*").alias("copies")),
        "shard-keys",
    )
    depth, directory = _directory(keys, limit)
    placed = directory.select(
        "cell", "depth", "prefix", F.col("bytes").alias("shard_bytes"), ((F.col("bytes") > limit) & (F.col("copies") > 1)).alias("heavy")
    )
    joined = hashed.join(
        placed,
        (F.shiftrightunsigned("shard_hash", BITS - depth) == F.col("cell"))
        & ((F.col("depth") <= depth) | F.expr("shiftrightunsigned(shard_hash, 64 - depth) = prefix")),
    ).withColumn("shard", F.concat(name, F.expr("if(depth = 0, '', lpad(bin(prefix), depth, '0'))")))
    result = joined.where(~F.col("heavy")) if divisible else joined
    result = result.select(*plain, "shard", "shard_bytes")
    if not divisible or placed.where("heavy").isEmpty():
        return result
    # Equal rows are counted, not gathered, and numbered when they are written out again.
    copies = (
        joined.where("heavy")
        .groupBy(*plain, "shard")
        .agg(F.count("*").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("shard_hash", F.xxhash64("doc_id", "text", "copy"))
        .drop("copy", "copies")
        .withColumnRenamed("shard", "shard_parent")
    )
    parts = _assign(copies, limit, F.concat("shard_parent", F.lit("-")), False)
    return result.union(parts.drop("shard_parent"))


def clustered_shards(documents: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``documents`` with their shard, each shard's rows in one partition: writing the result
    puts every shard whole into one file."""
    return assign_shards(documents, limit).repartition("shard")


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return assign_shards(read_table(spark, folder, "documents")).select("doc_id", "shard", "shard_bytes")
