"""Documents drawn so that they resemble a target text collection.

Importance resampling with hashed features: words and pairs of neighbouring words fall into
buckets, and a bucket's gain is the log ratio of its share in the target to its share in the
corpus. A document weighs as much as its features gain on average. Random noise of the Gumbel
kind, added to the weights, turns taking the highest scores into a draw without replacement.

Counting is done on lines, not on texts: much of a crawl is the same lines again. Texts are
cut at newlines, the features of each distinct line are counted once and multiplied by its
occurrences, and the pairs that span two lines are added separately.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import read_table, runs, stored
from spindle.operators.ordering import number_rows

BUCKETS = 10_000
#: Words are runs of 0-9, a-z and characters beyond ASCII; A-Z are lower-cased, and all other
#: characters separate.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of the lines whose gain a task remembers.
KNOWN_LINES = 1 << 25


def words_of(line: bytes) -> list[bytes]:
    return line.translate(TO_WORDS).split()


def line_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every word and of every pair of neighbours."""
    features = [*map(crc32, words), *map(crc32, map(b" ".join, pairwise(words)))]
    return np.array(features, np.int64) % BUCKETS


def joints(lines: list[list[bytes]]) -> list[bytes]:
    """The pairs of words that span two lines of a text."""
    filled = [words for words in lines if words]
    return [a[-1] + b" " + b[0] for a, b in pairwise(filled)]


def _totals(total: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(total)
    return pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features in lines that occur ``times`` times each."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in runs(batches, "line"):
        found = [line_buckets(words_of(line.as_py())) for line in batch["line"].cast(pa.binary())]
        times = np.repeat(batch["times"].to_numpy(), [len(x) for x in found])
        np.add.at(total, np.concatenate([np.zeros(0, np.int64), *found]), times)
    yield _totals(total)


def _count_joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features that span two lines of a text."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in runs(batches):
        seen: Counter = Counter()
        for text in batch["text"].cast(pa.binary()):
            seen.update(joints([words_of(line) for line in (text.as_py() or b"").split(b"\n")]))
        np.add.at(total, np.array([crc32(x) for x in seen], np.int64) % BUCKETS, np.array([*seen.values()], np.int64))
    yield _totals(total)


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket.

    Copies of a line are counted in the task that reads them, before anything is shuffled.
    """
    texts = texts.select("text").where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(F.count("*").alias("times"))
    schema = "bucket long, n long"
    parts = lines.mapInArrow(_count_lines, schema).union(texts.mapInArrow(_count_joints, schema))
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found.bucket] = found.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(shared):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        known: dict[bytes, tuple[int, list[bytes], int]] = {}
        held = 0

        def line_gain(line: bytes) -> tuple[int, list[bytes], int]:
            """Number of words, the first and last of them, and the gain of all features."""
            words = words_of(line)
            return len(words), [words[0], words[-1]] if words else [], int(gains[line_buckets(words)].sum())

        for batch in runs(batches):
            sizes, weights = [], []
            for text in batch["text"].cast(pa.binary()):
                lines = (text.as_py() or b"").split(b"\n")
                for line in lines:
                    if line not in known:
                        known[line] = line_gain(line)
                        held += len(line) + 200
                found = [known[line] for line in lines]
                words = sum(n for n, _, _ in found)
                total = sum(g for _, _, g in found) + sum(int(gains[crc32(x) % BUCKETS]) for x in joints([ends for _, ends, _ in found]))
                sizes.append(words)
                weights.append(total // (2 * words - 1) if words else 0)
                if held > KNOWN_LINES:
                    known.clear()
                    held = 0
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_words", "weight"])

    return weigh


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn, those with
    the highest scores; ties go to the smaller id. ``rank`` is 1, 2, 3... among the drawn and
    null for the others. ``target`` has ``text``; so has ``documents``, beside ``doc_id``.

    A text that is null, empty or without words has no features and weight 0. Rows without an
    id share the noise of the empty id and lose ties. Repeated rows are drawn each for itself.
    An empty table gives an empty result; an empty target favours rare features. Other columns
    are ignored.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    shared = documents.sparkSession.sparkContext.broadcast(gains)
    noise = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), F.lit(8)), 16, 10)
    even = (noise.cast("double") + 0.5) / 4294967296.0
    scored = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_weigh(shared), "doc_id long, n_words long, weight long")
        .select(
            "doc_id",
            F.greatest(2 * F.col("n_words") - 1, F.lit(0)).alias("n_features"),
            "weight",
            (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(even)))).alias("score"),
            (F.col("n_words") >= least_words).alias("eligible"),
        )
    )
    scored = stored(scored, "resampling-scores")
    drawn = scored.where("eligible").count() * percent // 100
    # The row number parts rows that are alike over several tasks.
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    return number_rows(scored.withColumn("row", F.monotonically_increasing_id()), order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )


def resampled_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents themselves, with all their columns; rows without an id are left out."""
    drawn = resample(documents, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    drawn = stored(drawn, "resampled")
    return documents.join(drawn, documents["doc_id"] == drawn["drawn_id"], "left_semi")


def resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
