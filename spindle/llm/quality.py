"""A quality classifier: support vectors on naive-Bayes features.

A text is the set of its character trigrams (indicators, not counts). Each indicator is
scaled by the log-ratio of its frequency in good and in bad texts, then a linear model with
hinge loss is fitted by dual coordinate descent, and its margins are turned into
probabilities on labelled texts that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import fold, pieces, read_table, runs, widened

#: Labelled documents that the classifier is fitted on at most.
TRAINING_DOCUMENTS = 10_000
GOOD_FROM = 0.3
#: Trigram codes of three six-bit symbols, then marks for pairs of equal neighbours: a share
#: of the words, or of the lines, above each of these is the same as the one before.
TRIGRAMS = 1 << 18
REPEATED = (0.03, 0.1, 0.3)
FEATURES = TRIGRAMS + 2 * len(REPEATED)


def _symbols() -> np.ndarray:
    """UTF-8 byte to one of 64 symbols: letters by case, the rest by kind."""
    table = np.full(256, 59, np.uint32)
    table[0x80:] = 60 + np.arange(0x80, 0x100) % 4
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("A") : ord("Z") + 1] = np.arange(27, 53)
    table[ord("0") : ord("9") + 1] = 54
    for kind, members in ((0, b" \t\r"), (53, b"\n"), (55, b"."), (56, b",;:"), (57, b"!?"), (58, b"#*$%&|<>")):
        table[list(members)] = kind
    return table


SYMBOLS = _symbols()


def _repeats(parts: list[str]) -> list[int]:
    """Which marks of repeated neighbours a list of words or lines gets."""
    share = sum(map(eq, parts, parts[1:])) / max(1, len(parts) - 1)
    return [i for i, least in enumerate(REPEATED) if share > least]


def indicators(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature), each once, sorted by text."""
    raw = [t.encode("utf-8", "replace") + b"  " for t in texts]
    s = SYMBOLS[np.frombuffer(b"".join(raw), np.uint8)]
    sizes = np.array([len(r) for r in raw])
    owner = np.repeat(np.arange(len(texts)), sizes)
    code = np.full(len(s), -1, np.int64)
    code[:-2] = (s[:-2] << 12) | (s[1:-1] << 6) | s[2:]
    ends = np.cumsum(sizes)
    code[ends - 1] = code[ends - 2] = -1
    keep = code >= 0
    pairs = [owner[keep] * FEATURES + code[keep]]
    for i, text in enumerate(texts):
        marks = _repeats(text.split()) + [len(REPEATED) + m for m in _repeats(text.split("\n"))]
        pairs.append(i * FEATURES + TRIGRAMS + np.array(marks, np.int64))
    found = np.unique(np.concatenate(pairs))
    return found // FEATURES, found % FEATURES


@dataclass
class QualityModel:
    """``weights`` and ``scale`` per feature, and the line from margin to log-odds."""

    weights: np.ndarray
    scale: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, owner: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        total = np.bincount(owner, self.weights[feature], texts)
        length = np.sqrt(np.bincount(owner, self.scale[feature] ** 2, texts))
        return total / np.maximum(length, 1e-9) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        margin = self.margins(*indicators(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, turns: int = 12, seed: int = 3
) -> np.ndarray:
    """Weights that minimise half their square and ``cost`` times the squared hinge loss.

    Each row is (features, values). One dual variable is solved for at a time, in random
    order, with the weights kept up to date.
    """
    weights, dual = np.zeros(size), np.zeros(len(rows))
    square = np.array([(v**2).sum() for _, v in rows]) + 0.5 / cost
    rng = np.random.default_rng(seed)
    for _ in range(turns):
        for i in rng.permutation(len(rows)):
            feature, value = rows[i]
            gradient = signs[i] * (weights[feature] @ value) - 1 + dual[i] * 0.5 / cost
            new = max(dual[i] - gradient / square[i], 0.0)
            if new != dual[i]:
                weights[feature] += (new - dual[i]) * signs[i] * value
                dual[i] = new
    return weights


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds over the margin, by Newton steps with a weak prior."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (p - good) + 0.01 * (line - [1.0, 0.0])
        line = line - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
    return float(line[0]), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """A model from the feature sets of labelled texts. Without texts of both kinds, every
    score is the share of good ones (a half without any)."""
    if not 0 < good.sum() < len(good):
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    unseen = np.arange(len(rows)) % 5 == 0
    if not 0 < good[unseen].sum() < unseen.sum() or not 0 < good[~unseen].sum() < (~unseen).sum():
        unseen = np.zeros(len(rows), bool)

    def frequency(members: np.ndarray) -> np.ndarray:
        chosen = [rows[i] for i in np.flatnonzero(members)]
        return (np.bincount(np.concatenate(chosen), minlength=FEATURES) + 1.0) / (len(chosen) + 2.0)

    ratio = np.log(frequency(~unseen & good) / frequency(~unseen & ~good))
    scaled = []
    for i in np.flatnonzero(~unseen):
        value = ratio[rows[i]]
        value = value / max(np.sqrt((value**2).sum()), 1e-9)
        scaled.append((np.append(rows[i], FEATURES), np.append(value, 1.0)))
    weights = dual_coordinate_descent(scaled, np.where(good[~unseen], 1.0, -1.0), FEATURES + 1)
    model = QualityModel(weights[:-1] * ratio, ratio, float(weights[-1]), 1.0, 0.0)
    test = np.flatnonzero(unseen) if unseen.any() else np.arange(len(rows))
    owner = np.repeat(np.arange(len(test)), [len(rows[i]) for i in test])
    margin = model.margins(owner, np.concatenate([rows[i] for i in test]), len(test))
    model.slope, model.offset = _calibrate(margin, good[test])
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in runs(batches):
        found: list[bytes] = []
        for _, run in pieces(batch["text"].to_pylist()):
            owner, feature = indicators(run)
            ends = np.searchsorted(owner, np.arange(1, len(run)))
            found += [part.astype(np.int32).tobytes() for part in np.split(feature, ends)]
        yield pa.record_batch([batch["good"], pa.array(found, pa.binary())], ["good", "features"])


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks; rows
    without a mark are passed over. Of more than ``limit`` labels, those with the smallest
    hash of their id are used, and only their features reach the driver."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "good")
        .limit(limit)
    )
    rows = (
        documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("good", "text", "doc_id")
        .mapInArrow(_features, "good boolean, features binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.features, r.good))
    return fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.good for r in rows], bool))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``quality_score``, from 0 (bad) to 1 (good). Null and empty texts
    get the score of a text without features. A column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    given = documents.drop("quality_score")
    position = given.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, position):
            scores = [np.zeros(0)]
            scores += [shared.value.scores(run) for _, run in pieces(batch.column(position).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "quality_score"]
            )

    return given.mapInArrow(score, widened(given, quality_score="double"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(documents, labels.where(fold("doc_id", 5) != 0))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
