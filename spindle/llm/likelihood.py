"""Log-probability of texts under an interpolated word model.

A word's probability is a mixture of its share after the word before it, its share of all
words, and an even share for words never seen. How much each counts depends on how often the
word before it was seen: such words fall into buckets by frequency, and each bucket's mixture
weights are learned by expectation-maximisation on deleted counts, that is, every training
word is predicted from all others.

Counts cover all training documents. The most frequent words and pairs, at most ``SHARED`` of
each, are sent to every task; all others find their counts by joins with stored tables. Words
are known by a 64-bit hash, and pairs of shared words by one number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spindle.llm.common import fold, read_table, runs, stored, stored_by

#: Most words, and most pairs, that are sent to every task.
SHARED = 1 << 21
#: Ends every text. No word is empty.
END = b""
BUCKETS = 48


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the different words of ``texts``, the place among them of each token, and
    each text's number of tokens.

    Tokens are the words with A-Z lower-cased and an end after each text. So the token before
    the first word of a text is an end, also in the first text if the last end comes round.
    """
    places: defaultdict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    found = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").lower().split()
        words.append(END)
        found.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
    hashes = np.fromiter(map(xxh3_64_intdigest, places), np.uint64, len(places)).view(np.int64)
    return hashes, np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in the sorted ``keys``; -1 for those that are not there."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, 0)[at] == wanted, np.where(at < len(keys), at, -1), -1)


@dataclass
class WordModel:
    """Counts of the shared words and pairs, and the mixture.

    ``words`` are sorted hashes with ``count``, ``pairs`` sorted pair numbers with
    ``pair_count``. ``mixture`` has the weights of pair, word and even share for each bucket
    of the word before; bucket 0 is for words never seen.
    """

    total: int
    distinct: int
    words: np.ndarray
    count: np.ndarray
    pairs: np.ndarray
    pair_count: np.ndarray
    mixture: np.ndarray

    @property
    def complete(self) -> bool:
        """Whether all words are shared, so that any other word was never seen."""
        return len(self.words) == self.distinct

    def counts_of(self, numbers: np.ndarray) -> np.ndarray:
        """The words' counts; 0 for words that are not shared."""
        return np.append(self.count, 0)[numbers]

    def both_counts(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, word = np.divmod(pairs, max(1, len(self.words)))
        return self.counts_of(before), self.counts_of(word)

    def chance(self, n: np.ndarray, n_before: np.ndarray, n_word: np.ndarray) -> np.ndarray:
        """log10 of the probability of a word, from the counts of the pair and of both words."""
        weight = self.mixture[_bucket(n_before)]
        return np.log10(
            weight[:, 0] * n / np.maximum(1, n_before) + weight[:, 1] * n_word / max(1, self.total) + weight[:, 2] / (self.distinct + 1)
        )

    def even(self, n_word: np.ndarray) -> np.ndarray:
        """log10 of the add-one probability of a word."""
        return np.log10((n_word + 1) / (self.total + self.distinct + 1))


def _bucket(count: np.ndarray) -> np.ndarray:
    """Bits of the count."""
    return np.minimum(np.frexp(count.astype(float))[1], BUCKETS - 1)


def _bucket_column(count: Column) -> Column:
    return F.when(count > 0, F.least(F.length(F.bin(count)), F.lit(BUCKETS - 1))).otherwise(0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches):
        hashes, places, _ = tokens(run["text"])
        yield pa.record_batch([pa.array(hashes), pa.array(np.bincount(places))], ["word", "n"])


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The rows with the highest ``n``: all from some power of two on, and at most ``limit``."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    least, size = 1 << 62, 0
    for bits, rows in sorted(sizes, reverse=True):
        size += rows
        if size > limit:
            break
        least = 1 << (bits - 1)
    return counts.where(F.col("n") >= least).toArrow()


def _count_pairs(shared):
    """Counts the pairs of shared words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for run in runs(batches, limit=1 << 24):
            hashes, places, _ = tokens(run["text"])
            word = _find(m.words, hashes)[places]
            before = np.roll(word, 1)
            pairs, n = np.unique((before * len(m.words) + word)[(before >= 0) & (word >= 0)], return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return count


RARE = "doc_id long, digest long, before long, word long, n_before long, n_word long, times long"


def _rare_pairs(shared):
    """The pairs of each text that have a rare word: the hashes of both words, and their counts,
    which are null for rare words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for run in runs(batches):
            hashes, places, sizes = tokens(run["text"])
            number = _find(m.words, hashes)
            previous = np.roll(places, 1)
            at = np.flatnonzero((number[places] < 0) | (number[previous] < 0))
            text = np.repeat(np.arange(len(sizes)), sizes)[at]
            chosen, times = np.unique(np.stack([text, previous[at], places[at]]), axis=1, return_counts=True)
            text, before, word = chosen
            counts = (pa.array(m.counts_of(number[x]), mask=number[x] < 0) for x in (before, word))
            yield pa.record_batch(
                [run["doc_id"].take(pa.array(text)), run["digest"].take(pa.array(text)), pa.array(hashes[before]), pa.array(hashes[word]), *counts, pa.array(times)],
                ["doc_id", "digest", "before", "word", "n_before", "n_word", "times"],
            )

    return find


def with_rare_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Fills ``n_before`` and ``n_word`` where they are null; 0 if never seen."""
    found = counts.select(F.col("word").alias("key"), F.col("n").alias("found"))
    for word, name in (("before", "n_before"), ("word", "n_word")):
        # Where the count is known, the key only spreads the rows evenly.
        rows = (
            rows.withColumn("key", F.when(F.col(name).isNull(), F.col(word)).otherwise(F.xxhash64("before", "word")))
            .join(found, "key", "left")
            .withColumn(name, F.coalesce(name, "found", F.lit(0)))
            .drop("key", "found")
        )
    return rows


def _with_both_counts(shared):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = shared.value.both_counts(batch["pair"].to_numpy())
            yield pa.record_batch([batch["n"], *map(pa.array, counts)], ["n", "n_before", "n_word"])

    return look_up


def learn_mixture(pairs: DataFrame, total: int, distinct: int, turns: int = 40) -> np.ndarray:
    """Mixture weights per bucket, by expectation-maximisation over all training tokens.

    ``pairs`` has ``n``, ``n_before`` and ``n_word`` of every pair. Pairs whose shares differ
    by less than a fifth are taken together, at their mean.
    """
    follow = F.when(F.col("n_before") > 1, (F.col("n") - 1) / (F.col("n_before") - 1)).otherwise(0.0)
    alone = (F.col("n_word") - 1) / float(max(1, total - 1))
    classes = (
        pairs.select("n", _bucket_column(F.col("n_before") - 1).alias("bucket"), follow.alias("follow"), alone.alias("alone"))
        .groupBy("bucket", F.round(4 * F.log2("follow")).alias("f"), F.round(4 * F.log2("alone")).alias("a"))
        .agg(F.sum("n").alias("times"), *((F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in ("follow", "alone")))
        .toArrow()
    )
    bucket, times = classes["bucket"].to_numpy(), classes["times"].to_numpy()
    chance = np.stack([classes["follow"].to_numpy(), classes["alone"].to_numpy(), np.full(len(times), 1 / (distinct + 1))], 1)
    start = np.array([0.4, 0.5, 0.1])
    mixture = np.tile(start, (BUCKETS, 1))
    for _ in range(turns):
        parts = mixture[bucket] * chance
        parts *= (times / parts.sum(1))[:, None]
        # One token's worth of the start keeps weights above zero.
        share = np.stack([np.bincount(bucket, parts[:, k], BUCKETS) for k in range(3)], 1) + 0.01 * start
        mixture = share / share.sum(1, keepdims=True)
    return mixture


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))


def train(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, WordModel]:
    """Count tables of all words, of all pairs of shared words and of all pairs with a rare
    word, and the model, from rows with ``text``.

    Null is the empty text. Without rows, every word is unseen.
    """
    context = documents.sparkSession.sparkContext
    total_n = F.sum("n").alias("n")
    texts = documents.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(total_n), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = most_frequent(counts, SHARED).sort_by("word")
    none = np.zeros(0, np.int64)
    model = WordModel(total, distinct, words["word"].to_numpy(), words["n"].to_numpy(), none, none, np.zeros((BUCKETS, 3)))
    shared = context.broadcast(model)

    pair_counts = stored_by(texts.mapInArrow(_count_pairs(shared), "pair long, n long").groupBy("pair").agg(total_n), "pair-counts", "pair")
    every = pair_counts.mapInArrow(_with_both_counts(shared), "n long, n_before long, n_word long")
    rare = documents.sparkSession.createDataFrame([], RARE)
    if not model.complete:
        rare = texts.select(F.lit(0).cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("digest")).mapInArrow(_rare_pairs(shared), RARE)
    rare = rare.groupBy("before", "word", "n_before", "n_word").agg(F.sum("times").alias("n"))
    rare_counts = stored(with_rare_counts(rare, counts), "rare-pair-counts")
    mixture = learn_mixture(every.unionByName(rare_counts.select("n", "n_before", "n_word")), total, distinct)
    pairs = most_frequent(pair_counts, SHARED).sort_by("pair")
    model = replace(model, pairs=pairs["pair"].to_numpy(), pair_count=pairs["n"].to_numpy(), mixture=mixture)
    return counts, pair_counts, rare_counts.select("before", "word", "n"), model


SUMS = {"copies": pa.int64(), "tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "total": pa.float64()}
SUMS_DDL = "doc_id long, digest long, copies long, tokens long, known long, base double, total double"


def _score_shared(shared):
    """A row for each text with what shared words and pairs give, and one for each of its pairs
    of shared words whose count is still to be looked up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = ["doc_id", "digest", *SUMS, "pair", "times"]
        for run in runs(batches):
            hashes, places, sizes = tokens(run["text"])
            rows, size = len(sizes), len(m.words)
            text = np.repeat(np.arange(rows), sizes)
            word = _find(m.words, hashes)[places]
            before = np.roll(word, 1)
            n_before, n_word = m.counts_of(before), m.counts_of(word)
            both = (before >= 0) & (word >= 0)
            pair = before * size + word
            at = np.where(both, _find(m.pairs, pair), -1)
            settled = (at >= 0) | (~both & m.complete)
            chance = m.chance(np.append(m.pair_count, 0)[at[settled]], n_before[settled], n_word[settled])
            sure = (word >= 0) | m.complete
            sums = (
                np.ones(rows, np.int64),
                sizes,
                np.bincount(text[n_word > 0], minlength=rows),
                np.bincount(text[sure], m.even(n_word[sure]), rows),
                np.bincount(text[settled], chance, rows),
            )
            # Below zero is no pair: such rows join nothing and spread evenly.
            digest = run["digest"].to_numpy() | np.iinfo(np.int64).min
            yield pa.record_batch([run["doc_id"], run["digest"], *map(pa.array, sums, SUMS.values()), pa.array(digest), pa.nulls(rows, pa.int64())], names)

            left = np.flatnonzero(both & (at < 0))
            codes, times = np.unique(text[left] * size**2 + pair[left], return_counts=True)
            text, pair = np.divmod(codes, max(1, size**2))
            text = pa.array(text)
            empty = (pa.nulls(len(pair), kind) for kind in SUMS.values())
            yield pa.record_batch([run["doc_id"].take(text), run["digest"].take(text), *empty, pa.array(pair), pa.array(times)], names)

    return score


def _score_joined(shared):
    """Scores pairs of shared words by the counts ``n`` found for them (null: never seen)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            n, times, pair = (batch[c].fill_null(0).to_numpy() for c in ("n", "times", "pair"))
            chance = times * m.chance(n, *m.both_counts(np.maximum(pair, 0)))
            total = np.where(pair < 0, batch["total"].fill_null(0).to_numpy(), chance)
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "digest", "copies", "tokens", "known", "base")), pa.array(total)], ["doc_id", "digest", *SUMS])

    return score


def _score_rare(shared):
    """Scores pairs that have a rare word, once the counts of all three are found."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            n, times, n_before, n_word = (batch[c].fill_null(0).to_numpy() for c in ("n", "times", "n_before", "n_word"))
            rare = _find(m.words, batch["word"].to_numpy()) < 0
            zero = pa.array(np.zeros(len(n), np.int64))
            sums = (rare * (n_word > 0) * times, rare * times * m.even(n_word), times * m.chance(n, n_before, n_word))
            yield pa.record_batch([batch["doc_id"], batch["digest"], zero, zero, *map(pa.array, sums)], ["doc_id", "digest", *SUMS])

    return score


def score_texts(documents: DataFrame, counts: DataFrame, pair_counts: DataFrame, rare_counts: DataFrame, model: WordModel) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (add-one word model) and ``score``, both log10 probabilities of the text.

    Takes what ``train`` returns. Null is the empty text, which has its end only. Equal rows
    are scored together and returned as often as given. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    texts = _texts(documents)
    parts = (
        texts.mapInArrow(_score_shared(shared), SUMS_DDL + ", pair long, times long")
        .join(pair_counts, "pair", "left")
        .mapInArrow(_score_joined(shared), SUMS_DDL)
    )
    if not model.complete:
        rare = with_rare_counts(texts.mapInArrow(_rare_pairs(shared), RARE), counts)
        parts = parts.unionByName(rare.join(rare_counts, ["before", "word"], "left").mapInArrow(_score_rare(shared), SUMS_DDL))
    copies = F.sum("copies")
    return (
        parts.groupBy("doc_id", "digest")
        .agg(
            copies.alias("copies"),
            (F.sum("tokens") / copies).cast("long").alias("n_tokens"),
            (F.sum("known") / copies).cast("long").alias("n_known"),
            (F.sum("base") / copies).alias("base_score"),
            (F.sum("total") / copies).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .drop("copy", "copies", "digest")
    )


def likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, with a model of six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    *tables, model = train(documents.where(fold("doc_id", 7) != 2))
    return score_texts(documents, *tables, model).select(
        "doc_id",
        (fold("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
