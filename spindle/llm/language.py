"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier on character
trigrams tells the languages coded 1 from those coded 0; its weights are log-ratios of
trigram frequencies, counted over all training documents. A text gets the language whose
codeword loses least against the classifiers' margins (exponential loss), so a few wrong
bits are outvoted. The runner-up's loss tells how sure the answer is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import fold, pieces, read_table, runs, widened

UNDETERMINED = "und"
#: Trigram codes: three symbols of six bits.
CODES = 1 << 18
#: Below this score the two best languages are too close to call.
AMBIGUOUS_BELOW = 0.2
#: Letters, and number signs that have to be told from them.
LETTER = re.compile(r"[^\W\d_]")


def _symbols() -> np.ndarray:
    """UTF-8 byte to symbol: 0 for all but letters, 1-26 for a-z, the rest for the
    bytes of other letters."""
    table = np.zeros(256, np.uint32)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 31)
    table[0xC3:] = 59 + np.arange(0xC3, 0x100) % 5
    return table


SYMBOLS = _symbols()


def trigram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams of the texts, one per byte, and where each text starts.

    Texts are set apart by blanks, so no trigram mixes two texts; code 0 means none.
    """
    raw = [f" {t.lower()}  ".encode("utf-8", "replace") for t in texts]
    s = SYMBOLS[np.frombuffer(b"".join(raw), np.uint8)]
    codes = np.zeros(len(s), np.uint32)
    codes[:-2] = (s[:-2] << 12) | (s[1:-1] << 6) | s[2:]
    starts = np.cumsum([0, *map(len, raw[:-1])])
    # The last two positions of a text would reach into the next one.
    ends = starts + np.array([len(r) for r in raw])
    codes[ends - 1] = 0
    codes[ends - 2] = 0
    return codes, starts


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                ["lang", "code", "n"],
            )
        totals.clear()

    for batch in runs(batches):
        by_lang: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            for _, run in pieces(texts):
                total = totals.setdefault(lang, np.zeros(CODES, np.int64))
                total += np.bincount(trigram_codes(run)[0], minlength=CODES)
        if len(totals) > 64:
            yield from flush()
    yield from flush()


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A codeword of +1 and -1 per language, as rows.

    Up to five languages get every split of the languages in two (the exhaustive code);
    more get random bits, about ten per doubling, drawn anew until all words differ.
    """
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 5:
        splits = np.arange(1, 1 << (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1).astype(np.int8)
    rng = np.random.default_rng(seed)
    while True:
        words = rng.choice(np.array([-1, 1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        if len(np.unique(words, axis=0)) == n and (abs(words.sum(0)) < n).all():
            return words


@dataclass
class LanguageModel:
    languages: list[str]
    words: np.ndarray
    weights: np.ndarray


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of (text, lang); rows without either are passed over.

    Trigram counts cover every row. They are summed by Spark; the driver gets one count
    per language and trigram code, at most 262,144 a language.
    """
    counts = (
        labelled.select("text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .mapInArrow(_count_trigrams, "lang string, code int, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = counts[counts.code > 0]
    languages = sorted(counts.lang.unique())
    share = np.full((len(languages), CODES), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        share[i, own.code.to_numpy()] += own.n.to_numpy()
    share /= share.sum(1, keepdims=True)
    words = codewords(len(languages))
    weights = np.zeros((CODES, words.shape[1]), np.float32)
    for b in range(words.shape[1]):
        one, zero = share[words[:, b] > 0], share[words[:, b] < 0]
        weights[:, b] = np.log(one.mean(0)) - np.log(zero.mean(0))
    weights[0] = 0
    return LanguageModel(languages, words, weights)


def _margins(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean weight of a text's trigrams, per text and bit."""
    codes, starts = trigram_codes(texts)
    sums = np.zeros((len(texts), model.words.shape[1]))
    if len(texts) == 1:
        for i in range(0, len(codes), 1 << 20):
            sums[0] += model.weights[codes[i : i + (1 << 20)]].sum(0)
    else:
        sums[:] = np.add.reduceat(model.weights[codes], starts)
    n = np.add.reduceat((codes > 0).astype(np.int64), starts)
    return sums / np.maximum(n, 1)[:, None]


def classify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    letters = np.array([any(m[0].isalpha() for m in LETTER.finditer(t)) for t in texts])
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if len(model.languages) == 1:
        best, score = np.zeros(len(texts), int), np.ones(len(texts))
    else:
        loss = np.exp(-4 * _margins(model, texts)[:, None, :] * model.words[None]).mean(2)
        order = np.argsort(loss, axis=1, kind="stable")
        best = order[:, 0]
        first, second = (np.take_along_axis(loss, order[:, [i]], 1)[:, 0] for i in (0, 1))
        score = 1 - first / second
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
    return names, np.where(letters, score, 0.0)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    Texts that are null or have no letter get ``und``, score 0, and count as ambiguous.
    Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = ("lang_pred", "lang_score", "lang_ambiguous")
    kept = documents.drop(*names)
    position = kept.columns.index(text)
    schema = widened(kept, lang_pred="string", lang_score="double", lang_ambiguous="boolean")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, position):
            found: list[str] = []
            scores = [np.zeros(0)]
            for _, run in pieces(batch.column(position).to_pylist()):
                langs, score = classify(shared.value, run)
                found += langs
                scores.append(score)
            score = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                [*batch.schema.names, *names],
            )

    return kept.mapInArrow(label, schema)


def training_rows(documents: DataFrame) -> Column:
    return fold("doc_id", 3) != 1


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is told clearly; their columns stay as they are."""
    model = train(documents.where(training_rows(documents)))
    labelled = identify(documents, model)
    return labelled.where(~F.col("lang_ambiguous")).select(*documents.columns)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(training_rows(documents)))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )
