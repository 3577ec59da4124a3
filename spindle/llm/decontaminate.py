"""Documents that contain benchmark items, word for word or paraphrased.

Benchmark items are cut into passages and weighted by TF-IDF, with word frequencies from
the whole corpus. A randomised singular value decomposition, multiplied out by Spark,
finds the latent space of those passages. Every stretch of every document is projected
into it and compared with all passages by cosine; what comes near enough is checked by its
longest common subsequence of words with the passage. A looser match counts only if the
answer, or the passage's most telling words where no answer is given, is there too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import read_table

#: Characters of scripts written without blanks are words of their own.
WORD = re.compile(r"\w+")
UNSPACED = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
HAS_UNSPACED, UNSPACED_WORD = re.compile(f"[{UNSPACED}]"), re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
#: Words in a benchmark passage at most, and in a block of a document; three blocks in a
#: row always hold a passage whole.
PASSAGE, BLOCK = 64, 32
#: Items with fewer words count only where they stand word for word, without a gap. Those of one
#: word, of fewer letters or of everyday words alone occur by chance and match nothing.
FEW_WORDS, LEAST_LETTERS = 5, 10
#: Passages searched for in one reading of the corpus, which bounds what tasks are sent, and
#: those that share a latent space.
PASSAGES_AT_ONCE, PASSAGES_IN_SPACE = 10_000, 2_000
RANK = 256
#: Documents added to the count without any of the words, so that words stay telling in a
#: small corpus; words in more than a fifth of the documents are everyday words.
UNSEEN, LEAST_IDF = 1_000, 1.5
#: Passages with a smaller share of other words are searched for by their everyday words too,
#: which weigh this much at least. A near copy may differ in a fifth of its words; from this
#: share on, half of the telling words are left even if only those differ.
TELLING_SHARE, EVERYDAY_IDF = 0.4, 0.5


@dataclass
class Passages:
    """Passages that share a latent space: their words as numbers and their latent vectors.
    ``place`` tells where a word stands in the columns that follow, -1 if it is in no passage:
    ``basis`` has each word's own vector, times its weight; ``most`` is the most that a word
    can add to a stretch's likeness to any passage."""

    items: list
    words: list[np.ndarray]
    answers: list[set[int]]
    place: np.ndarray
    idf: np.ndarray
    most: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray


@dataclass
class Search:
    """What is searched for in one reading of the corpus; all passages number words alike."""

    vocabulary: dict[str, int]
    spaces: list[Passages]


def word_list(text: str | None) -> list[str]:
    text = (text or "").lower()
    words = UNSPACED_WORD if not text.isascii() and HAS_UNSPACED.search(text) else WORD
    return words.findall(text)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with the rows of the table as bits."""
    places: dict[int, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _document_frequency(documents: DataFrame, vocabulary: dict[str, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them have each word."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, seen = shared.value, 0, Counter()
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"]:
                seen.update(known.keys() & set(word_list(text.as_py())))
        words = [-1, *(known[w] for w in seen)]
        yield pa.record_batch([pa.array(words, pa.int32()), pa.array([rows, *seen.values()], pa.int64())], ["word", "n"])

    found = (
        documents.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    )
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[found.word] = found.n
    return int(frequency[-1]), frequency[:-1]


def _weights(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, times = np.unique(words, return_counts=True)
    return terms, times * idf[terms]


def latent_basis(passages: DataFrame, idf: np.ndarray, rank: int = RANK, turns: int = 2, seed: int = 5) -> np.ndarray:
    """Orthonormal basis (words x rank) of the leading singular space of the passages'
    TF-IDF matrix, from rows with an array ``words`` of word numbers.

    Starts from random directions and multiplies them by the matrix and its transpose;
    tasks return their part of the product, summed by Spark in stripes of words.
    """
    context = passages.sparkSession.sparkContext
    size, stripe = len(idf), 4096

    def product(directions: np.ndarray) -> np.ndarray:
        shared = context.broadcast(directions)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for words in batch["words"].to_pylist():
                    terms, weight = _weights(np.array(words, int), idf)
                    total[terms] += np.outer(weight, weight @ shared.value[terms])
            starts = range(0, size, stripe)
            yield pa.record_batch(
                [pa.array(list(starts), pa.int32()), pa.array([total[i : i + stripe].tobytes() for i in starts], pa.binary())],
                ["start", "part"],
            )

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x, np.float64) for x in table["part"].to_pylist())
            return pa.table({"start": table["start"][:1], "part": pa.array([total.tobytes()], pa.binary())})

        schema = "start int, part binary"
        rows = passages.mapInArrow(part, schema).groupBy("start").applyInArrow(add, schema).orderBy("start").collect()
        return np.concatenate([np.frombuffer(r.part, np.float64) for r in rows]).reshape(directions.shape)

    basis = np.random.default_rng(seed).standard_normal((size, min(rank, size)))
    for _ in range(turns):
        basis = np.linalg.qr(product(basis))[0]
    return basis


def _prepare(documents: DataFrame, rows: list) -> Search:
    """Number the words of some benchmark items, weigh them and find their latent spaces;
    passages of everyday words have their own."""
    vocabulary: dict[str, int] = {}
    items, words, answers = [], [], []
    for row in rows:
        text = word_list(row.text)
        if len(text) < FEW_WORDS and (len(text) < 2 or sum(map(len, text)) < LEAST_LETTERS):
            continue
        numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in text]
        count = -(-len(text) // PASSAGE)
        for part in np.array_split(np.array(numbers), count):
            items.append(row.item_id)
            words.append(part)
            answers.append({vocabulary.setdefault(w, len(vocabulary)) for w in word_list(row.answer)})
    if not items:
        return Search({}, [])
    total, frequency = _document_frequency(documents, vocabulary)
    idf = np.log((total + UNSEEN) / (frequency + 1))
    for i, part in enumerate(words):
        telling = sorted((w for w in set(part.tolist()) if idf[w] >= LEAST_IDF), key=lambda w: (-idf[w], w))
        # Everyday words are no evidence: without others, no text has the answer.
        answers[i] = answers[i] or set(telling[:3]) or {len(vocabulary)}
    by_chance = np.array([len(part) < FEW_WORDS and idf[part].max() < LEAST_IDF for part in words])
    everyday = np.array([(idf[part] >= LEAST_IDF).mean() < TELLING_SHARE for part in words])
    spaces = []
    for chosen, weight in ((~everyday, np.where(idf < LEAST_IDF, 0, idf)), (everyday, np.maximum(idf, EVERYDAY_IDF))):
        at = np.flatnonzero(chosen & ~by_chance)
        for some in np.split(at, range(PASSAGES_IN_SPACE, len(at), PASSAGES_IN_SPACE)):
            if len(some):
                spaces.append(_latent(documents.sparkSession, *([x[i] for i in some] for x in (items, words, answers)), weight))
    return Search(vocabulary, spaces)


def _latent(spark: SparkSession, items: list, words: list, answers: list, weight: np.ndarray) -> Passages:
    terms = np.unique(np.concatenate(words))
    place = np.full(len(weight) + 1, -1, np.int32)
    place[terms] = np.arange(len(terms))
    idf, times = weight[terms], np.zeros(len(terms))
    own = [place[part] for part in words]
    for part in own:
        found, n = np.unique(part, return_counts=True)
        times[found] = np.maximum(times[found], n)
    table = spark.createDataFrame([(p.tolist(),) for p in own], "words array<int>")
    basis = latent_basis(table, idf, min(RANK, len(items) + 10))
    vectors = np.stack([w @ basis[t] for t, w in (_weights(p, idf) for p in own)])
    weighted = (basis * idf[:, None]).astype(np.float32)
    return Passages(items, words, answers, place, idf, times * idf**2, weighted, vectors.astype(np.float32))


def _stands_in(words: list[int], stretch: list[int]) -> bool:
    """Whether the words follow each other in the stretch."""
    return any(stretch[i : i + len(words)] == words for i, w in enumerate(stretch) if w == words[0])


def _search(p: Passages, numbers: np.ndarray, least_cosine: float) -> Iterator[tuple[int, float, float, bool, int]]:
    """(passage, cosine, common share, answer found, first word) of each likely match in a text,
    given as the numbers of its words; -1 is a word of no passage."""
    places = p.place[numbers]
    telling = np.flatnonzero(places >= 0)
    telling = telling[p.idf[places[telling]] > 0]
    if not len(telling):
        return
    terms, block = places[telling], telling // BLOCK
    fresh = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    blocks = len(numbers) // BLOCK + 3
    # Weight that a stretch has in words of the passages: an upper bound of any likeness.
    mass = np.zeros(blocks)
    mass[block[fresh]] = np.add.reduceat(p.most[terms], fresh)
    mass = mass[:-2] + mass[1:-1] + mass[2:]
    size = np.maximum((p.vectors**2).sum(1), 1e-6)
    stretches = np.flatnonzero(mass >= least_cosine * size.min())
    if not len(stretches):
        return
    sums = np.zeros((blocks, p.basis.shape[1]), np.float32)
    sums[block[fresh]] = np.add.reduceat(p.basis[terms], fresh)
    for i in range(0, len(stretches), 1024):
        at = stretches[i : i + 1024]
        near = (sums[at] + sums[at + 1] + sums[at + 2]) @ p.vectors.T
        # The cosine to the part of the stretch that a passage can fill: the other words
        # around a short passage do not count against it.
        for s, k in zip(*np.nonzero(near >= least_cosine * size)):
            first = int(at[s]) * BLOCK
            stretch = numbers[first : first + 3 * BLOCK].tolist()
            words = p.words[k].tolist()
            few = len(words) < FEW_WORDS
            share = float(_stands_in(words, stretch)) if few else common_subsequence(words, stretch) / len(words)
            yield int(k), float(min(1, near[s, k] / size[k])), share, p.answers[k] <= set(stretch), first


#: Least cosine of a stretch to a passage, and least common share of a word-for-word match and
#: of a paraphrase that has the answer.
LIMITS = (0.5, 0.8, 0.6)


def matches_in(search: Search, text: str | None, limits: tuple[float, float, float] = LIMITS) -> dict[int, tuple]:
    """The best match of each item found in a text: (common share, cosine, answer found, first word)."""
    least_cosine, verbatim, paraphrase = limits
    known = search.vocabulary.get
    numbers = np.array([known(w, -1) for w in word_list(text)], int)
    best: dict[int, tuple] = {}
    for p in search.spaces:
        for k, cosine, share, answered, first in _search(p, numbers, least_cosine):
            if share >= verbatim or (share >= paraphrase and answered):
                row = (share, cosine, answered, first)
                best[p.items[k]] = max(best.get(p.items[k], row), row)
    return best


def _searches(documents: DataFrame, benchmark: DataFrame) -> Iterator[Search]:
    """The benchmark in portions, each for one reading of the corpus."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text"), answer.alias("answer"))
    waiting, size = [], 0
    for row in items.distinct().toLocalIterator():
        waiting.append(row)
        size += len(row.text or "") // (2 * PASSAGE) + 1
        if size >= PASSAGES_AT_ONCE:
            yield _prepare(documents, waiting)
            waiting, size = [], 0
    if waiting:
        yield _prepare(documents, waiting)


def find_contaminated(documents: DataFrame, benchmark: DataFrame, limits: tuple[float, float, float] = LIMITS) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``,
    ``cosine``, ``common`` (share of the passage's words in the longest common
    subsequence), ``answer_found`` and ``first_word`` of the stretch.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``. Items under five words match
    only word for word, and not at all if they are so short that they occur by chance. Null and empty texts match nothing; repeated rows give repeated
    evidence, returned once. Without a match the result is empty.
    """
    schema = "doc_id long, item_id long, cosine double, common double, answer_found boolean, first_word long"
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def found_by(search: Search) -> DataFrame:
        shared = spark.sparkContext.broadcast(search)

        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    best = matches_in(shared.value, text.as_py(), limits)
                    found += [(doc, item, c, s, a, f) for item, (s, c, a, f) in best.items()]
                columns = list(zip(*found)) or [()] * 6
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "item_id", "cosine", "common", "answer_found", "first_word"],
                )

        return texts.mapInArrow(matches, schema)

    return reduce(DataFrame.union, map(found_by, _searches(texts, benchmark)), spark.createDataFrame([], schema)).distinct()


def without_benchmark(documents: DataFrame, benchmark: DataFrame, limits: tuple[float, float, float] = LIMITS) -> DataFrame:
    """``documents`` without those that contain a benchmark item. Each row is judged by its own
    text, whether or not it has an id of its own; all columns stay."""
    position = documents.columns.index("text")

    def kept_by(search: Search):
        shared = documents.sparkSession.sparkContext.broadcast(search)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not matches_in(shared.value, text.as_py(), limits) for text in batch.column(position)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    kept = documents
    for search in _searches(documents, benchmark):
        kept = kept.mapInArrow(kept_by(search), documents.schema)
    return kept


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with the evidence for each."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
