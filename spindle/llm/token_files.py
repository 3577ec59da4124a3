"""Token ids of a corpus in binary files that give any token without decoding a block.

Files hold directly addressable codes. An id is cut into chunks of bits. All first chunks lie
side by side, with a bit each that tells whether a second chunk follows; the second chunks of
those ids lie side by side in the next level, and so on. A directory of how many bits are set
before each stretch says where an id's next chunk is, so token ``i`` costs a few short reads.
The chunk widths of a file are those that take the least room for its own ids.

A folder of token ids has the binary files, each with the ids of whole documents in order of
``doc_id``, and the table ``files`` with their names and first positions. A task that is run
again writes new files; only those named in the table count.
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spindle.llm.common import read_table, runs
from spindle.workspace import run_dir

#: Ids from which a file is closed.
FILE_TOKENS = 1 << 23
#: Ids between two entries of a directory, and ids packed at a time.
STRETCH, PACKED = 512, 1 << 16
#: Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000


def chunk_widths(ids: np.ndarray) -> list[int]:
    """Bits per level that take the least room, with a bit and its share of the directory for
    each id that might go on."""
    bits = np.frexp(ids.astype(np.float64))[1]
    longest = max(1, int(bits.max(initial=1)))
    longer = [len(ids), *(len(ids) - np.cumsum(np.bincount(bits, minlength=longest + 1)))[1:].tolist()]

    @lru_cache(None)
    def best(start: int) -> tuple[float, tuple[int, ...]]:
        if start == longest:
            return 0.0, ()
        return min(
            (longer[start] * (width + (1 + 64 / STRETCH) * (start + width < longest)) + rest, (width, *widths))
            for width in range(1, longest - start + 1)
            for rest, widths in [best(start + width)]
        )

    return list(best(0)[1])


def packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, side by side."""
    places = np.arange(width, dtype=np.uint32)
    return b"".join(
        np.packbits((values[i : i + PACKED, None] >> places & 1).astype(np.uint8), bitorder="little").tobytes()
        for i in range(0, len(values), PACKED)
    )


def encode(ids: np.ndarray, documents: pa.RecordBatch) -> bytes:
    """A file's content: the levels, the documents with the end of each, and a footer."""
    parts, levels, size = [], [], 0

    def add(part: bytes) -> int:
        nonlocal size
        parts.append(part)
        size += len(part)
        return size - len(part)

    count, widths = len(ids), chunk_widths(ids)
    for i, width in enumerate(widths):
        level = {"width": width, "chunks": add(packed(ids, width))}
        ids = ids >> width
        if i + 1 < len(widths):
            more = ids > 0
            before = np.append(0, np.cumsum(np.add.reduceat(more, np.arange(0, len(more), STRETCH), dtype=np.int64)))
            level |= {"more": add(packed(more.astype(np.uint32), 1)), "before": add(before.astype("<u8").tobytes())}
            ids = ids[more]
        levels.append(level)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_batch(documents)
    footer = json.dumps({"ids": count, "levels": levels, "documents": add(sink.getvalue().to_pybytes()), "end": size}).encode()
    return b"".join([*parts, footer, len(footer).to_bytes(8, "little")])


class TokenFile:
    """Reads ids of one file by position."""

    def __init__(self, files: FileSystem, path: str):
        self.source = files.open_input_file(path)
        end = self.source.size() - 8
        length = int.from_bytes(self.source.read_at(8, end), "little")
        self.footer = json.loads(self.source.read_at(length, end - length))

    def __len__(self) -> int:
        return self.footer["ids"]

    def documents(self) -> pa.RecordBatch:
        """``doc_id`` and ``end``, the position after the last id, of each document."""
        start = self.footer["documents"]
        return pa.ipc.open_stream(self.source.read_at(self.footer["end"] - start, start)).read_next_batch()

    def _values(self, offset: int, width: int, first: int, end: int) -> np.ndarray:
        start = first * width
        raw = self.source.read_at((end * width + 7) // 8 - start // 8, offset + start // 8) + bytes(8)
        places = np.arange(end - first) * width + start % 8
        words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
        return words[places >> 3] >> (places & 7).astype(np.uint64) & np.uint64((1 << width) - 1)

    def ids(self, first: int, end: int, depth: int = 0) -> np.ndarray:
        """The ids at positions ``first`` to ``end`` - 1."""
        level = self.footer["levels"][depth]
        found = self._values(level["chunks"], level["width"], first, end).astype(np.uint32)
        if "more" in level and end > first:
            stretch = first // STRETCH
            before = int.from_bytes(self.source.read_at(8, level["before"] + 8 * stretch), "little")
            more = self._values(level["more"], 1, stretch * STRETCH, end).astype(bool)
            before += int(more[: first % STRETCH].sum())
            more = more[first % STRETCH :]
            found[more] |= self.ids(before, before + int(more.sum()), depth + 1) << level["width"]
        return found


class TokenFolder:
    """Random access to the ids of a whole folder, for one reader such as a training process."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        table = pq.read_table(f"{self.path}/files", filesystem=self.files).sort_by("start")
        self.names, self.starts = table["file"].to_pylist(), table["start"].to_pylist()
        self.open = lru_cache(256)(lambda name: TokenFile(self.files, f"{self.path}/{name}"))

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids at positions ``first`` to ``end`` - 1 of the corpus, or up to its end."""
        found = [np.zeros(0, np.uint32)]
        at = max(0, bisect_right(self.starts, first) - 1)
        while first < end and at < len(self.names):
            file, start = self.open(self.names[at]), self.starts[at]
            found.append(file.ids(first - start, max(first - start, min(end - start, len(file)))))
            first, at = max(first, start + len(file)), at + 1
        return np.concatenate(found)


class Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Ids of texts by a tokenizer that treats words between blanks alone.

    Each word is encoded once and remembered, which is many times faster than whole texts."""

    def __init__(self, tokenizer: str, end: int):
        self.tokenizer, self.end = Tokenizer.from_str(tokenizer), end
        self.forget()

    def forget(self) -> None:
        # No word is empty: the empty one stands for the end of a text.
        self.number, self.ids, self.sizes = Numbers(), np.array([self.end], np.uint32), np.array([1])
        self.number[b""] = 0

    def learn(self) -> None:
        """Encodes new words, many in one text; offsets tell which ids are whose."""
        words, self.number.new = self.number.new, []
        groups = [[w.decode(errors="replace") for w in words[i : i + 1024]] for i in range(0, len(words), 1024)]
        ids, sizes = [self.ids], [self.sizes]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ends = np.cumsum([len(w) + 1 for w in group])
            ids.append(np.array(found.ids, np.uint32))
            owner = np.searchsorted(ends, np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0], "right")
            sizes.append(np.bincount(owner, minlength=len(group)))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by the end, and the number of ids of each text."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        words = [text.split() + [b""] for text in texts]
        lengths = [len(text) for text in words]
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, sum(lengths))
        self.learn()
        sizes = self.sizes[number]
        starts = (np.cumsum(self.sizes) - self.sizes)[number]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.ids[places], np.add.reduceat(sizes, np.cumsum(lengths) - lengths)


@lru_cache(1)
def word_encoder(tokenizer: str, end: int) -> WordEncoder:
    """Stays in a worker's process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer, end)


def _write(folder: str, tokenizer, end: int, file_tokens: int):
    """Writes the texts of a task to files; a row for each file, with the ids that the task
    wrote before it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        files, path = FileSystem.from_uri(folder)
        encoder, part = word_encoder(tokenizer.value, end), TaskContext.get().partitionId()
        ids, sizes, docs, before = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal before
            every, name = np.concatenate(ids), f"{part:06d}-{before:012d}-{uuid.uuid4().hex}.ids"
            documents = pa.record_batch([pa.concat_arrays(docs), pa.array(np.cumsum(np.concatenate(sizes)))], ["doc_id", "end"])
            with files.open_output_stream(f"{path}/{name}") as sink:
                sink.write(encode(every, documents))
            row = pa.record_batch([[part], [name], [before], [len(every)]], pa.schema(FILES))
            before += len(every)
            for column in (ids, sizes, docs):
                column.clear()
            return row

        for batch in runs(batches):
            if batch.num_rows:
                found, lengths = encoder.encode([t.as_py() or b"" for t in batch["text"].cast(pa.binary())])
                ids.append(found)
                sizes.append(lengths)
                docs.append(batch["doc_id"])
                if sum(map(len, ids)) >= file_tokens:
                    yield flush()
        if ids:
            yield flush()

    return write


FILES = [("part", pa.int32()), ("file", pa.string()), ("before", pa.int64()), ("tokens", pa.int64())]


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end: int, file_tokens: int = FILE_TOKENS) -> None:
    """Writes the ids of every text of ``documents`` to ``folder``, in ascending ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file that only the driver needs to read; it must
    treat words between blanks alone. Each text is followed by the id ``end``; null is the
    empty text. Rows without an id come first, and repeated rows are written as often as
    given. An empty table gives a folder without ids. ``folder`` must be new, and open to all
    executors. Other columns are ignored.
    """
    spark = documents.sparkSession
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    with open(tokenizer, encoding="utf-8") as source:
        shared = spark.sparkContext.broadcast(source.read())
    # The row number parts the copies of an id over tasks. The number of tasks is given, since
    # encoding takes longer than the size of the texts suggests.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(tasks, "doc_id", "row")
        .sortWithinPartitions("doc_id", "row")
        .select("doc_id", "text")
        .mapInArrow(_write(folder, shared, end, file_tokens), "part int, file string, before long, tokens long")
    )
    written.write.parquet(f"{folder}/written")
    # One row a file: few enough for one task to add up.
    ordered = Window.orderBy("part", "before").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(ordered), F.lit(0)).alias("start")
    spark.read.parquet(f"{folder}/written").select("file", start, "tokens").write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(files, f"{path}/{name}")
                documents = file.documents()
                ends = documents["end"].to_numpy()
                first = 0
                while first < len(ends):
                    begin = int(ends[first - 1]) if first else 0
                    after = max(first + 1, int(np.searchsorted(ends, begin + (1 << 20), "right")))
                    cuts = np.append(begin, ends[first:after])
                    raw = file.ids(begin, int(cuts[-1])).astype("<u4", copy=False)
                    ids = pa.array([raw[a:b].tobytes() for a, b in zip(cuts[:-1] - begin, cuts[1:] - begin)], pa.binary())
                    yield pa.record_batch(
                        [documents["doc_id"][first:after], pa.array(start + cuts[:-1]), pa.array(np.diff(cuts)), ids],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = after

    files = spark.read.parquet(f"{folder}/files").select("file", "start")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files.

    The tokenizer is by default ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names."""
    path = run_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer, end=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
