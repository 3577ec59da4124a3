"""Token ids read back from files, against the tokenizer's own output and plain arithmetic."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from spindle.llm import token_files

SCHEMA = "doc_id long, text string, start string"
TEXTS = [
    (5, "The cat's hat, don't!  I'LL\tsee\r\nÉcole naïve é ́x", "clash"),
    (2, None, None),
    (3, "", None),
    (-4, "中文没有空格   \x1f ΟΔΟΣ ΣΑΣ İstanbul 12345 #!?", None),
    (9, "word " * 30_000, None),
    (None, "no id", None),
    (7, "again", None),
    (7, "again", None),
    (8, "x" * 20_000, None),
]


@pytest.fixture
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer):
    encoder, start = Tokenizer.from_file(tokenizer), 0
    for doc, text, _ in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc, start, ids
        start += len(ids)


@pytest.mark.parametrize("file_tokens", [10, 1 << 20])
def test_ids_come_back(spark, scratch, tokenizer, file_tokens):
    folder = f"file://{scratch}/tokens"
    d = spark.createDataFrame(TEXTS, SCHEMA).repartition(3)
    token_files.write_tokens(d, folder, tokenizer, end=1, file_tokens=file_tokens)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    plain = list(expected(tokenizer))
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == plain
    every = [i for _, _, ids in plain for i in ids]
    corpus = token_files.TokenFolder(folder)
    for first, end in [(0, 1), (3, 40), (len(every) - 5, len(every) + 9), (0, len(every)), (len(every), len(every) + 1), (700, 30_000)]:
        assert corpus.ids(first, end).tolist() == every[first:end]
    rng = np.random.default_rng(0)
    assert all(corpus.ids(i, i + 1)[0] == every[i] for i in rng.integers(0, len(every), 200).tolist())


def test_no_documents(spark, scratch, tokenizer):
    folder = f"{scratch}/tokens"
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), folder, tokenizer, end=1)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert len(token_files.TokenFolder(folder).ids(0, 5)) == 0


@pytest.mark.parametrize("high", [1, 2, 300, 2**16, 2**32])
def test_codes_of_any_size(tmp_path, high):
    rng = np.random.default_rng(high)
    ids = (high ** rng.random(70_001)).astype(np.uint64).astype(np.uint32) - np.uint32(1)
    documents = pa.record_batch([pa.array([1]), pa.array([len(ids)])], ["doc_id", "end"])
    (tmp_path / "x.ids").write_bytes(token_files.encode(ids, documents))
    file = token_files.TokenFile(LocalFileSystem(), str(tmp_path / "x.ids"))
    assert (file.ids(0, len(ids)) == ids).all() and file.documents() == documents
    for first in (0, 511, 512, 513, 65_536, 70_000):
        assert (file.ids(first, first + 1) == ids[first : first + 1]).all()


def test_job_describes_each_document(spark, tmp_path, tokenizer):
    spark.createDataFrame(TEXTS, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_files.token_files_job(spark, str(tmp_path)).collect()
    plain = [(doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for doc, start, ids in expected(tokenizer)]
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == plain
