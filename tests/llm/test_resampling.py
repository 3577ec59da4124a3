"""Draws by importance, against a version that counts every text by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from spindle.llm import resampling

SCHEMA = "doc_id long, text string, score string"


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_draw(rows, target, percent=25, least=20):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [r[1] for r in rows]), (t, target)):
        for text in texts:
            counts.update(map(bucket, features(text)[0]))
    all_s, all_t = s.total(), t.total()
    found = []
    for doc, text, _ in rows:
        parts, n = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in map(bucket, parts)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        found.append((doc, len(parts), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least))
    able = sorted((r for r in found if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: len(able) * percent // 100]
    rest = able[len(drawn) :] + [r for r in found if not r[4]]
    return Counter([(*r[:4], i + 1) for i, r in enumerate(drawn)] + [(*r[:4], None) for r in rest])


def made_up_rows():
    rng = np.random.default_rng(4)
    lines = [" ".join(f"w{x}" for x in rng.zipf(1.5, n) % 500) for n in rng.integers(1, 15, 60)] + ["", " ", "--", "É\tà l'Été", "A1\rb"]
    rows = [(i, "\n".join(lines[k] for k in rng.integers(0, len(lines), rng.integers(0, 9))), "given") for i in range(200)]
    return [*rows, (500, None, None), (501, "", None), (502, "all in one LINE " * 3000, None), (None, "without an id " * 9, None), rows[3], rows[3]]


def test_draw_equals_plain_version(spark):
    rows, target = made_up_rows(), ["w1 w2 w3\nw1", "W7 w1", None, "une été"]
    d = spark.createDataFrame(rows, SCHEMA).repartition(5)
    t = spark.createDataFrame([(x,) for x in target], "text string")
    assert Counter(map(tuple, resampling.resample(d, t).collect())) == plain_draw(rows, target)


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, f"{'blue sky over the sea' if i % 4 == 0 else 'grey dust on old roads'} " * 5, "s") for i in range(400)]
    d, t = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([("the sea under a blue sky " * 2000,)], "text string")
    drawn = resampling.resampled_documents(d, t)
    assert drawn.columns == d.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 100 and sum(i % 4 == 0 for i in ids) > 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a " * 30, None)] * 4, SCHEMA)
    assert resampling.resample(none, some).count() == 0
    assert [r.rank for r in resampling.resample(some, none).collect() if r.rank] == [1]
