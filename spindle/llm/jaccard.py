"""Documents joined by the Jaccard similarity of their word n-grams, without a miss.

Each document is the set of its distinct word n-grams. Two sets with similarity of at
least ``least`` percent differ in few elements for their size. So the universe of n-grams
is split by hash into more segments than they can differ in: some segment is then equal
in both (pigeonhole). Documents are indexed by the hash of each segment's content, once
per band of sizes that can match. Where segments are so small, for the number of
documents, that equal ones come about by chance, fewer and larger segments are indexed
with all their one-deletion neighbours instead; a cost estimate decides.

Documents that share an index entry are gathered into candidate groups. Long texts that quote
the same passages share entries without being similar, and chain into large groups. Those are
parted by their rarest n-grams: similar sets have one of them in common, texts with enough of
their own do not. The sets in a group are then compared exactly. Only links that connect
something new are kept, so a group of copies costs no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import mixed, read_table, runs, stored
from spindle.llm.components import connected_components

#: Elements compared in one group at most; larger candidate groups are dealt out in blocks.
BLOCK_ELEMENTS = 500_000
#: Assumed chance that an n-gram of one document also occurs in an unrelated one.
SHARED_BY_CHANCE = 1e-8
#: Entries that a document may cost more to spare it one partner by chance.
LINK_COST = 50
#: Documents looked at for n-grams that many share, and how many of them must have one.
SAMPLE, COMMON_IN = 8_192, 12
#: Bits in the table that tells tasks which documents are wanted.
SLOTS = 1 << 26
#: Times as many parts for index entries as for other shuffled tables.
PARTS = 3
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, A-Z lower-cased, sorted. A text with fewer
    words has one element, its whole sequence; without words, none."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total * STEP + h[i : len(h) - width + 1 + i])
    return np.unique(total)


@lru_cache(100_000)
def bands(size: int, least: int) -> tuple[tuple[int, int], ...]:
    """The size bands, as (first size, end), in which a set of ``size`` meets its partners.

    Bands grow by a quarter. A set is also put into the later bands that have partners for it.
    """
    first, end = 1, 2
    while end <= size:
        first, end = end, max(end + 1, end * 5 // 4)
    found = [(first, end)]
    while least * end <= 100 * size:
        first, end = end, max(end + 1, end * 5 // 4)
        found.append((first, end))
    return tuple(found)


@lru_cache(100_000)
def allocation(end: int, least: int, documents: int) -> tuple[int, int, int]:
    """Segments of a band indexed by content, those indexed with one-deletion neighbours,
    and the number of matching segments that may be hollow.

    Sets below ``end`` elements differ in at most ``apart`` ones. A segment indexed by its
    content stands for one difference, one with neighbours for two; together they must
    outnumber ``apart``, with ``spare`` segments to go without. Segments that are empty (or
    hold one element, with neighbours) are hollow: they match by chance, and a set has entries
    only for those beyond the number that can be spared. The cheapest mix is taken, by
    entries written and documents met by chance.
    """
    apart = 2 * (end - 1) * (100 - least) // (100 + least)
    best = None
    for paired in {0, (apart + 1) // 4, (apart + 1) // 2}:
        for spare in range(apart // 6 + 8):
            plain = max(0, apart + 1 - 2 * paired) + (2 if paired else 1) * spare
            each = 0.7 * end / (plain + paired)
            hollow = exp(-each) * (plain + paired * (1 + each))
            few, term = 0.0, exp(-hollow)
            for k in range(spare + 1):
                few, term = few + term, term * hollow / (k + 1)
            alike = exp(-each) * (exp(each * SHARED_BY_CHANCE) - 1) * (plain + paired * (1 + each))
            links = documents * (alike + max(0.0, 1 - few) ** 2)
            cost = plain + paired * (1 + each) + LINK_COST * links
            if best is None or cost < best[0]:
                best = cost, plain, paired, spare
    return best[1:]


def index_keys(elements: np.ndarray, common: np.ndarray, least: int, documents: int) -> np.ndarray:
    """Hashes under which a set is indexed; two sets that are similar enough share one.

    Elements in ``common`` (sorted) are left out of the segments: without them, two sets
    differ in no more elements than with them.
    """
    keys = []
    size = len(elements)
    if len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        elements = elements[common[at] != elements]
    content = mixed(elements + STEP)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(content, dtype=np.uint64)])
    for first, end in bands(size, least):
        plain, paired, spare = allocation(end, least, documents)
        m = plain + paired
        segment = (((elements >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(segment, np.arange(m + 1))  # elements are sorted, so segments are
        sums, sizes = running[edges[1:]] - running[edges[:-1]], np.diff(edges)
        name = mixed(np.arange(m, dtype=np.uint64) + mixed(np.array([first], np.uint64)))
        neighbours = np.arange(m) >= plain
        # Similar sets match in more segments than can be spared. If all of those are hollow,
        # the first of them has that many hollow ones behind it in either set: so the last
        # hollow ones of a set need no entry.
        hollow = sizes <= neighbours
        hollow &= np.cumsum(hollow) <= hollow.sum() - spare
        keys.append(mixed((sums ^ name)[(sizes > 0) | hollow]))
        if paired:
            near = neighbours[segment] & ((sizes[segment] > 1) | hollow[segment])
            keys.append(mixed((sums[segment[near]] - content[near]) ^ name[segment[near]]))
    return np.unique(np.concatenate(keys))


def _common_elements(documents: DataFrame, total: int, words: int) -> np.ndarray:
    """N-grams that many documents share (license lines, boilerplate), sorted.

    Any choice of them gives the same result, so a sample of about ``SAMPLE`` documents is
    enough; it only spares comparing documents that have nothing else in common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words) for t in batch["text"].cast(pa.binary())]
            element, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(element.view(np.int64)), pa.array(n)], ["element", "n"])

    every = max(1, total // SAMPLE)
    found = (
        documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
        .select("text")
        .mapInArrow(count, "element long, n long")
        .groupBy("element")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= COMMON_IN)
        .select("element")
        .toPandas()
    )
    return np.sort(found.element.to_numpy(np.int64).view(np.uint64))


def _entries(words: int, keys_of: Callable[[np.ndarray], np.ndarray]):
    """Index entries of runs of documents. Those of a run that share a key are linked on the
    spot, so a key leaves a run once, however many copies there are."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            whole, sizes = np.zeros(len(ids), np.uint64), np.zeros(len(ids), np.int64)
            keys, owners, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                x = shingles(text.as_py(), words)
                sizes[i] = len(x)
                whole[i] = mixed(np.array([mixed(x).sum() + np.uint64(len(x))], np.uint64))[0]
                if len(x) and whole[i] not in seen:
                    seen.add(whole[i])
                    keys.append(keys_of(x))
                    owners.append(np.full(len(keys[-1]), ids[i]))
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            head = np.append(True, key[1:] != key[:-1])[: len(key)]
            heads = owner[head][np.cumsum(head) - 1]
            local = np.unique(np.stack([owner[~head], heads[~head]], 1), axis=0)
            local = local[local[:, 0] != local[:, 1]]
            docs = np.concatenate([ids, owner[head], local[:, 0]])
            heads, counts = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
            heads[len(docs) - len(local) :], counts[: len(ids)] = local[:, 1], sizes
            at = np.arange(len(docs))
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([whole, key[head], mixed(local[:, 0].astype(np.uint64))]).view(np.int64)),
                    pa.array(docs),
                    pa.array(heads, mask=at < len(docs) - len(local)),
                    pa.array(counts, mask=at >= len(ids)),
                ],
                ["key", "doc", "head", "n"],
            )

    return entries


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries sorted by (key, doc): every document, with the first one of equal
    content, and links from the documents of a key to its first one."""
    last_key, last_head = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc = batch["key"].to_numpy(), batch["doc"].to_numpy()
        fresh = np.append(key[0] != last_key, key[1:] != key[:-1])
        at = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), -1))
        head = np.where(at >= 0, doc[at], last_head if last_head is not None else 0)
        last_key, last_head = key[-1], head[-1]
        given = batch["head"].is_valid().to_numpy(zero_copy_only=False)
        head = np.where(given, batch["head"].fill_null(0).to_numpy(), head)
        counted = batch["n"].is_valid().to_numpy(zero_copy_only=False)
        # Copies share many keys: one link of each pair is enough.
        first = np.zeros(len(doc), bool)
        first[np.unique(mixed(mixed(doc.view(np.uint64)) + head.view(np.uint64)), return_index=True)[1]] = True
        keep = pa.array(counted | (first & (head != doc)))
        yield pa.record_batch(
            [pa.array(doc), pa.array(head), batch["n"]], ["doc", "head", "n"]
        ).filter(keep)


LINKS = "doc long, head long, n long"


def _links(entries: DataFrame, name: str) -> DataFrame:
    """What :func:`_linked` makes of index entries, stored.

    There are hundreds of entries for a document, so they are dealt into more parts than other
    tables: tasks sort them in memory.
    """
    parts = PARTS * int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(entries.repartition(parts, "key").sortWithinPartitions("key", "doc").mapInArrow(_linked, LINKS), name)


def likely_among(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents that ``wanted`` lists as ``doc``, and of few others.

    Spares a join from moving every text. Tasks get a table of ``SLOTS`` bits, however many
    documents there are, with a bit set for each one wanted. Spark looks the bits up itself, so
    that texts that are not wanted never reach Python.
    """
    slot = F.pmod(F.xxhash64(F.col("doc").cast("long")), F.lit(SLOTS))
    bits = (
        wanted.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    )
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS))
    return (
        documents.select("doc_id", "text", slot.alias("slot"))
        .join(F.broadcast(bits), F.shiftright("slot", 6) == F.col("at"))
        .where("shiftright(bits, cast(slot % 64 as int)) & 1 = 1")
        .select("doc_id", "text")
    )


def _elements(words: int):
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = [shingles(t.as_py(), words) for t in batch["text"].cast(pa.binary())]
            sizes = [len(x) for x in found]
            doc = np.repeat(batch["doc_id"].to_numpy(), sizes)
            every = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.record_batch([pa.array(doc), pa.array(np.repeat(sizes, sizes)), pa.array(every)], ["doc", "size", "element"])

    return elements


def _parted(documents: DataFrame, words: int, least: int) -> DataFrame:
    """Groups (``node``, ``component``) of documents that share one of their rarest elements.

    All elements have one order, by the number of documents that have them. Of two similar
    sets, each has a common element among its first ones: as many as may be missing in the
    other, and one more. Elements that no other document has come first and link nothing, so
    only shared ones are put in order, from the other end.
    """
    elements = documents.mapInArrow(_elements(words), "doc long, size long, element long")
    shared = elements.groupBy("element").agg(F.count("*").alias("docs")).where("docs > 1")
    place = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("docs"), F.desc("element")))
    first = elements.join(shared, "element").withColumn("place", place).where(F.col("place") >= F.ceil(F.col("size") * least / 100))
    none = F.lit(None).cast("long")
    entries = first.select(F.col("element").alias("key"), "doc", none.alias("head"), none.alias("n"))
    return connected_components(_links(entries, "rare-links"), "doc", "head")


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = [shingles(t.as_py(), words).tobytes() for t in batch["text"].cast(pa.binary())]
            yield pa.record_batch(
                [batch["doc"], batch["places"], pa.array(found, pa.binary())], ["doc", "places", "elements"]
            )

    return sets


def _compare(least: int):
    """Links that connect the similar sets of one group, found outward from each set."""

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["doc"].to_numpy(), kind="stable")
        ids = table["doc"].to_numpy()[order]
        raw = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["elements"]]
        sets = [raw[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        # Number the elements from the rarest on. Similar sets then share one of their
        # first elements, as many as they may differ in and one more.
        _, flat, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(n), np.int32)
        rank[np.argsort(n, kind="stable")] = np.arange(len(n))
        sets = [np.sort(x) for x in np.split(rank[flat], np.cumsum(sizes)[:-1])]
        heads = [x[: len(x) - (least * len(x) + 99) // 100 + 1] for x in sets]
        left = np.ones(len(ids), bool)
        mark = np.zeros(len(n), bool)

        def index() -> tuple[np.ndarray, np.ndarray, int]:
            """Sets still left by first elements, and their number."""
            rest = np.flatnonzero(left)
            elements = np.concatenate([heads[i] for i in rest]) if len(rest) else rest
            owners = np.repeat(rest, [len(heads[i]) for i in rest])
            by = np.argsort(elements, kind="stable")
            return np.searchsorted(elements[by], np.arange(len(n) + 1)), owners[by], len(rest)

        starts, owners, indexed = index()
        waiting = len(ids)
        a, b = [], []
        for i in range(len(ids)):
            if not left[i]:
                continue
            left[i] = False
            waiting -= 1
            queue = [i]
            while queue and waiting:
                one = queue.pop()
                if 2 * waiting < indexed:
                    starts, owners, indexed = index()
                met = np.unique(np.concatenate([owners[starts[e] : starts[e + 1]] for e in heads[one].tolist()]))
                met = met[left[met]]
                met = met[
                    (100 * sizes[met] >= least * sizes[one]) & (100 * sizes[one] >= least * sizes[met])
                ]
                if not len(met):
                    continue
                mark[sets[one]] = True
                begin = np.cumsum([0, *sizes[met][:-1]])
                both = np.add.reduceat(mark[np.concatenate([sets[k] for k in met])].astype(np.int64), begin)
                mark[sets[one]] = False
                near = met[100 * both >= least * (sizes[one] + sizes[met] - both)]
                left[near] = False
                waiting -= len(near)
                queue += near.tolist()
                a += ids[near].tolist()
                b += [ids[one]] * len(near)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def similar_groups(documents: DataFrame, words: int = 3, least: int = 90) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest id reachable over links of similarity >= ``least`` %.

    Null, empty and word-less texts have no n-grams and link with nothing; they are their
    own component. Rows without an id are returned with a null component. Rows that repeat
    an id are one document for linking and keep their own counts. Other columns are ignored.
    Any ``least`` from 1 to 100 loses no link.
    """
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = given.where("doc_id is not null")
    total, spark = known.count(), documents.sparkSession
    common = spark.sparkContext.broadcast(_common_elements(known, total, words))
    keys_of = _entries(words, lambda x: index_keys(x, common.value, least, total))
    links = _links(known.mapInArrow(keys_of, f"key long, {LINKS}"), "similar-links")
    counted = links.where("n is not null")
    candidates = connected_components(links.where("n is null or n > 0"), "doc", "head")

    # One document for each content; groups of one need no comparison.
    firsts = counted.where("doc = head and n > 0").groupBy("doc").agg(F.max("n").alias("n"))

    def grouped(sizes: DataFrame, components: DataFrame) -> DataFrame:
        members = sizes.join(components, F.col("doc") == F.col("node")).select("doc", "n", F.col("component").alias("grp"))
        groups = members.groupBy("grp").agg(F.count("*").alias("docs"), F.sum("n").alias("elements")).where("docs > 1")
        return members.join(groups, "grp").select("doc", "n", "grp", "elements")

    members = stored(grouped(firsts, candidates), "similar-candidates")
    large = members.where(F.col("elements") > BLOCK_ELEMENTS).select("doc", "n")
    if not large.isEmpty():
        # Not a semi-join: Spark would move that below the look-up, and with it every text.
        texts = likely_among(known, large).join(large, F.col("doc_id") == F.col("doc")).select("doc_id", "text")
        members = members.where(F.col("elements") <= BLOCK_ELEMENTS).union(grouped(large, _parted(texts, words, least)))
    # Large groups are split by size first: similar sets are in one step of sizes, or one of
    # them is close enough to the next step to be in both.
    step = F.log("n") / (2 * log(100 / least)) if least < 100 else F.log("n")
    steps = F.array_distinct(F.array(F.floor(step), F.floor(step + 1 / 2 + 1e-9)))
    placed = members.select(
        "doc", "n", "grp", F.explode(F.when(F.col("elements") <= BLOCK_ELEMENTS, F.array(F.lit(0).cast("long"))).otherwise(steps)).alias("step")
    )
    blocks = placed.groupBy("grp", "step").agg(F.count("*").alias("docs"), F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    compared = stored(
        placed.join(blocks.where("docs > 1"), ["grp", "step"]).groupBy("doc").agg(F.collect_set(F.struct("grp", "step", "blocks")).alias("places")),
        "similar-members",
    )
    found = (
        likely_among(known, compared)
        .join(compared, F.col("doc_id") == F.col("doc"))
        .select("doc", "places", "text")
        .mapInArrow(_sets(words), f"doc long, places {compared.schema['places'].dataType.simpleString()}, elements binary")
        .select("doc", "elements", F.explode("places").alias("place"))
        .select("doc", "elements", "place.*")
        .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("grp", "step", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInArrow(_compare(least), "a long, b long")
    )
    same = counted.where("n > 0 and doc <> head").select("doc", "head")
    # Stored first, so that no task runs the comparison and the next Python step side by side.
    joined = connected_components(stored(found, "similar-pairs").union(same), "a", "b")
    located = (
        counted.select("doc", "n")
        .join(joined, F.col("doc") == F.col("node"), "left")
        .select(
            F.col("doc").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "doc").alias("component_id"),
        )
    )
    unknown = (
        given.where("doc_id is null")
        .mapInArrow(_sizes(words), "n long")
        .select(F.lit(None).cast("long"), "n", F.lit(None).cast("long"))
    )
    return located.union(unknown)


def _sizes(words: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [pa.array([len(shingles(t.as_py(), words)) for t in batch["text"].cast(pa.binary())], pa.int64())], ["n"]
            )

    return sizes


def one_of_each_group(documents: DataFrame, words: int = 5, least: int = 80) -> DataFrame:
    """``documents`` without all but the first (by id) of each group of near copies.

    Rows without an id cannot be told apart and all stay; rows that repeat an id stay or go
    together. So do texts without words, which are like nothing.
    """
    groups = similar_groups(documents, words, least)
    dropped = stored(
        groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "near-copies"
    )
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")


def group_sizes(documents: DataFrame, words: int = 5, least: int = 80) -> DataFrame:
    """How often each source repeats itself: ``n_groups`` groups of near copies of which it
    holds ``size`` documents, per ``source`` and ``size``.

    Size 1 are documents without a near copy in their own source. Rows without an id are left
    out; rows that repeat an id count once per source.
    """
    sources = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source").distinct()
    groups = similar_groups(documents, words, least).select("doc_id", "component_id").distinct()
    sizes = groups.join(sources, "doc_id").groupBy("source", "component_id").agg(F.count("*").alias("size"))
    return sizes.groupBy("source", "size").agg(F.count("*").alias("n_groups"))


def group_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_sizes(read_table(spark, folder, "documents"))


def similar_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90 % in words taken by threes."""
    return similar_groups(read_table(spark, folder, "documents"))
