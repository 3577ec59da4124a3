"""Personal data: patterns that identify people, and words that give them away.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing
those is not enough where another word tells whom they belonged to. So the corpus is asked
which words share their texts with a protected value again and again, wherever in the text
they stand, and are hardly found elsewhere: a word
from which the value can be guessed at better than the threshold discloses it, and is removed
as well, wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import read_table, stored, words

BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Possessive loops: they match the same text as plain ones, without recursion on long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Characters on each side of a protected value that tell copied passages from new ones.
NEAR = 48
#: A word discloses a value if, of the texts that have the word, at least this share has the
#: value too, and at least so many of them differ in what stands around the word or the value.
DISCLOSES, SURROUNDINGS = 0.5, 3


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(c: Column, i: Column) -> Column:
        n = c.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    figures = F.array_remove(F.split(F.reverse(digits), ""), "")
    return F.aggregate(F.transform(figures, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _sums(lengths: Column) -> Column:
    """Running sums of an array, in log(size) passes that each add the sum further back."""

    def add(total: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        return F.transform(total, lambda x, i: x + F.coalesce(F.get(total, i - back), F.lit(0)))

    passes = F.ceil(F.log2(F.size(lengths) + 1)).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.greatest(passes, F.lit(0))), lengths, add)


def spans(text: Column, pattern: Column, kind: Column) -> Column:
    """All matches as an array of (kind, start, end, value), in characters.

    The text between matches tells where they are: a match starts after all earlier matches
    and gaps."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)

    def located(found: Column) -> Column:
        ends = _sums(F.transform(found["matches"], lambda m, i: F.char_length(m) + F.char_length(F.get(found["gaps"], i))))
        return F.transform(
            F.arrays_zip(found["matches"].alias("value"), ends.alias("end")),
            lambda s: F.struct(
                kind.alias("kind"),
                (s["end"] - F.char_length(s["value"])).alias("start"),
                s["end"].alias("end"),
                s["value"].alias("value"),
            ),
        )

    # Bound to a lambda variable, so that the text is searched once.
    return F.flatten(F.transform(F.array(F.struct(matches.alias("matches"), gaps.alias("gaps"))), located))


def _where(found: Column, field: str, test: Callable[[Column], Column]) -> Column:
    return F.filter(found, lambda s: test(s[field]))


EMPTY = "array<struct<kind:string,start:int,end:int,value:string>>"


def protected_spans(text: Column) -> Column:
    """Spans of the four patterns, by kind and start. Null is the empty text."""
    rules = (
        ("email", EMAIL, text.contains("@"), None),
        ("ip", IP, text.rlike(r"[0-9]\.[0-9]"), _is_ip),
        ("card", CARD, text.rlike("[0-9][0-9 -]{14}"), _is_card),
        ("phone", PHONE, text.contains("+"), _is_phone),
    )
    none = F.array().cast(EMPTY)
    found = []
    for kind, pattern, likely, valid in rules:
        own = spans(text, F.lit(pattern), F.lit(kind))
        if valid:
            own = _where(own, "value", valid)
        found.append(F.when(likely, own).otherwise(none))
    return F.concat(*found)


def disclosing_words(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Words (``term``) that disclose a protected value, with the share of their texts that
    have it.

    ``found`` has a row for each text with protected spans: ``digest``, ``text``, ``protected``.
    Copies of a surrounding count once, and a word is counted over all ``documents``.
    """
    around = F.concat(
        F.substring("text", F.greatest(F.col("s.start") - NEAR + 1, F.lit(1)), F.least(F.col("s.start"), F.lit(NEAR))),
        F.lit(" "),
        F.substring("text", F.col("s.end") + 1, F.lit(NEAR)),
    )
    held = stored(
        found.select("digest", "text", F.explode("protected").alias("s"))
        .groupBy("digest", F.col("s.value").alias("value"))
        .agg(F.min(F.xxhash64(around)).alias("around_value")),
        "protected-values",
    )
    # A value in few texts is disclosed by no word, and a word in more texts than its share
    # allows discloses none. This leaves few words and values to bring together.
    often = held.groupBy("value").agg(F.count("*").alias("value_texts")).where(F.col("value_texts") >= SURROUNDINGS)
    held = stored(held.join(often, "value"), "repeated-values")
    most = held.agg(F.max("value_texts")).first()[0] or 0
    own = words(sanitised(F.col("text"), F.col("protected")))
    # Bound to a lambda variable, so that a text is split once.
    placed = F.flatten(
        F.transform(
            F.array(own),
            lambda w: F.transform(w, lambda x, i: F.struct(x.alias("term"), F.xxhash64(F.get(w, i - 1), F.get(w, i + 1)).alias("around"))),
        )
    )
    terms = stored(
        found.join(held.select("digest").distinct(), "digest", "left_semi")
        .select("digest", F.explode(placed).alias("w"))
        .groupBy("digest", F.col("w.term").alias("term"))
        .agg(F.min("w.around").alias("around_term")),
        "words-beside-values",
    )
    seldom = (
        terms.groupBy("term")
        .agg(F.count("*").alias("near_texts"))
        .where(F.col("near_texts").between(SURROUNDINGS, most / DISCLOSES))
    )
    pairs = stored(
        terms.join(seldom, "term")
        .join(held, "digest")
        .where(F.col("value_texts") >= DISCLOSES * F.col("near_texts"))
        .groupBy("term", "value")
        .agg(
            F.countDistinct(F.xxhash64("around_term", "around_value")).alias("surroundings"),
            F.count("*").alias("texts"),
            F.first("near_texts").alias("near_texts"),
        )
        .where((F.col("surroundings") >= SURROUNDINGS) & (F.col("texts") >= DISCLOSES * F.col("near_texts"))),
        "disclosure-pairs",
    )
    if pairs.isEmpty():
        return pairs.select("term", F.lit(0.0).alias("disclosure"))
    terms = stored(pairs.select("term").distinct(), "disclosure-terms")
    every = (
        documents.select(F.xxhash64("text").alias("digest"), F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
        .join(terms, "term")
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("all_texts"))
    )
    return (
        pairs.join(every, "term")
        .groupBy("term")
        .agg(F.max(F.col("texts") / F.col("all_texts")).alias("disclosure"))
        .where(F.col("disclosure") >= DISCLOSES)
    )


def find_personal(documents: DataFrame) -> DataFrame:
    """``documents`` without their texts, with ``protected`` (spans of the patterns, by kind and
    start) and ``disclosing`` (spans of words that disclose one, by start), each an array of
    (kind, start, end, value) in characters.

    Null is the empty text; without a find, the arrays are empty. Equal texts have equal
    spans. Columns of these names are replaced.
    """
    given = documents.drop("protected", "disclosing", "digest")
    kept = [c for c in given.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    searched = stored(
        given.withColumn("text", text)
        .withColumn("digest", F.xxhash64("text"))
        .withColumn("protected", protected_spans(F.col("text")))
        .select(*kept, "digest", "protected", F.when(F.size("protected") > 0, F.col("text")).alias("text")),
        "personal-spans",
    )
    found = searched.where("text is not null").select("digest", "text", "protected").dropDuplicates(["digest"])
    terms = stored(disclosing_words(given.withColumn("text", text), found), "disclosing-words")
    none = F.array().cast(EMPTY)
    if terms.isEmpty():
        return searched.select(*kept, "protected", none.alias("disclosing"))
    # Texts that have such a word, each word searched for by itself.
    holders = (
        given.select(text.alias("text"))
        .withColumn("digest", F.xxhash64("text"))
        .withColumn("term", F.explode(F.array_distinct(words(F.col("text")))))
        .join(terms, "term")
        .dropDuplicates(["digest", "term"])
    )
    whole = F.concat(F.lit(r"(?<![^ \t-\r])\Q"), F.replace("term", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(r"\E(?![^ \t-\r])"))
    placed = (
        holders.select("digest", spans(F.col("text"), whole, F.lit("term")).alias("s"))
        .groupBy("digest")
        .agg(F.array_sort(F.flatten(F.collect_list("s"))).alias("disclosing"))
    )
    return searched.join(placed, "digest", "left").select(
        *kept, "protected", F.coalesce("disclosing", none).alias("disclosing")
    )


def sanitised(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the
    first and longest."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], -s["end"], s["kind"].alias("kind"), s["end"].alias("end"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(done: Column, s: Column) -> Column:
        fresh = F.struct(
            F.concat(done["done"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]")).alias("done"),
            s["end"].alias("at"),
        )
        return F.when(s["start"] >= done["at"], fresh).otherwise(done)

    return F.aggregate(ordered, begin, replace, lambda d: F.concat(d["done"], F.substring(text, d["at"] + 1, F.char_length(text))))


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, counted by kind."""
    found = find_personal(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.size(_where(F.col("protected"), "kind", F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("protected")), 256).alias("base_sha256"),
        listed(F.concat("protected", "disclosing")).alias("spans"),
    )
