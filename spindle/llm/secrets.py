"""Secrets in texts: known patterns, and literals assigned to telling names.

Three patterns find credentials by their own look. Beyond them, source and configuration
syntax is read into pairs of name and value. Values may be joined from literals and from
constants set earlier in the text, so a key that is set under a harmless name and later
used as a password is found where it is written. A literal counts by how telling the name
is and how random it looks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import read_table, widened

KINDS = ("assign", "access", "hex", "literal")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: Quoted text, perhaps with a prefix as in source code; three quotes and ` may span lines.
STRING = (
    r"""(?:\b[rbfuRBFU]{1,2})?(?:\"\"\"(?:[^"\\]|\\[\s\S]|"(?!""))*+\"\"\"|'''(?:[^'\\]|\\[\s\S]|'(?!''))*+'''"""
    r"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\]|\\[\s\S])*+`)"""
)
OPENING = re.compile(r"""([a-zA-Z]*)(\"{3}|'{3}|["'`])""")
BRACED = r"\$\{[\w.-]++\}"
#: The type between a name and its value, as in ``name: str = value``.
TYPE = r"""(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?:\[[^\]\n=]*+\])?+(?:[ \t]*\|[ \t]*\w++)*+(?=[ \t]++=[^=>]|=["'`]))?"""
#: name = value, "name": value, table["name"] = value, name := value, name => value; the value
#: may be a sum, or be given an anchor by which it is used later.
PAIR = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)(?:["']\]?)?{TYPE}[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+(?:&([\w-]++)[ \t]++)?"""
    rf"""((?:{STRING}|(?:{BRACED}|[^\s"'`,;(){{}}\[\]+])++)(?:[ \t]*+\+[ \t]*+(?:{STRING}|(?:{BRACED}|[\w.$-])++))*+)"""
)
TERM = re.compile(rf"""({STRING})|([^\s"'`+]+)""")
#: <name>value</name>, perhaps with attributes.
TAG = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>]+?)\s*</")
#: A value used in configuration syntax, and in a formatted string.
REFERENCE = re.compile(r"\$(?:\{([\w.-]+)\}|(\w+))")
FORMATTED = re.compile(r"\{([A-Za-z_]\w*)[^{}]*\}()")
#: How telling the words of a name are.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "auth": 0.6, "private": 0.5, "access": 0.4, "key": 0.5, "api": 0.3,
}
PLACEHOLDER = re.compile(r"(?i)changeme|example|placeholder|your[_-]|xxx|\*\*\*|^<.*>$|^(true|false|null|none)$")
WORD_IN_NAME = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
LEAST_SCORE = 0.6
#: Characters from which a longer literal looks no more random.
LONG = 10

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the known patterns, in order of kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def name_weight(name: str) -> float:
    """How much a name suggests a secret, 0 to 1; words of a name add up."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in WORD_IN_NAME.findall(name)))


def randomness(literal: str) -> float:
    """0 to 1, by length and by bits of entropy a character. Text with blanks counts only as a
    passphrase: four or more plain words, none of which speaks of secrets."""
    if len(literal) < 6 or PLACEHOLDER.search(literal):
        return 0.0
    words = literal.split()
    if len(words) > 1 and (len(words) < 4 or any(len(w) < 3 or not w.isalnum() or not w.islower() or w in SENSITIVE for w in words)):
        return 0.0
    n = len(literal)
    bits = -sum(c / n * log2(c / n) for c in Counter(literal).values())
    return min(1.0, n / LONG) * min(1.0, bits / 2.8)


def literals(value: list) -> list[tuple[int, int]]:
    """Spans of the literals that a value is joined from, in order.

    ``value`` holds spans and the values of other names. Each of those is taken once, or again
    while the joined text is short, so the result cannot outgrow the text."""
    found, seen, length, waiting = [], set(), 0, [value]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            found.append(part)
            length += part[1] - part[0]
        elif length < LONG or id(part) not in seen:
            seen.add(id(part))
            waiting += reversed(part)
    return found


def literal_spans(text: str) -> list[Span]:
    """String literals that end up under telling names."""
    found: set[Span] = set()
    for tag in TAG.finditer(text) if "</" in text else ():
        if name_weight(tag[1]) * randomness(tag[2]) >= LEAST_SCORE:
            found.add(("literal", *tag.span(2)))
    if "=" not in text and ":" not in text:
        return sorted(found, key=lambda s: s[1:])
    # Source code uses a constant by its bare name, configuration syntax with a $ or, for an
    # anchor, with a *. Only there are values without quotes literals whatever their name.
    constants: dict[str, list] = {}
    settings: dict[str, list] = {}
    for pair in PAIR.finditer(text):
        name, parts, setting, is_constant = pair[1], [], [], False
        telling = name_weight(name)
        for term in TERM.finditer(text, *pair.span(3)):
            start, end = term.span()
            known = constants.get(term[2])
            if known is None and (term[2] or "").startswith("*"):
                known = settings.get(term[2])
            if known is not None:
                parts += [known] * bool(known)
                setting += [known] * bool(known)
                continue
            quote, uses = "", REFERENCE
            if term[1]:
                prefix, quote = OPENING.match(text, start).groups()
                start, end, is_constant = start + len(prefix) + len(quote), end - len(quote), True
                uses = FORMATTED if "f" in prefix.lower() else REFERENCE
            literal = quote or telling >= 0.9
            pieces, at = [], start
            for use in uses.finditer(text, start, end) if quote != "'" or uses is FORMATTED else ():
                known = settings.get(use[1] or use[2])
                if known is None and (quote or use[2]):
                    continue
                pieces += [(at, use.start()), known]
                at = use.end()
            for piece in (*pieces, (at, end)):
                if not piece or piece[0] == piece[-1] and isinstance(piece, tuple):
                    continue
                setting.append(piece)
                if literal or isinstance(piece, list):
                    parts.append(piece)
        settings[name] = setting
        if pair[2]:
            settings["*" + pair[2]] = setting
        if parts or is_constant:
            constants[name] = parts
        if parts and telling:
            spans = literals(parts)
            if telling * randomness("".join(text[a:b] for a, b in spans)) >= LEAST_SCORE:
                found.update(("literal", a, b) for a, b in spans)
    return sorted(found, key=lambda s: s[1:])


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Pattern spans and all spans, each by start and kind. A literal that a pattern span
    already covers is not reported again."""
    text = text or ""
    base = sorted(pattern_spans(text), key=lambda s: (s[1], KINDS.index(s[0])))
    starts = [start for _, start, _ in base]
    reach = [0, *accumulate((end for _, _, end in base), max)]
    more = [s for s in literal_spans(text) if reach[bisect_right(starts, s[1])] < s[2]]
    return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secret_patterns`` and ``secret_spans``: spans as
    ``kind:start:end`` in characters, comma-joined, of the known patterns and of all finds.
    Null is the empty text; without a find both are empty. Columns of these names are
    replaced."""
    names = ("secret_patterns", "secret_spans")
    given = documents.drop(*names)
    position = given.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py()) for t in batch.column(position)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([listed(f[i]) for f in found], pa.string()) for i in (0, 1))],
                [*batch.schema.names, *names],
            )

    return given.mapInArrow(scan, widened(given, secret_patterns="string", secret_spans="string"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, counted by kind."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.regexp_count("secret_patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.col("secret_patterns"), 256).alias("base_sha256"),
        F.col("secret_spans").alias("spans"),
    )
