"""Mixing sources to target weights.

Each source's share of the corpus' tokens is raised to an exponent below one and
normalised, which lifts small sources. The exponent is found by bisection: the one at which
the weights reach a target entropy, or at which no source is repeated more than a limit
allows. The weights are then realised as a sequence of blocks of equal token budget: every
block holds each source by its weight, in an order shuffled anew for each pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import read_table, stored, words

#: Slices of a source whose token sums fix where its documents stand in the mixture.
SLICES = 64
SEED = 11


@dataclass
class Mixture:
    """Where each slice of each source goes. ``places`` has a row per source and slice:
    ``mix_source``, ``mix_slice``, ``weight`` and ``repeats`` of the source, and the share of
    its tokens before the slice (``before``) and in it (``within``)."""

    places: DataFrame
    exponent: float
    blocks: int


def _draw() -> Column:
    """A fixed number in [0, 1) for each document id."""
    return F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 52)) / float(1 << 52)


def _at(exponent: float, total: float) -> list[Column]:
    """Over sources: entropy of the weights at an exponent, most repeats of a source if the
    budget is the corpus' tokens, and the fewest."""
    share = F.col("tokens") / total
    lifted = F.pow(share, F.lit(exponent))
    norm = F.sum(lifted)
    return [
        F.log(norm) - exponent * F.sum(lifted * F.log(share)) / norm,
        F.max(lifted / share) / norm,
        F.min(lifted / share) / norm,
    ]


def find_exponent(
    sources: DataFrame, total: int, budget: int | None, entropy: float | None, most_repeats: float | None
) -> tuple[float, float]:
    """The exponent in [0, 1] that meets the target, and the tokens to draw.

    ``sources`` has the ``tokens`` of each source. One Spark job looks at the fifteen points
    that the next four halvings may ask for; it returns one row.
    """
    low, high = 0.0, 1.0

    def reached(found: tuple[float, float, float]) -> bool:
        """Whether the exponent may be smaller still."""
        if most_repeats is not None:
            return found[1] * (budget / total if budget else 1 / found[2]) <= most_repeats
        return found[0] >= entropy

    for _ in range(7):
        points = [low + (high - low) * i / 16 for i in range(17)]
        row = sources.agg(F.array(*(F.array(*_at(p, total)) for p in points[1:-1]))).first()[0]
        first, last = 0, 16
        while last - first > 1:
            middle = (first + last) // 2
            holds = reached(row[middle - 1])
            # Few repeats hold from some exponent upwards, high entropy up to one.
            if holds == (most_repeats is not None):
                last = middle
            else:
                first = middle
        low, high = points[first], points[last]
    exponent = high if most_repeats is not None else low
    if budget is None:
        fewest = sources.agg(_at(exponent, total)[2]).first()[0]
        budget = total / fewest
    return exponent, budget


def plan_mixture(
    documents: DataFrame,
    budget: int | None = None,
    entropy: float | None = None,
    most_repeats: float | None = None,
    block_tokens: int = 1_000_000,
) -> Mixture:
    """Weights and places for the sources of ``documents``.

    Give either ``entropy`` (in nats) or ``most_repeats``. ``budget`` is the number of tokens
    to draw; without it, the fewest at which every document is drawn at least once. A target
    out of reach gives the nearest exponent in [0, 1]. A document counts its words and one
    end, so empty texts take part. Null is a source of its own.
    """
    if (entropy is None) == (most_repeats is None):
        raise ValueError("give either entropy or most_repeats")
    slices = stored(
        documents.groupBy(F.col("source").alias("mix_source"), F.floor(_draw() * SLICES).cast("int").alias("mix_slice"))
        .agg(F.sum(F.size(words(F.col("text"))) + 1).alias("tokens")),
        "mixture-slices",
    )
    sources = slices.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        empty = slices.select("mix_source", "mix_slice", *(F.lit(0.0).alias(c) for c in ("weight", "repeats", "before", "within")))
        return Mixture(empty, 1.0, 1)
    exponent, drawn = find_exponent(sources, total, budget, entropy, most_repeats)
    lifted = F.pow(F.col("tokens") / total, F.lit(exponent))
    norm = sources.agg(F.sum(lifted)).first()[0]
    weighed = sources.select(
        F.col("mix_source").alias("name"), F.col("tokens").alias("whole"), (lifted / norm).alias("weight")
    )
    upto = Window.partitionBy("mix_source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        slices.withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
        .join(weighed, F.col("mix_source").eqNullSafe(F.col("name")))
        .select(
            "mix_source",
            "mix_slice",
            "weight",
            # Rounded, so that a source to be drawn exactly once is not cut by a last digit.
            F.round(F.col("weight") * drawn / F.col("whole"), 9).alias("repeats"),
            (F.col("before") / F.col("whole")).alias("before"),
            (F.col("tokens") / F.col("whole")).alias("within"),
        )
    )
    return Mixture(stored(places, "mixture"), exponent, max(1, -(-int(drawn) // block_tokens)))


def mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """``documents`` as drawn by the mixture: a row for each time a document is drawn, with
    ``mix_weight``, ``mix_pass`` (0 for the first), ``mix_block`` and ``mix_order`` (a number to
    sort a block by). Columns of these names are replaced; documents that the budget leaves
    out are absent. The texts are not moved: the table of places is small and joined by
    Spark's own choice.
    """
    names = ("mix_weight", "mix_pass", "mix_block", "mix_order", "mix_source", "mix_slice")
    given = documents.drop(*names)
    p = mixture.places
    slice_ = F.floor(_draw() * SLICES).cast("int")
    rank = F.col("before") + (_draw() * SLICES - F.col("mix_slice")) * F.col("within")
    return (
        given.withColumn("own_slice", slice_)
        .join(p, F.col("source").eqNullSafe(p["mix_source"]) & (F.col("own_slice") == p["mix_slice"]))
        .withColumn("rank", rank)
        .withColumn("times", F.ceil(F.col("repeats") - F.col("rank")).cast("int"))
        .where("times > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .select(
            *given.columns,
            F.col("weight").alias("mix_weight"),
            "mix_pass",
            F.floor((F.col("mix_pass") + F.col("rank")) / F.col("repeats") * mixture.blocks).cast("long").alias("mix_block"),
            F.xxhash64(F.lit(SEED + 1), "mix_pass", "doc_id").alias("mix_order"),
        )
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with small sources repeated up to twice; none is left out."""
    return mix(documents, plan_mixture(documents, most_repeats=2.0)).select(*documents.columns)


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order of training: each draw of each document, with its block and position."""
    documents = read_table(spark, folder, "documents")
    drawn = mix(documents.select("doc_id", "source"), plan_mixture(documents, most_repeats=2.0))
    in_block = Window.partitionBy("mix_block").orderBy("mix_order", "doc_id")
    return drawn.select(
        "doc_id",
        "source",
        F.col("mix_weight").alias("weight"),
        "mix_pass",
        "mix_block",
        F.row_number().over(in_block).alias("position"),
    )
