"""Quality rules: fixed limits, and outliers among texts of the same kind.

Five counts describe each text: its words, their characters, symbols, repeated lines and
words in repeated passages. Texts that break a fixed limit fail. The others are compared
with the texts of their language and source: the counts, as rates on a log scale, form a
vector, and the centre and covariance of each group are estimated from the three quarters of
texts that lie closest together (minimum covariance determinant), so odd texts cannot hide
each other. Texts too far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import read_table, stored, words

WINDOW = 8
#: The vector, as names of columns.
VECTOR = ("x_length", "x_word", "x_symbols", "x_lines", "x_repeats", "x_capitals")
#: Share of a group's texts that the estimates rest on.
CORE = 0.75
#: Variance added in each direction: a tenth or two on the log scale is never odd, even where
#: nearly all texts agree.
FLOOR = 0.02
#: Squared distance that rejects; of six normal variables, one in 2,900 is above it.
REJECT_ABOVE = 25.0
#: The core of normal data spreads less than all of it, by this factor in variance.
SPREAD = 1.35
#: Groups with fewer texts are judged together; if these are still too few, they are kept.
LEAST_GROUP = 60
STEPS = 4


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of a text's characters and lines; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda line: F.xxhash64(line))
    return {
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
        "lines": lines,
    }


def repeated_words(hashes: Column) -> Column:
    """Words in passages found twice or more, from the hashes of all windows of a text."""
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(sorted_pairs: Column) -> Column:
        def twin(p: Column, k: Column) -> Column:
            before, after = F.get(sorted_pairs, k - 1)["h"], F.get(sorted_pairs, k + 1)["h"]
            return F.when(before.eqNullSafe(p["h"]) | after.eqNullSafe(p["h"]), p["i"])

        return F.array_sort(F.array_compact(F.transform(sorted_pairs, twin)))

    # The sorted array is made once and bound to a lambda variable.
    found = F.flatten(F.transform(F.array(pairs), places))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(total: Column, i: Column) -> Column:
        fresh = i + WINDOW - F.greatest(i, total["end"])
        return F.struct((total["words"] + fresh).alias("words"), (i + WINDOW).alias("end"))

    return F.aggregate(found, start, add, lambda total: total["words"])


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules use, and without their texts."""
    kept = [c for c in documents.columns if c not in ("text", *COUNTS)]
    last = F.col("n_words") - WINDOW + 1
    windows = F.when(
        last > 1, F.transform(F.sequence(F.lit(1), last.cast("int")), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    )
    return (
        documents.withColumns({"words": words(F.col("text")), **text_counts(F.col("text"))})
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", windows)
        .select(
            *kept,
            "n_words",
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows")))
            .otherwise(0)
            .cast("long")
            .alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            "n_capitals",
        )
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _vector() -> list[Column]:
    def rate(part: str, whole: str, times: float = 10.0) -> Column:
        return F.log1p(times * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return [
        F.log1p("n_words"),
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        rate("n_symbols", "word_chars"),
        # Repeats have a fixed limit of their own; here a repeated notice is nothing odd.
        rate("n_dup_lines", "n_lines", 2.0),
        rate("n_repeat_words", "n_words", 2.0),
        rate("n_capitals", "word_chars"),
    ]


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def _factored(estimates: DataFrame) -> DataFrame:
    """From means ``m_i`` and covariances ``c_i_j``, the factors of L D L' that whiten a vector:
    ``l_i_j`` below the diagonal and ``d_i``, one column eliminated at a time."""
    size = len(VECTOR)
    for k in range(size):
        done = [c for c in estimates.columns if not c.startswith("c_")]
        factor = {i: F.col(f"c_{i}_{k}") / F.col(f"c_{k}_{k}") for i in range(k + 1, size)}
        estimates = estimates.select(
            *done,
            F.col(f"c_{k}_{k}").alias(f"d_{k}"),
            *(factor[i].alias(f"l_{i}_{k}") for i in factor),
            *(
                (F.col(f"c_{i}_{j}") - factor[i] * F.col(f"c_{j}_{k}")).alias(f"c_{i}_{j}")
                for i, j in _pairs()
                if j > k
            ),
        )
    return estimates


def _distance(rows: DataFrame, factors: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre."""
    given = rows.columns + [k for k in keys if k not in rows.columns]
    joined = rows.join(factors, [k for k in keys if k in rows.columns])
    for i, x in enumerate(VECTOR):
        z = F.col(x) - F.col(f"m_{i}")
        for j in range(i):
            z -= F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", z)
    return joined.select(*given, sum(F.col(f"z_{i}") ** 2 / F.col(f"d_{i}") for i in range(len(VECTOR))).alias("distance"))


def _estimate(distances: DataFrame) -> DataFrame:
    """Means and covariances of the core of each group and start.

    Rows are summed in narrow steps of distance, and the nearest steps that hold the core are
    added up: one pass, whose result has a few hundred rows a group.
    """
    step = F.floor(16 * F.log(F.col("distance") + 1e-3)).cast("int").alias("step")
    sums = distances.groupBy("grp", "start", step).agg(
        F.count("*").alias("n"),
        *(F.sum(x).alias(f"s_{i}") for i, x in enumerate(VECTOR)),
        *(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"q_{i}_{j}") for i, j in _pairs()),
    )
    group = Window.partitionBy("grp", "start")
    before = F.sum("n").over(group.orderBy("step")) - F.col("n")
    core = sums.withColumn("before", before).withColumn("all", F.sum("n").over(group)).where(F.col("before") < CORE * F.col("all"))
    total = core.groupBy("grp", "start").agg(*(F.sum(c).alias(c) for c in sums.columns if c[:2] in ("s_", "q_") or c == "n"))
    return total.select(
        "grp",
        "start",
        *((F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in range(len(VECTOR))),
        *(
            (SPREAD * (F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n") ** 2) + FLOOR * (i == j)).alias(f"c_{i}_{j}")
            for i, j in _pairs()
        ),
    )


def _starts(rows: DataFrame) -> DataFrame:
    """Two first guesses a group, without correlations: medians with spreads from the
    quartiles, and means with standard deviations."""
    quartiles = rows.groupBy("grp").agg(
        *(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"p_{i}") for i, x in enumerate(VECTOR)),
        *(F.avg(x).alias(f"a_{i}") for i, x in enumerate(VECTOR)),
        *(F.var_pop(x).alias(f"v_{i}") for i, x in enumerate(VECTOR)),
    )

    def guess(name: int, centre, spread) -> DataFrame:
        return quartiles.select(
            "grp",
            F.lit(name).alias("start"),
            *(centre(i).alias(f"m_{i}") for i in range(len(VECTOR))),
            *((spread(i) + FLOOR if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in _pairs()),
        )

    robust = guess(0, lambda i: F.col(f"p_{i}")[1], lambda i: ((F.col(f"p_{i}")[2] - F.col(f"p_{i}")[0]) / 1.35) ** 2)
    return robust.union(guess(1, lambda i: F.col(f"a_{i}"), lambda i: F.col(f"v_{i}")))


def outliers(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance in their group (``grp``).
    Concentrates both starts step by step and keeps the smaller determinant."""
    factors = _factored(stored(_starts(rows), "rule-starts"))
    for _ in range(STEPS):
        factors = stored(_factored(_estimate(_distance(rows, factors, ["grp", "start"]))), "rule-estimates")
    volume = sum(F.log(f"d_{i}") for i in range(len(VECTOR)))
    best = factors.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(volume, "start"))).where("rank = 1")
    return _distance(rows, stored(best.drop("rank", "start"), "rule-estimates"), ["grp"])


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` without their texts, with the counts, ``base_failed``, ``distance`` and
    ``kept``.

    Texts under 20 words, or with over 30 % of their words in repeated passages, fail; null
    and empty texts are among them. Texts of groups too small to judge are kept, with a null
    distance. Null languages and sources are groups like others. Columns of the result's
    names are replaced.
    """
    own = ("base_failed", "distance", "kept", "grp", *VECTOR)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = stored(measured(documents.drop(*own)).withColumn("base_failed", failed), "rule-counts")
    kind = F.xxhash64("lang", F.lit("/"), "source")
    sound = counted.where(~F.col("base_failed")).withColumn("kind", kind)
    large = stored(
        sound.groupBy("kind").count().where(F.col("count") >= LEAST_GROUP).select(F.col("kind").alias("large")), "rule-groups"
    )
    rest = F.lit(0).cast("long")
    grouped = sound.join(large, F.col("kind") == F.col("large"), "left").withColumn("grp", F.coalesce("large", rest))
    few = grouped.where("grp = 0").count() < LEAST_GROUP
    rows = grouped.drop("kind", "large").withColumns(dict(zip(VECTOR, _vector())))
    judged = outliers(stored(rows.where("grp <> 0") if few else rows, "rule-vectors"))
    shown = [*counted.columns, "distance", "kept"]
    parts = [
        judged.withColumn("kept", F.col("distance") <= REJECT_ABOVE),
        counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}),
    ]
    if few:
        parts.append(rows.where("grp = 0").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(True)}))
    result = parts[0].select(*shown)
    for part in parts[1:]:
        result = result.union(part.select(*shown))
    return result


def rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the rules on every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge(documents).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
