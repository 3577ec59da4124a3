"""Pitcher down years: when is a season much worse than the career before it?

The play table is the large input. It is read once per job and reduced by a
partial (map-side) aggregation to one row per (pitcher, season) before anything
is joined or windowed, so a pitcher who holds a large share of all plays costs no
more than any other: each task sends one partial row per pitcher and season.
Everything after that works on the pitcher-season panel, which grows with the
number of pitchers and seasons, not with the number of plays.

Runs are charged to the pitcher responsible for the runner: the batter's run to
the pitcher on the mound, a runner's run to the pitcher charged with that base.
Under the all-roles rule (``all_roles=True``) the four role totals are added only
when the pitcher appears in every runner role that season; otherwise the season's
run total is 0. ``all_roles=False`` counts a missing role as 0 instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions import flag, ratio, year_from_text
from spindle.operators.career import (
    next_period_value,
    period_ordinal,
    previous_period_value,
    prior_totals,
    running_totals,
)
from spindle.operators.fit import chances, window_fit
from spindle.operators.ordering import first_rows, number_rows
from spindle.operators.reshape import check_counts, melt
from spindle.sources.delimited import read_delimited, write_single_csv
from spindle.sources.schemas import PLAYERS, PLAYS, with_fields
from spindle.sources.tables import read_table
from spindle.workspace import run_dir

#: Event codes and destinations that define the counted outcomes.
WALK_EVENT = 14
HIT_EVENTS = (20, 23)
EARNED_RUN_DEST = 4
#: Role name, pitcher column and destination column of each base.
ROLES = (
    ("batter", "c_pitcher", "b_dest"),
    ("first", "f_pitcher", "f_dest"),
    ("second", "s_pitcher", "s_dest"),
    ("third", "t_pitcher", "t_dest"),
)
#: Seasons with fewer outs than this (45 innings), or with fewer career outs before
#: them, are excluded from the comparison.
MIN_OUTS = 135
#: Ratio to the career rate at which a season is a down year, as (numerator, denominator).
ERA_THRESHOLD = (2, 1)
WHIP_THRESHOLD = (13, 10)
DOWN, NORMAL, EXCLUDE = "Down Year", "Normal Year", "exclude"
METRICS = ("era", "whip")


# ---------------------------------------------------------------- loading


def with_season_year(plays: DataFrame) -> DataFrame:
    """Add ``year`` (characters 4-7 of ``game_id``), null when they are not four digits."""
    return plays.withColumn("year", year_from_text(F.col("game_id"), 4))


def readable_plays(plays: DataFrame) -> DataFrame:
    """Plays whose season year can be read, with that year added."""
    return with_season_year(plays).filter(F.col("year").isNotNull())


def with_debut_year(players: DataFrame) -> DataFrame:
    """Add ``debut_year``: characters 7-10 of the ``MM/DD/YYYY`` debut text, else null."""
    return players.withColumn("debut_year", year_from_text(F.col("debut"), 7))


def ingest_plays(
    spark: SparkSession, source: DataFrame, target: str, quarantine: str, load: str = "all"
) -> DataFrame:
    """Write the typed play table partitioned by season year; set aside unreadable rows.

    Rows without a readable year go to ``quarantine``, in a partition named by ``load``: give
    each delivery its own name, and loading it again replaces only its own rows. Partitions are overwritten
    dynamically, so re-loading a season replaces exactly that season's partition
    and leaves the others alone; repeated plays are all kept. A task sorts what it
    writes by year, so plays are dealt out by year in portions of bounded size first;
    large seasons are split over several tasks.
    """
    typed = with_season_year(source)
    (
        typed.filter(F.col("year").isNull())
        .drop("year")
        .withColumn("load", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load")
        .parquet(quarantine)
    )
    (
        typed.filter(F.col("year").isNotNull())
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(target)
    )
    out = spark.read.schema(with_fields(PLAYS, "year int")).parquet(target)
    return out.select("game_id", "year", *[c for c in PLAYS.fieldNames() if c != "game_id"])


def ingest_players(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Write the player table with its debut year; text passes through untouched."""
    with_debut_year(source).write.mode("overwrite").parquet(target)
    return spark.read.schema(with_fields(PLAYERS, "debut_year int")).parquet(target)


def read_player_index(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Read the tab-separated player index, in which quotes are ordinary characters.

    Empty text is null, unless ``null_value`` is given: then that stands for null.
    """
    rows = read_delimited(spark, path, PLAYERS, sep="\t", header=True, quote="", exact_text=null_value is not None)
    if null_value is None:
        return rows
    texts = {c: F.coalesce(c, F.lit("")) for c in rows.columns}
    return rows.select(*(F.when(text != null_value, text).alias(c) for c, text in texts.items()))


def read_play_files(spark: SparkSession, paths: list[str], null_value: str | None = None) -> DataFrame:
    """Read headerless season play files of one layout as one table, in one scan."""
    return read_delimited(spark, paths, PLAYS, sep=",", header=False, null_value=null_value)


# ---------------------------------------------------------------- per play


def play_flags(plays: DataFrame) -> DataFrame:
    """Every readable play with its year and 0/1 walk, hit and earned-run flags (null stays null)."""
    p = readable_plays(plays)
    lo, hi = HIT_EVENTS
    return p.select(
        "year",
        "c_pitcher",
        "f_pitcher",
        "s_pitcher",
        "t_pitcher",
        "outs_on_play",
        flag(F.col("event") == WALK_EVENT).alias("walk"),
        flag(F.col("event").between(lo, hi)).alias("hit"),
        *[flag(F.col(dest) == EARNED_RUN_DEST).alias(f"{pitcher[0]}_er") for _, pitcher, dest in ROLES],
    )


def role_rows(plays: DataFrame) -> DataFrame:
    """One row per (play, role) naming the pitcher charged in that role.

    Generated in the scan stage and consumed by the partial aggregation in the
    same stage, so the four-fold expansion is never shuffled or stored.
    """
    lo, hi = HIT_EVENTS
    p = readable_plays(plays)
    roles = {
        role: {
            "pitcher_id": F.col(pitcher),
            "earned": F.col(dest) == EARNED_RUN_DEST,
            "outs": F.col("outs_on_play") if role == "batter" else F.lit(None).cast("int"),
            "walk": (F.col("event") == WALK_EVENT) if role == "batter" else F.lit(False),
            "hit": F.col("event").between(lo, hi) if role == "batter" else F.lit(False),
        }
        for role, pitcher, dest in ROLES
    }
    return melt(p, ["year"], "role", roles).filter(F.col("pitcher_id").isNotNull())


def runs_by_role(plays: DataFrame) -> DataFrame:
    """Plays and earned runs per (pitcher, season, role) in which the pitcher was charged."""
    return (
        role_rows(plays)
        .groupBy("pitcher_id", "year", "role")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("earned")).alias("earned_runs"))
    )


def season_parts(role_rows: DataFrame) -> DataFrame:
    """Per (pitcher, season): mound flag, outs, walks, hits, runs per role and role presence.

    Every column is a sum, count or max, so the same aggregation serves batch jobs
    and incremental (streaming) state, and the run-credit rule can be applied after
    all of a season's rows are in.
    """
    role = F.col("role")
    return role_rows.groupBy("pitcher_id", "year").agg(
        F.max((role == "batter").cast("int")).alias("_on_mound"),
        F.sum("outs").cast("bigint").alias("outs"),
        F.count_if(F.col("walk")).alias("walks"),
        F.count_if(F.col("hit")).alias("hits"),
        *[F.count_if((role == r) & F.col("earned")).alias(f"_er_{r}") for r, _, _ in ROLES],
        *[F.max((role == r).cast("int")).alias(f"_in_{r}") for r, _, _ in ROLES[1:]],
    )


def credit_runs(parts: DataFrame, all_roles: bool = True) -> DataFrame:
    """Season totals of pitchers on the mound, with earned runs credited by the chosen rule."""
    runs = sum((F.col(f"_er_{r}") for r, _, _ in ROLES), F.lit(0)).cast("bigint")
    if all_roles:
        in_all = (F.col("_in_first") == 1) & (F.col("_in_second") == 1) & (F.col("_in_third") == 1)
        runs = F.when(in_all, runs).otherwise(F.lit(0).cast("bigint"))
    return parts.filter(F.col("_on_mound") == 1).select(
        "pitcher_id", "year", "outs", "walks", "hits", runs.alias("earned_runs")
    )


def season_totals(plays: DataFrame, all_roles: bool = True) -> DataFrame:
    """Outs, walks, hits and credited earned runs per (pitcher, season) on the mound."""
    return credit_runs(season_parts(role_rows(plays)), all_roles)


def with_rates(seasons: DataFrame) -> DataFrame:
    """Add ``innings = outs / 3``, ``era = 9 * runs / innings``, ``whip = (walks + hits) / innings``."""
    innings = F.col("outs") / F.lit(3.0)
    return seasons.withColumn("innings", innings).withColumns(
        {
            "era": ratio(F.col("earned_runs"), F.col("innings"), 9),
            "whip": ratio(F.col("walks") + F.col("hits"), F.col("innings")),
        }
    )


def with_player_names(seasons: DataFrame, players: DataFrame) -> DataFrame:
    """Add names, debut year and rates; the result has the pitcher-season columns."""
    names = with_debut_year(players).select(
        F.col("id").alias("pitcher_id"),
        F.col("last").alias("last_name"),
        F.col("first").alias("first_name"),
        "debut_year",
    )
    return with_rates(seasons.join(names, "pitcher_id", "left")).select(*SEASON_COLUMNS)


SEASON_COLUMNS = (
    "pitcher_id", "year", "outs", "walks", "hits", "earned_runs",
    "last_name", "first_name", "debut_year", "innings", "era", "whip",
)


def pitcher_seasons(plays: DataFrame, players: DataFrame, all_roles: bool = True) -> DataFrame:
    """Season totals, names, debut year and rates per pitcher on the mound."""
    return with_player_names(season_totals(plays, all_roles), players)


def pitchers_missing_from_index(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Pitchers on the mound with no player-index entry, with play counts and year span."""
    per_pitcher = (
        with_season_year(plays)
        .filter(F.col("c_pitcher").isNotNull())
        .groupBy(F.col("c_pitcher").alias("pitcher_id"))
        .agg(
            F.count(F.lit(1)).alias("n_plays"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    ids = players.select(F.col("id").alias("pitcher_id"))
    return per_pitcher.join(ids, "pitcher_id", "left_anti")


PLAY_CHECKS = (
    "rows", "bad_game_id", "null_event", "null_outs", "null_c_pitcher",
    "runner_without_pitcher", "unknown_pitcher",
)


def plays_quality_report(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Number of play rows failing each data check, one row per check.

    Counts are first taken per mound pitcher (a partial aggregation), so the
    player-index lookup joins one row per pitcher instead of one per play.
    """
    year = year_from_text(F.col("game_id"), 4)
    runner_gap = (
        ((F.col("f_dest") > 0) & F.col("f_pitcher").isNull())
        | ((F.col("s_dest") > 0) & F.col("s_pitcher").isNull())
        | ((F.col("t_dest") > 0) & F.col("t_pitcher").isNull())
    )
    per_pitcher = plays.groupBy("c_pitcher").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(year.isNull()).alias("bad_game_id"),
        F.count_if(F.col("event").isNull()).alias("null_event"),
        F.count_if(F.col("outs_on_play").isNull()).alias("null_outs"),
        F.count_if(F.coalesce(runner_gap, F.lit(False))).alias("runner_without_pitcher"),
    )
    known = players.select(F.col("id").alias("c_pitcher"), F.lit(True).alias("_known"))
    joined = per_pitcher.join(known, "c_pitcher", "left")
    totals = joined.agg(
        *[F.sum(c).alias(c) for c in ("rows", "bad_game_id", "null_event", "null_outs", "runner_without_pitcher")],
        F.sum(F.when(F.col("c_pitcher").isNull(), F.col("rows"))).alias("null_c_pitcher"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows"))).alias("unknown_pitcher"),
    )
    return check_counts(totals, PLAY_CHECKS)


# ---------------------------------------------------------------- career comparison


def career_baselines(seasons: DataFrame) -> DataFrame:
    """Career-to-date totals of outs, earned runs, walks and hits for each pitcher season."""
    out = running_totals(
        seasons,
        "pitcher_id",
        "year",
        {
            "cum_outs": F.col("outs"),
            "cum_earned_runs": F.col("earned_runs"),
            "cum_walks": F.col("walks"),
            "cum_hits": F.col("hits"),
        },
    )
    return out.select(
        "pitcher_id", "year",
        *[F.col(c).cast("bigint").alias(c) for c in ("cum_outs", "cum_earned_runs", "cum_walks", "cum_hits")],
    )


def _label(count: Column, prior_count: Column, threshold: tuple[int, int], min_outs: int) -> Column:
    """Down / normal / exclude by exact integer arithmetic on counts, not on rounded rates.

    ``count / outs >= t * prior_count / prior_outs`` is tested as
    ``count * prior_outs * den >= num * prior_count * outs`` in 38-digit decimals.
    """
    num, den = threshold
    outs, prior_outs = F.col("outs"), F.col("prior_outs")

    def exact(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    down = exact(count) * exact(prior_outs) * F.lit(den) >= F.lit(num) * exact(prior_count) * exact(outs)
    return (
        F.when(outs.isNull(), F.lit(None).cast("string"))
        .when((outs < min_outs) | (prior_outs < min_outs), F.lit(EXCLUDE))
        .when((count == 0) & (prior_count == 0), F.lit(None).cast("string"))
        .when(down, F.lit(DOWN))
        .otherwise(F.lit(NORMAL))
    )


def down_year_labels(seasons: DataFrame, min_outs: int = MIN_OUTS) -> DataFrame:
    """Label each season against the pitcher's career before it, for ERA and WHIP.

    ``tenure`` counts observed seasons. Prior totals cover strictly earlier seasons,
    prior rates are pooled (a ratio of sums), and a ratio is null when undefined.
    """
    walks_hits = F.col("walks") + F.col("hits")
    panel = seasons.withColumn("tenure", period_ordinal("pitcher_id", "year").cast("int"))
    panel = prior_totals(
        panel,
        "pitcher_id",
        "year",
        {"prior_outs": F.col("outs"), "prior_earned_runs": F.col("earned_runs"), "prior_walks_hits": walks_hits},
    )
    panel = panel.withColumns(
        {
            "prior_era": ratio(F.col("prior_earned_runs"), F.col("prior_outs"), 27),
            "prior_whip": ratio(F.col("prior_walks_hits"), F.col("prior_outs"), 3),
        }
    )
    panel = panel.withColumns(
        {
            "era_ratio": ratio(F.col("era"), F.col("prior_era")),
            "whip_ratio": ratio(F.col("whip"), F.col("prior_whip")),
            "era_label": _label(F.col("earned_runs"), F.col("prior_earned_runs"), ERA_THRESHOLD, min_outs),
            "whip_label": _label(walks_hits, F.col("prior_walks_hits"), WHIP_THRESHOLD, min_outs),
        }
    )
    return panel.select(
        "pitcher_id", "year", "tenure", "outs", "era", "whip",
        *[F.col(c).cast("bigint").alias(c) for c in ("prior_outs", "prior_earned_runs", "prior_walks_hits")],
        "prior_era", "prior_whip", "era_ratio", "whip_ratio", "era_label", "whip_label",
    )


def _by_metric(labels: DataFrame, ids: list[str], **fields: str) -> DataFrame:
    """One row per (season, metric) with that metric's label and value."""
    variants = {
        m: {"label": F.col(f"{m}_label"), "value": F.col(m), **{k: F.col(v.format(m=m)) for k, v in fields.items()}}
        for m in METRICS
    }
    return melt(labels, ids, "metric", variants)


def down_year_counts(labels: DataFrame) -> DataFrame:
    """Seasons per (metric, label); a null label is its own group."""
    return _by_metric(labels, []).groupBy("metric", "label").agg(F.count(F.lit(1)).alias("n"))


def down_rate_by_tenure(labels: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Down and normal season counts, down rate per 1000 and fit weight per (metric, tenure).

    With ``zero_fill=False`` (the strict rule) a tenure needs a normal season to
    appear, and a tenure without down seasons has null count, rate and weight. With
    ``zero_fill=True`` an absent class counts as 0.
    """
    counts = (
        _by_metric(labels, ["tenure"])
        .groupBy("metric", "tenure")
        .agg(
            F.count_if(F.col("label") == NORMAL).alias("n_normal"),
            F.count_if(F.col("label") == DOWN).alias("n_down"),
        )
    )
    if zero_fill:
        counts = counts.filter(F.col("n_normal") + F.col("n_down") > 0)
    else:
        counts = counts.filter(F.col("n_normal") > 0).withColumn(
            "n_down", F.when(F.col("n_down") > 0, F.col("n_down"))
        )
    seasons = F.col("n_normal") + F.col("n_down")
    return counts.select(
        "metric",
        "tenure",
        F.col("n_normal").cast("bigint").alias("n_normal"),
        F.col("n_down").cast("bigint").alias("n_down"),
        ratio(F.col("n_down"), seasons, 1000).alias("rate_x1000"),
        F.sqrt(seasons.cast("double")).alias("weight"),
    )


def first_tenures(by_tenure: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest tenures of each metric, numbered 1..n in ``_r``."""
    return first_rows(by_tenure, ["metric"], [F.col("tenure")], n, "_r")


def _trend_rows(by_tenure: DataFrame, n: int) -> DataFrame:
    """First tenures with their metric's weighted fit on every row.

    At most ``n`` rows per metric, so the fit is taken by window aggregates inside
    the partitioning of the first-rows step.
    """
    rows = first_tenures(by_tenure, n)
    return window_fit(rows, F.col("tenure"), F.col("rate_x1000"), ["metric"], weight=F.col("weight"))


def down_rate_trend(by_tenure: DataFrame, n: int = 20) -> DataFrame:
    """Weighted straight-line trend of the down rate over each metric's first ``n`` tenures."""
    return _trend_rows(by_tenure, n).filter(F.col("_r") == 1).select("metric", "n", "intercept", "slope", "r2")


def down_rate_fitted_values(by_tenure: DataFrame, n: int = 20) -> DataFrame:
    """Observed and fitted down rate at each of the first ``n`` tenures of each metric."""
    rows = _trend_rows(by_tenure, n)
    fitted = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col("tenure"))
    return rows.select("metric", "tenure", "rate_x1000", fitted.alias("fitted"))


def tenure_bubble_sizes(by_tenure: DataFrame, n: int = 20, max_radius: float = 0.2) -> DataFrame:
    """Bubble radius per tenure, proportional to the fit weight; the largest is ``max_radius``."""
    rows = first_tenures(by_tenure, n)
    largest = F.max("weight").over(Window.partitionBy("metric"))
    return rows.select(
        "metric", "tenure", "rate_x1000", "weight", ratio(F.col("weight"), largest, max_radius).alias("radius_in")
    )


def down_year_followup(labels: DataFrame) -> DataFrame:
    """Each down season beside the same pitcher's value of that metric in the next calendar year."""
    with_next = labels.withColumns(
        {f"_next_{m}": next_period_value("pitcher_id", "year", F.col(m)) for m in METRICS}
    )
    rows = _by_metric(with_next, ["pitcher_id", "year"], next_value="_next_{m}")
    return rows.filter(F.col("label") == DOWN).select(
        "metric", "pitcher_id", "year", F.col("value").alias("down_value"), "next_value"
    )


def pitcher_aging_curve(seasons: DataFrame, min_outs: int = MIN_OUTS) -> DataFrame:
    """ERA and WHIP in one season and in the next, by years since the pitcher's debut.

    Compares the same pitchers in both seasons, so those who stop do not shift the curve. Both
    seasons need ``min_outs``; rates are ratios of sums.
    """
    reached = (F.col("walks") + F.col("hits")).alias("reached")
    season = F.struct("outs", "earned_runs", reached)
    pairs = seasons.select("debut_year", "year", season.alias("before"), next_period_value("pitcher_id", "year", season).alias("after"))
    pairs = pairs.where((F.col("before.outs") >= min_outs) & (F.col("after.outs") >= min_outs) & F.col("debut_year").isNotNull())
    rates = [
        ratio(F.sum(f"{when}.{part}"), F.sum(f"{when}.outs"), scale).alias(f"{metric}_{when}")
        for metric, part, scale in (("era", "earned_runs", 27), ("whip", "reached", 3))
        for when in ("before", "after")
    ]
    return pairs.groupBy((F.col("year") - F.col("debut_year")).alias("experience")).agg(F.count("*").alias("n_pairs"), *rates)


def down_year_risk(seasons: DataFrame, min_outs: int = MIN_OUTS) -> DataFrame:
    """The chance of a down year from the career before it, per metric.

    Rows are the past seasons labelled down or normal, and the coming season (``was_down``
    null) of each pitcher who was active in the latest one and has ``min_outs`` so far. The
    coming season is labelled like any other, so its predictors are made the same way.
    """
    seasons = seasons.checkpoint()  # one row per pitcher and season; read for the latest year and for the labels
    latest = seasons.agg(F.coalesce(F.max("year"), F.lit(0))).first()[0]
    coming = seasons.where(F.col("year") == latest).select("pitcher_id", (F.col("year") + 1).alias("year"))
    labels = down_year_labels(seasons.unionByName(coming, allowMissingColumns=True), min_outs)
    career = ["tenure", "prior_outs", "prior_era", "prior_whip"]
    was_down = F.when(F.col("label") == DOWN, 1).when(F.col("label") == NORMAL, 0)
    rows = (
        _by_metric(labels.where(F.col("prior_outs") >= min_outs), ["pitcher_id", "year", *career])
        .withColumns({"was_down": was_down, "prior_outs": F.ln("prior_outs")})
        .where(F.col("was_down").isNotNull() | (F.col("year") > latest))
        .checkpoint()
    )
    return chances(rows, "metric", "was_down", career).select("metric", "pitcher_id", "year", "was_down", "chance")


def down_year_recovery(labels: DataFrame) -> DataFrame:
    """What follows a down year and what follows a normal one, per metric.

    Counts seasons, those with a next season and those followed by a down year, and compares
    the metric's mean before and after. Seasons of the latest year are left out: their next one
    cannot be seen yet. Seasons are added up per year first, which gives the latest year and the
    totals from one reading.
    """
    following = {f"_next_{m}": next_period_value("pitcher_id", "year", F.struct(F.col(f"{m}_label").alias("label"), F.col(m).alias("value"))) for m in METRICS}
    rows = _by_metric(labels.withColumns(following), ["year"], after="_next_{m}")
    both = F.col("value").isNotNull() & F.col("after.value").isNotNull()
    per_year = rows.groupBy("metric", "label", "year").agg(
        F.count("*").alias("n_seasons"),
        F.count("after").alias("n_next"),
        F.count_if(F.col("after.label") == DOWN).alias("n_next_down"),
        F.count_if(both).alias("_both"),
        F.sum(F.when(both, F.col("value"))).alias("_value"),
        F.sum(F.when(both, F.col("after.value"))).alias("_next_value"),
    )
    # One row per metric, label and year: few enough for one task.
    earlier = per_year.withColumn("_latest", F.max("year").over(Window.partitionBy())).where(F.col("year") < F.col("_latest"))
    totals = earlier.where(F.col("label").isin(DOWN, NORMAL)).groupBy("metric", "label").agg(
        *[F.sum(c).alias(c) for c in ("n_seasons", "n_next", "n_next_down", "_both", "_value", "_next_value")]
    )
    return totals.select(
        "metric",
        "label",
        "n_seasons",
        "n_next",
        ratio(F.col("n_next"), F.col("n_seasons")).alias("next_share"),
        "n_next_down",
        ratio(F.col("_value"), F.col("_both")).alias("mean_value"),
        ratio(F.col("_next_value"), F.col("_both")).alias("mean_next_value"),
    )


def down_year_next_seasons(labels: DataFrame) -> DataFrame:
    """The full season rows that directly follow a down season, per metric."""
    with_prev = labels.withColumns(
        {f"_prev_{m}": previous_period_value("pitcher_id", "year", F.col(f"{m}_label")) for m in METRICS}
    )
    rows = melt(
        with_prev,
        ["pitcher_id", "year", "tenure", "era", "whip", "era_label", "whip_label"],
        "metric",
        {m: {"_prev": F.col(f"_prev_{m}")} for m in METRICS},
    )
    return rows.filter(F.col("_prev") == DOWN).select(
        "metric", "pitcher_id", "year", "tenure", "era", "whip", "era_label", "whip_label"
    )


FOLLOWUP_CSV_COLUMNS = "row_num bigint, year int, pitcher_id string, dy_era double, p1_era double"


def export_followup_csv(spark: SparkSession, followup: DataFrame, target: str, metric: str = "era") -> DataFrame:
    """Write one metric's down-year follow-up as one CSV with a header and row numbers.

    Rows are ordered by pitcher and year and numbered 1..N without a single-task
    window; missing values are written as ``NA``. The target folder is replaced on
    rerun. Returns the rows read back from the file.
    """
    rows = followup.filter(F.col("metric") == metric).select(
        "year", "pitcher_id", F.col("down_value").alias(f"dy_{metric}"), F.col("next_value").alias(f"p1_{metric}")
    )
    numbered = number_rows(rows, [F.col("pitcher_id"), F.col("year")]).select(
        "row_num", "year", "pitcher_id", f"dy_{metric}", f"p1_{metric}"
    )
    write_single_csv(numbered, target, order=[F.col("row_num")])
    schema = FOLLOWUP_CSV_COLUMNS.replace("era", metric)
    return read_delimited(spark, target, schema, sep=",", header=True, exact_text=True)


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "plays"), read_table(spark, root, "players")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return down_year_labels(pitcher_seasons(*_inputs(spark, root)))


def play_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return play_flags(read_table(spark, root, "plays"))


def runs_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return runs_by_role(read_table(spark, root, "plays"))


def pitcher_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    return pitcher_seasons(*_inputs(spark, root))


def pitcher_seasons_sound_credit_job(spark: SparkSession, root: str) -> DataFrame:
    return pitcher_seasons(*_inputs(spark, root), all_roles=False)


def pitchers_missing_from_index_job(spark: SparkSession, root: str) -> DataFrame:
    return pitchers_missing_from_index(*_inputs(spark, root))


def plays_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_quality_report(*_inputs(spark, root))


def career_baselines_job(spark: SparkSession, root: str) -> DataFrame:
    return career_baselines(pitcher_seasons(*_inputs(spark, root)))


def down_year_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root)


def down_year_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return down_year_counts(_labels(spark, root))


def down_rate_by_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return down_rate_by_tenure(_labels(spark, root))


def down_rate_by_tenure_zero_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return down_rate_by_tenure(_labels(spark, root), zero_fill=True)


def down_rate_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return down_rate_trend(down_rate_by_tenure(_labels(spark, root)))


def down_rate_fitted_values_job(spark: SparkSession, root: str) -> DataFrame:
    return down_rate_fitted_values(down_rate_by_tenure(_labels(spark, root)))


def tenure_bubble_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return tenure_bubble_sizes(down_rate_by_tenure(_labels(spark, root)))


def down_year_followup_job(spark: SparkSession, root: str) -> DataFrame:
    return down_year_followup(_labels(spark, root))


def down_year_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return down_year_risk(pitcher_seasons(read_table(spark, root, "plays"), read_table(spark, root, "players")))


def down_year_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    return down_year_recovery(_labels(spark, root))


def down_year_next_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    return down_year_next_seasons(_labels(spark, root))


def export_followup_csv_job(spark: SparkSession, root: str) -> DataFrame:
    target = run_dir(spark, "export_followup_csv")
    return export_followup_csv(spark, down_year_followup(_labels(spark, root)), target)


def ingest_plays_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "ingest_plays")
    return ingest_plays(spark, read_table(spark, root, "plays"), f"{base}/plays", f"{base}/quarantine")


def ingest_players_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_players(spark, read_table(spark, root, "players"), run_dir(spark, "ingest_players"))

