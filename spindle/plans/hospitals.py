"""Hospital map: the busiest hospitals of a state, located, sized and colored, over county outlines.

Addresses are located by a join to a gazetteer table the user supplies (one
coordinate pair per normalized address), instead of calling a web geocoder row by row.
Only the top hospitals are geocoded: their (at most ``k``) address keys are
broadcast and the gazetteer is filtered by them before it is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions import collapse_spaces, dollars, percent, ratio
from spindle.operators.geometry import bounding_box, overlapping_boxes, padded_extent, vertices
from spindle.operators.location import surface_km, within_km
from spindle.operators.ordering import top_k
from spindle.plans.charges import PROVIDER_COLUMNS, clean_charges, diagnosis_costs, provider_dimension
from spindle.sources.tables import read_table

STATE = "KA"
TOP_K = 50
#: Bubble scale numerator: the largest bubble is this divided by the map height.
BUBBLE_SCALE = 170.0
#: Markup (charge / payment) at the middle of the diverging color scale.
MARKUP_MIDPOINT = 6.0
#: Offset of each text box from its bubble on the map, in degrees (east, north).
LABEL_NUDGE = (0.45, 0.08)
#: Markup values marked on the color bar, labeled as percents (3 is 300%).
LEGEND_BREAKS = (3, 4, 5, 6, 7, 8, 9, 10)
#: Vertices kept on the county map: north of this latitude or east of this longitude.
ISLAND_CUT = (33.55, -118.0)


def address_text() -> Column:
    """``street, city ST`` built from the provider columns; null if any part is null."""
    return F.concat(
        F.col("provider_street_address"), F.lit(", "), F.col("provider_city"), F.lit(" "), F.col("provider_state")
    )


def gazetteer_dedup(gazetteer: DataFrame) -> DataFrame:
    """One coordinate pair per normalized address: the mean of that key's non-null values."""
    keyed = gazetteer.select(collapse_spaces(F.col("address")).alias("address_key"), "lat", "lon")
    return (
        keyed.filter(F.col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    )


def geocode(rows: DataFrame, gazetteer: DataFrame, address: Column, bounded: bool = False) -> DataFrame:
    """Add ``address``, ``lat`` and ``lon`` to ``rows`` from the gazetteer; misses get nulls.

    ``bounded=True`` states that ``rows`` is small (a top-k result): its keys are
    then broadcast to filter the gazetteer before de-duplication.
    """
    keyed = rows.withColumn("address", address).withColumn("_key", collapse_spaces(F.col("address")))
    gaz = gazetteer.withColumn("_key", collapse_spaces(F.col("address")))
    if bounded:
        wanted = keyed.select("_key").filter(F.col("_key").isNotNull())
        gaz = gaz.join(F.broadcast(wanted), "_key", "left_semi")
    coords = gazetteer_dedup(gaz.drop("_key")).withColumnRenamed("address_key", "_key").drop("n_rows")
    return keyed.join(coords, "_key", "left").drop("_key")


def geocode_providers(charges: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every distinct provider description with its address and gazetteer coordinates."""
    dim = provider_dimension(charges)
    located = geocode(dim, gazetteer, address_text())
    return located.select("provider_id", "provider_name", "address", "lat", "lon")


def cheaper_hospital_nearby(charges: DataFrame, gazetteer: DataFrame, km: float = 50.0) -> DataFrame:
    """The cheapest other hospital within ``km`` for every hospital and diagnosis.

    A provider stands at the mean of its located addresses; those without any are left out.
    Near pairs are found once for all diagnoses. Of equal charges, the smaller id is taken.

    Every charge gets a number that rises with diagnosis, charge and provider id. So the
    cheapest of many is the least number, which is kept up to date as pairs are found; no
    pair is sorted or moved.
    """
    located = geocode_providers(charges, gazetteer).where("abs(lat) < double('inf') and abs(lon) < double('inf')")
    places = located.groupBy("provider_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    costs = diagnosis_costs(charges).select("provider_id", "drg_definition", ratio(F.col("cost"), F.col("discharges")).alias("charge"))
    placed = costs.join(places, "provider_id")
    by_charge = F.row_number().over(Window.partitionBy("drg_definition").orderBy("charge", "provider_id"))
    diagnoses = placed.select("drg_definition").distinct().withColumn("diagnosis", F.row_number().over(Window.orderBy("drg_definition")).cast("long"))
    entries = (
        placed.withColumn("place", by_charge)
        .join(F.broadcast(diagnoses), "drg_definition")
        .withColumn("offer", F.shiftleft("diagnosis", 32) + F.col("place"))
        .drop("place")
        .checkpoint()
    )
    offers = entries.groupBy("provider_id", "lat", "lon").agg(F.collect_list("offer").alias("offers"))
    nearby = (
        within_km(offers, "provider_id", km)
        .select("provider_id", F.explode("offers").alias("offer"))
        .groupBy("provider_id", F.shiftright("offer", 32).alias("diagnosis"))
        .agg(F.count("*").alias("n"), F.min("offer").alias("best"))
    )
    cheapest = entries.select(
        F.col("offer").alias("best"), F.col("provider_id").alias("cheapest_provider_id"), F.col("charge").alias("cheapest_charge"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2")
    )
    return (
        entries.join(nearby, ["provider_id", "diagnosis"], "left")
        .join(cheapest, "best", "left")
        .select(
            "provider_id",
            "drg_definition",
            "charge",
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n_nearby"),
            "cheapest_provider_id",
            "cheapest_charge",
            surface_km(*(F.radians(c) for c in ("lat", "lon", "lat2", "lon2"))).alias("distance_km"),
            (F.col("charge") - F.col("cheapest_charge")).alias("saving"),
        )
    )


def provider_rows_with_means(charges: DataFrame) -> DataFrame:
    """Distinct provider descriptions, each with its provider's weighted measures.

    One aggregation to (provider description) keeps the complete-row sums, and a
    window over each provider's descriptions (a handful of spellings) adds them up
    per provider id, so the charge rows are scanned once and nothing is joined back.
    Providers without complete rows are dropped.
    """
    clean = clean_charges(charges)
    complete = (
        F.col("total_discharges").isNotNull()
        & F.col("covered_charge").isNotNull()
        & F.col("total_payment").isNotNull()
        & F.col("medicare_payment").isNotNull()
    )
    d = F.when(complete, F.col("total_discharges"))
    per_row = clean.groupBy(*PROVIDER_COLUMNS).agg(
        F.count_if(complete).alias("_complete"),
        F.sum(d).alias("_d"),
        F.sum(d * F.col("covered_charge")).alias("_cov"),
        F.sum(d * F.col("medicare_payment")).alias("_med"),
    )
    provider = Window.partitionBy("provider_id")
    summed = per_row.select(
        *PROVIDER_COLUMNS,
        F.sum("_complete").over(provider).alias("_complete"),
        F.sum("_d").over(provider).cast("bigint").alias("total_discharges"),
        F.sum("_cov").over(provider).alias("_cov"),
        F.sum("_med").over(provider).alias("_med"),
    ).filter(F.col("_complete") > 0)
    avg_cov = ratio(F.col("_cov"), F.col("total_discharges"))
    avg_med = ratio(F.col("_med"), F.col("total_discharges"))
    return summed.select(
        *PROVIDER_COLUMNS,
        "total_discharges",
        avg_cov.alias("avg_covered_charge"),
        avg_med.alias("avg_medicare_payment"),
    ).withColumn("markup", ratio(F.col("avg_covered_charge"), F.col("avg_medicare_payment")))


def top_hospitals(charges: DataFrame, gazetteer: DataFrame, state: str = STATE, k: int = TOP_K) -> DataFrame:
    """The ``k`` providers of ``state`` with most discharges, with weighted means, location and markup.

    Weighted means use only the state's complete rows. A provider with two name
    spellings keeps two rows with equal measures. Ties in discharges go to the
    smaller provider id, then name; geocoding runs after the cut. It reads the ranked
    rows twice, so these few are checkpointed and the charges are read once.
    """
    in_state = charges.filter(F.col("provider_state") == state)
    ranked = top_k(
        provider_rows_with_means(in_state),
        [
            F.col("total_discharges").desc(),
            F.col("provider_id"),
            F.col("provider_name"),
            F.col("provider_street_address"),
            F.col("provider_city"),
            F.col("provider_zip_code"),
        ],
        k,
    ).checkpoint()
    located = geocode(ranked, gazetteer, address_text(), bounded=True)
    return located.select(
        F.col("rank").cast("int").alias("rank"),
        "provider_id", "provider_name", "provider_street_address", "provider_city", "provider_state",
        "provider_zip_code", "total_discharges", "avg_covered_charge", "avg_medicare_payment",
        "address", "lat", "lon", "markup",
    )


def map_extent(top: DataFrame, pad: float = 0.1) -> DataFrame:
    """The padded box around the located hospitals, which sets the map window and bubble scale."""
    return padded_extent(top, pad=pad)


def hospital_map_points(top: DataFrame, pad: float = 0.1) -> DataFrame:
    """Bubble layer: located hospitals sized by discharges and scored by markup around 6.

    All scales come from windows over the top rows themselves (at most ``k`` rows),
    so no separate summary table is joined back.
    """
    everything = Window.partitionBy()
    height = (F.max("lat").over(everything) + pad) - (F.min("lat").over(everything) - pad)
    located = top.withColumn("_height", height).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    spread = F.max(F.abs(F.col("markup") - MARKUP_MIDPOINT)).over(everything)
    size = ratio(F.lit(BUBBLE_SCALE), F.col("_height")) * F.col("total_discharges") / F.max(
        "total_discharges"
    ).over(everything)
    score = F.when(
        F.col("markup").isNotNull(),
        F.when(spread == 0, F.lit(0.5)).otherwise(
            F.lit(0.5) + (F.col("markup") - MARKUP_MIDPOINT) / (F.lit(2.0) * spread)
        ),
    )
    return located.select(
        "rank", "provider_id", F.col("provider_name").alias("label"), "lon", "lat",
        size.alias("size"), score.alias("score"),
    )


def hospital_map_labels(top: DataFrame, nudge: tuple[float, float] = LABEL_NUDGE) -> DataFrame:
    """Text boxes of the bubble map: one per located hospital, set off from its bubble.

    Each box shows the provider name; the discharge-weighted covered charge in
    dollars and the markup as a percent are the texts a reader looks up for it.
    """
    located = top.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    east, north = nudge
    return located.select(
        "rank",
        "provider_id",
        F.col("provider_name").alias("label"),
        "lon",
        "lat",
        (F.col("lon") + F.lit(east)).alias("label_lon"),
        (F.col("lat") + F.lit(north)).alias("label_lat"),
        dollars(F.col("avg_covered_charge")).alias("charge_text"),
        percent(F.col("markup")).alias("markup_text"),
    )


def hospital_map_legend(top: DataFrame, breaks: tuple[int, ...] = LEGEND_BREAKS) -> DataFrame:
    """The color bar of the bubble map: each marked markup value with its percent label,
    its place on the bubbles' diverging color scale, and whether the hospitals' markups
    reach it (a bar only shows breaks inside the data's range).

    The scale is the one the bubbles use: 0.5 at the midpoint, stretched so the markup
    farthest from the midpoint lands on 0 or 1. One aggregate row over the located
    hospitals carries the range; the breaks are unfolded from it, so nothing is joined.
    """
    located = top.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    summary = located.agg(
        F.max(F.abs(F.col("markup") - MARKUP_MIDPOINT)).alias("_spread"),
        F.min("markup").alias("_lo"),
        F.max("markup").alias("_hi"),
    )
    unfolded = summary.select("*", F.explode(F.array(*[F.lit(b) for b in breaks])).alias("markup"))
    spread = F.col("_spread")
    position = F.when(spread.isNotNull(), F.when(spread == 0, F.lit(0.5)).otherwise(
        F.lit(0.5) + (F.col("markup") - MARKUP_MIDPOINT) / (F.lit(2.0) * spread)
    ))
    return unfolded.select(
        F.col("markup").cast("int").alias("markup"),
        percent(F.col("markup")).alias("label"),
        position.alias("score"),
        F.coalesce(F.col("markup").between(F.col("_lo"), F.col("_hi")), F.lit(False)).alias("shown"),
    )


def county_outline_vertices(counties: DataFrame, cut: tuple[float, float] = ISLAND_CUT) -> DataFrame:
    """County vertices with attributes, dropping those south of ``cut[0]`` and west of ``cut[1]``."""
    lat_min, lon_min = cut
    v = vertices(counties, ["feature_id", "county_name", "county_code"])
    v = v.filter((F.col("lat") > lat_min) | (F.col("lon") > lon_min))
    return v.select("feature_id", "ring", "piece", "hole", "seq", "lon", "lat", "county_name", "county_code")


def county_viewport_features(counties: DataFrame, extent: DataFrame) -> DataFrame:
    """Counties whose outline box overlaps (or touches) the map window."""
    boxes = counties.select("feature_id", "county_name", *[c.alias(n) for n, c in bounding_box(F.col("geometry")).items()])
    return boxes.filter(overlapping_boxes(boxes, extent))


# ---------------------------------------------------------------- jobs over a data folder


def _top(spark: SparkSession, root: str) -> DataFrame:
    return top_hospitals(read_table(spark, root, "charges"), read_table(spark, root, "gazetteer"))


def gazetteer_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer_dedup(read_table(spark, root, "gazetteer"))


def geocode_providers_job(spark: SparkSession, root: str) -> DataFrame:
    return geocode_providers(read_table(spark, root, "charges"), read_table(spark, root, "gazetteer"))


def top_hospitals_job(spark: SparkSession, root: str) -> DataFrame:
    return _top(spark, root)


def cheaper_hospital_nearby_job(spark: SparkSession, root: str) -> DataFrame:
    return cheaper_hospital_nearby(read_table(spark, root, "charges"), read_table(spark, root, "gazetteer"))


def map_extent_job(spark: SparkSession, root: str) -> DataFrame:
    return map_extent(_top(spark, root))


def hospital_map_points_job(spark: SparkSession, root: str) -> DataFrame:
    return hospital_map_points(_top(spark, root))


def hospital_map_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return hospital_map_labels(_top(spark, root))


def hospital_map_legend_job(spark: SparkSession, root: str) -> DataFrame:
    return hospital_map_legend(_top(spark, root))


def county_outline_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    return county_outline_vertices(read_table(spark, root, "counties"))


def county_viewport_features_job(spark: SparkSession, root: str) -> DataFrame:
    return county_viewport_features(read_table(spark, root, "counties"), map_extent(_top(spark, root)))
