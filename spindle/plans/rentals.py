"""Short-term rentals by neighborhood: supply, price, population, classes and outlines.

Listings reach neighborhoods through an inline zip lookup, matched on exact zip
text (a padded or extended zip does not match). The listing table is aggregated to
one row per zip text before it meets the lookup, so the join sees one row per
distinct zip, however many listings there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spindle.functions import money_amount, money_first_dollar, ratio
from spindle.operators.classes import equal_classes
from spindle.operators.fit import category_fit
from spindle.operators.geometry import boundary_edges, dissolve, edge_measures
from spindle.operators.location import locate
from spindle.operators.reshape import melt
from spindle.sources.delimited import read_delimited
from spindle.sources.schemas import LISTINGS
from spindle.sources.tables import read_table, write_counts
from spindle.workspace import run_dir

#: City zones: codes in this inclusive range, plus the extra codes, minus the excluded one.
CITY_CODE_RANGE = (61101, 61144)
CITY_EXTRA_CODES = (61154, 61164, 61174, 61177, 61195, 61199)
CITY_EXCLUDED_CODES = (61110,)
#: Measures classed on the neighborhood maps.
CLASS_MEASURES = ("bedrooms", "price_per_bedroom", "bedrooms_per_100")
CLASS_HINT = 9


def city_zones(
    zones: DataFrame,
    code_range: tuple[int, int] = CITY_CODE_RANGE,
    extra: Sequence[int] = CITY_EXTRA_CODES,
    excluded: Sequence[int] = CITY_EXCLUDED_CODES,
) -> DataFrame:
    """The city's postal zones: code in range or among the extras, and not excluded."""
    code = F.col("zcta5ce10").try_cast("int")
    lo, hi = code_range
    keep = (code.between(lo, hi) | code.isin(list(extra))) & ~code.isin(list(excluded))
    return zones.filter(keep).select("feature_id", "zcta5ce10", "pop10")


def zone_neighborhoods(zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Each city zone with the neighborhood of its zip code (null when not in the lookup)."""
    lookup = zip_lookup.select(F.col("zip5").alias("zcta5ce10"), "neighborhood")
    return city_zones(zones).join(lookup, "zcta5ce10", "left").select("feature_id", "zcta5ce10", "pop10", "neighborhood")


def neighborhood_population(zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Census population and zone count per neighborhood (null groups the unmapped zones)."""
    return zone_neighborhoods(zones, zip_lookup).groupBy("neighborhood").agg(
        F.sum("pop10").cast("bigint").alias("population"), F.count(F.lit(1)).alias("n_zones")
    )


def listing_price(listings: DataFrame) -> DataFrame:
    """Listings with ``price_usd``: the price text as an exact amount (thousands commas allowed)."""
    return listings.withColumn("price_usd", money_amount(F.col("price")))


def ingest_listings(spark: SparkSession, source: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Write the listing table with ``price_usd``; also return how many prices were unreadable,
    which is written beside it as ``<target>-unreadable``.

    Text columns pass through as read. The unreadable count is observed on the
    writing pass itself.
    """
    seen = Observation("unreadable_price")
    unreadable = F.col("price").isNotNull() & money_amount(F.col("price")).isNull()
    observed = source.observe(seen, F.count_if(unreadable).alias("unreadable"))
    cols = [c for c in LISTINGS.fieldNames()]
    out = listing_price(observed).select(*cols[:7], "price_usd", *cols[7:])
    out.write.mode("overwrite").parquet(target)
    write_counts(spark, {"price": seen.get["unreadable"]}, f"{target}-unreadable")
    return spark.read.parquet(target), int(seen.get["unreadable"])


def read_listing_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a scraped listing CSV whose quoted free text may hold newlines, commas and quotes."""
    return read_delimited(spark, path, LISTINGS, sep=",", header=True, null_value="NA", multi_line=True)


def _per_zip(listings: DataFrame) -> DataFrame:
    """Sums per exact zip text; price is read with only its first ``$`` removed."""
    return listings.groupBy("zipcode").agg(
        F.sum("accommodates").alias("accommodates"),
        F.sum("bedrooms").alias("bedrooms"),
        F.sum(money_first_dollar(F.col("price"))).alias("price"),
    )


def neighborhood_stats(
    listings: DataFrame, zip_lookup: DataFrame, zones: DataFrame, labels: DataFrame
) -> DataFrame:
    """Supply, summed price and population per labelled neighborhood, with four ratios.

    Each sum skips its own nulls, so a ratio's two sides may cover different
    listings, as SQL sums do. Ratios are null when a side is null or the
    divisor is 0.
    """
    lookup = zip_lookup.select(F.col("zip5").alias("zipcode"), "neighborhood")
    sums = (
        _per_zip(listings)
        .join(lookup, "zipcode")
        .groupBy("neighborhood")
        .agg(
            F.sum("accommodates").cast("bigint").alias("accommodates"),
            F.sum("bedrooms").cast("bigint").alias("bedrooms"),
            F.sum("price").cast("double").alias("price"),
        )
    )
    population = neighborhood_population(zones, zip_lookup).select("neighborhood", "population")
    stats = labels.join(sums, "neighborhood", "left").join(population, "neighborhood", "left")
    return stats.select(
        "neighborhood",
        "abbrev",
        "accommodates",
        "bedrooms",
        "price",
        "population",
        ratio(F.col("price"), F.col("bedrooms")).alias("price_per_bedroom"),
        ratio(F.col("bedrooms"), F.col("population"), 100).alias("bedrooms_per_100"),
        ratio(F.col("price"), F.col("accommodates")).alias("price_per_guest"),
        ratio(F.col("accommodates"), F.col("bedrooms")).alias("guests_per_bedroom"),
    )


def listings_outside_neighborhoods(listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Zip texts (null included) that match no lookup row, with listing rows and distinct ids."""
    per_id = listings.groupBy("zipcode", "id").agg(F.count(F.lit(1)).alias("_rows"))
    lookup = zip_lookup.select(F.col("zip5").alias("zipcode"))
    unmatched = per_id.join(lookup, "zipcode", "left_anti")
    return unmatched.groupBy("zipcode").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count("id").alias("n_listings")
    )


def neighborhood_classes(stats: DataFrame, measures: Sequence[str] = CLASS_MEASURES, n: int = CLASS_HINT) -> DataFrame:
    """Each neighborhood's class, lo and hi for each measure under round equal-width breaks."""
    long = melt(
        stats,
        ["neighborhood"],
        "measure",
        {m: {"value": F.col(m).cast("double")} for m in measures},
    )
    return equal_classes(long, ["measure"], "value", n).select("neighborhood", "measure", "value", "class", "lo", "hi")


def _member_zones(zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    members = zone_neighborhoods(zones, zip_lookup).filter(F.col("neighborhood").isNotNull())
    return members.select("feature_id", "neighborhood").join(zones.select("feature_id", "geometry"), "feature_id")


def dissolve_neighborhoods(zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """One outline per neighborhood: the union of its city zones, with area and perimeter."""
    return dissolve(_member_zones(zones, zip_lookup), "neighborhood")


def neighborhood_centroids(zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Area and area-weighted center of each neighborhood, from its boundary edges."""
    edges = boundary_edges(_member_zones(zones, zip_lookup), "neighborhood")
    return edge_measures(edges, "neighborhood").select("neighborhood", "area", "lon", "lat")


def neighborhood_map_layer(
    listings: DataFrame, zip_lookup: DataFrame, zones: DataFrame, labels: DataFrame
) -> DataFrame:
    """Neighborhood outlines with their statistics and label anchors, for the choropleth maps."""
    stats = neighborhood_stats(listings, zip_lookup, zones, labels)
    outlines = dissolve_neighborhoods(zones, zip_lookup).select("neighborhood", "area", "geometry")
    anchors = neighborhood_centroids(zones, zip_lookup).select("neighborhood", "lon", "lat")
    layer = stats.join(outlines, "neighborhood", "left").join(anchors, "neighborhood", "left")
    return layer.select(
        "neighborhood", "abbrev", "bedrooms", "price_per_bedroom", "bedrooms_per_100", "area", "lon", "lat", "geometry"
    )


def listing_neighborhoods(listings: DataFrame, zip_lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Each listing once, with the neighborhood of its exact zip text. Rows that share an id are
    copies; with ``how='left'``, listings outside of all neighborhoods stay."""
    lookup = zip_lookup.select(F.col("zip5").alias("zipcode"), "neighborhood")
    return listings.dropDuplicates(["id"]).join(lookup, "zipcode", how)


def listing_price_model(listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """The price expected of each listing from its size, type and neighborhood, beside its own.

    The logarithm of the nightly price is fitted to guests, bedrooms, and an effect for each
    type of property, type of room and neighborhood. Listings without a price above 0 or
    without a number of bedrooms are left out.
    """
    placed = listing_price(listing_neighborhoods(listings, zip_lookup)).where("price_usd > 0 and bedrooms is not null and accommodates is not null")
    placed = placed.select(
        "id", "neighborhood", "price_usd", "accommodates", "bedrooms", "property_type", "room_type", F.ln("price_usd").alias("_log")
    )
    fitted = category_fit(placed, "_log", ["accommodates", "bedrooms"], ["property_type", "room_type", "neighborhood"])
    expected = F.exp("fitted")
    return fitted.select(
        "id", "neighborhood", "price_usd", expected.alias("expected_price"), (F.col("price_usd").cast("double") / expected).alias("ratio")
    )


def neighborhood_density_points(listings: DataFrame, locations: DataFrame, zones: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Listings per neighborhood by their coordinates and by their zip code.

    ``n_both`` are those that both ways agree on; the row without a neighborhood counts the
    listings that belong nowhere. Listings without a finite position are left out.
    """
    edges = boundary_edges(_member_zones(zones, zip_lookup), "neighborhood").select("neighborhood", "x1", "y1", "x2", "y2")
    finite = " and ".join(f"abs({c}) < double('infinity')" for c in ("latitude", "longitude"))
    points = locate(locations.where(finite), edges.withColumnRenamed("neighborhood", "by_point"), "by_point", "longitude", "latitude")
    by_zip = listing_neighborhoods(listings, zip_lookup, "left").select(F.col("id").alias("listing_id"), F.col("neighborhood").alias("by_zip"))
    pairs = by_zip.join(points, "listing_id").groupBy("by_point", "by_zip").agg(F.count("*").alias("n"))

    n, same = F.col("n"), F.col("by_point").eqNullSafe(F.col("by_zip"))
    ways = {
        "point": {"neighborhood": F.col("by_point"), "n_located": n, "n_by_zip": F.lit(0), "n_both": F.when(same, n).otherwise(0)},
        "zip": {"neighborhood": F.col("by_zip"), "n_located": F.lit(0), "n_by_zip": n, "n_both": F.lit(0)},
    }
    counts = melt(pairs, [], "way", ways).drop("way")
    every = zip_lookup.select("neighborhood").union(zip_lookup.sparkSession.createDataFrame([(None,)], "neighborhood string"))
    none = every.select("neighborhood", *(F.lit(0).alias(c) for c in ("n_located", "n_by_zip", "n_both")))
    totals = counts.unionByName(none).groupBy("neighborhood").agg(*(F.sum(c).alias(c) for c in ("n_located", "n_by_zip", "n_both")))
    areas = edge_measures(edges, "neighborhood").select("neighborhood", "area")
    return totals.join(areas, "neighborhood", "left").withColumn("per_area", ratio(F.col("n_located"), F.col("area"))).drop("area")


# ---------------------------------------------------------------- jobs over a data folder


def host_concentration(listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """How much of each neighborhood's supply lies with few hosts.

    Per neighborhood: listings, hosts, listings of hosts who let two or more homes anywhere
    (``n_multi``), the host with most listings there (ties to the smaller id) with their share,
    and the sum of all hosts' squared shares. Repeated listing rows count once. Listings are
    added up per host and zip before anything is joined, so a large host is no hot key.
    """
    homes = listings.groupBy("id").agg(F.max_by(F.struct("host_id", "zipcode"), F.struct("host_id", "zipcode")).alias("home"))
    per_zip = homes.groupBy("home.host_id", "home.zipcode").agg(F.count(F.lit(1)).alias("n"))
    several = per_zip.groupBy("host_id").agg((F.sum("n") > 1).alias("several"))
    lookup = zip_lookup.select(F.col("zip5").alias("zipcode"), "neighborhood")
    per_host = per_zip.join(lookup, "zipcode").groupBy("neighborhood", "host_id").agg(F.sum("n").alias("n")).join(several, "host_id")
    total = F.sum("n")
    top = F.max(F.struct("n", (-F.col("host_id")).alias("host")))
    return per_host.groupBy("neighborhood").agg(
        total.alias("n_listings"),
        F.count(F.lit(1)).alias("n_hosts"),
        F.sum(F.when(F.col("several"), F.col("n")).otherwise(0)).alias("n_multi"),
        (-top["host"]).cast("bigint").alias("top_host_id"),
        (top["n"] / total).alias("top_share"),
        (F.sum(F.col("n") * F.col("n")) / (total * total)).alias("concentration"),
    )


def _stats_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, root, t) for t in ("listings", "zip_lookup", "zones", "neighborhood_labels"))


def city_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return city_zones(read_table(spark, root, "zones"))


def zone_neighborhoods_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_neighborhoods(read_table(spark, root, "zones"), read_table(spark, root, "zip_lookup"))


def neighborhood_population_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_population(read_table(spark, root, "zones"), read_table(spark, root, "zip_lookup"))


def neighborhood_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_stats(*_stats_inputs(spark, root))


def listings_outside_neighborhoods_job(spark: SparkSession, root: str) -> DataFrame:
    return listings_outside_neighborhoods(read_table(spark, root, "listings"), read_table(spark, root, "zip_lookup"))


def neighborhood_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_classes(neighborhood_stats(*_stats_inputs(spark, root)))


def dissolve_neighborhoods_job(spark: SparkSession, root: str) -> DataFrame:
    return dissolve_neighborhoods(read_table(spark, root, "zones"), read_table(spark, root, "zip_lookup"))


def neighborhood_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_centroids(read_table(spark, root, "zones"), read_table(spark, root, "zip_lookup"))


def neighborhood_map_layer_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_map_layer(*_stats_inputs(spark, root))


def listing_price_model_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_price_model(read_table(spark, root, "listings"), read_table(spark, root, "zip_lookup"))


def neighborhood_density_points_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_density_points(*(read_table(spark, root, t) for t in ("listings", "listing_locations", "zones", "zip_lookup")))


def host_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return host_concentration(read_table(spark, root, "listings"), read_table(spark, root, "zip_lookup"))


def ingest_listings_job(spark: SparkSession, root: str) -> DataFrame:
    table, _ = ingest_listings(spark, read_table(spark, root, "listings"), run_dir(spark, "ingest_listings"))
    return table
