"""Rental availability: the calendar feed merged to its current state, availability
shares, and whether availability predicts review scores.

Calendar work is a chain of aggregations (copies, then versions per listing and day,
then days per listing), each reduced in every task before it moves on, so a listing
that holds a large share of the feed is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions import money_amount, power_transform, ratio
from spindle.operators.density import density_at_points, density_grid
from spindle.operators.fit import fitted_values, linear_fit
from spindle.operators.latest import add_versions, latest_versions, read_partitioned
from spindle.operators.ordering import first_rows
from spindle.operators.reshape import check_counts, melt
from spindle.plans.rentals import listing_neighborhoods
from spindle.sources.delivered import load_records
from spindle.sources.schemas import CALENDAR, with_fields
from spindle.sources.tables import read_table
from spindle.workspace import run_dir

#: Days in the calendar year that availability shares are taken of.
YEAR_DAYS = 365
AVAILABLE = "t"
CALENDAR_KEYS = ("listing_id", "cal_date")
CALENDAR_VALUES = ("available", "price", "scraped_at")
#: Score transform that spreads the crowded top of the review scale: (y / 100) ** 8 * 100.
SCORE_POWER = 8.0
GRID_SIZE = 128
SPARSE_POINTS = 100


def scrape_order(_: DataFrame) -> list[Column]:
    """Which version of a (listing, day) is current: a known scrape time beats none, then
    the newest scrape, then an available day, then the greater price text."""
    return [
        F.col("scraped_at").isNotNull().alias("_timed"),
        F.col("scraped_at").alias("_at"),
        F.coalesce(F.col("available") == AVAILABLE, F.lit(False)).alias("_avail"),
        F.col("price").alias("_price"),
    ]


def calendar_latest(calendar: DataFrame) -> DataFrame:
    """One current row per (listing, day) and its number of distinct versions."""
    return latest_versions(calendar, CALENDAR_KEYS, CALENDAR_VALUES, scrape_order)


def merge_calendar(updates: DataFrame, table: str) -> None:
    """Add calendar rows to the table of all versions, parted by month.

    The current rows are worked out when the table is read, so an older scrape never replaces a
    newer one, and merging the same rows again changes nothing. Only the months that the rows
    fall in are rewritten.
    """
    rows = updates.select(*CALENDAR_KEYS, *CALENDAR_VALUES, F.date_format("cal_date", "yyyy-MM").alias("month"))
    add_versions(rows, table, "month")


def current_calendar(spark: SparkSession, table: str) -> DataFrame:
    """The current row per listing and day of a table kept by :func:`merge_calendar`."""
    return calendar_latest(read_partitioned(spark, table, with_fields(CALENDAR, "month string")))


CALENDAR_CHECKS = ("rows", "repeated_rows", "keys", "keys_with_versions", "never_available", "unknown_listing")


def calendar_quality_report(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Repeated rows, re-scraped days, never-available and unknown listings in the feed.

    Every level (identical rows, days, listings) is an aggregation that combines
    map-side before its shuffle, so neither a large group of copies nor a listing
    with a great many rows ends up whole in one task.
    """
    identical = calendar.groupBy(*CALENDAR_KEYS, *CALENDAR_VALUES).agg(F.count(F.lit(1)).alias("_copies"))
    keys = identical.groupBy(*CALENDAR_KEYS).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max((F.col("available") == AVAILABLE).cast("int")).alias("_any_t"),
    )
    per_listing = keys.groupBy("listing_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_versions").alias("_distinct"),
        F.count(F.lit(1)).alias("_keys"),
        F.count_if(F.col("_versions") >= 2).alias("_multi"),
        F.max("_any_t").alias("_any_t"),
    )
    known = listings.select(F.col("id").alias("listing_id")).distinct().withColumn("_known", F.lit(True))
    flagged = per_listing.join(known, "listing_id", "left")
    totals = flagged.agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.sum("_keys").alias("keys"),
        F.sum("_multi").alias("keys_with_versions"),
        F.count_if(F.coalesce(F.col("_any_t"), F.lit(0)) == 0).alias("never_available"),
        F.count_if(F.col("_known").isNull()).alias("unknown_listing"),
    )
    return check_counts(totals, CALENDAR_CHECKS)


def availability_share(calendar: DataFrame, days: int = YEAR_DAYS) -> DataFrame:
    """Available rows per listing over ``days``, counted from raw feed rows.

    Repeated and re-scraped rows all count, and a listing with no available row has
    no row at all. The filter is pushed into the scan.
    """
    return (
        calendar.filter(F.col("available") == AVAILABLE)
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("n_available"))
        .withColumn("share", F.col("n_available") / F.lit(float(days)))
    )


def availability_share_latest(calendar: DataFrame, days: int = YEAR_DAYS) -> DataFrame:
    """Days and available days per listing from the current calendar state (0 when none)."""
    latest = calendar_latest(calendar)
    return latest.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("available") == AVAILABLE).alias("n_available"),
    ).withColumn("share", F.col("n_available") / F.lit(float(days)))


def neighborhood_price_season(calendar: DataFrame, listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Nights, available nights and the mean and median nightly price per neighborhood and month.

    Prices are those of available nights. Nights are first counted per price, so the median
    needs the distinct prices of a group only, however many nights it has.
    """
    places = listing_neighborhoods(listings, zip_lookup).select(F.col("id").alias("listing_id"), "neighborhood")
    is_free = F.coalesce(F.col("available") == AVAILABLE, F.lit(False))
    per_price = (
        calendar_latest(calendar)
        .join(places, "listing_id")
        .groupBy("neighborhood", F.trunc("cal_date", "month").alias("month"), F.when(is_free, money_amount(F.col("price"))).alias("usd"))
        .agg(F.count("*").alias("nights"), F.count_if(is_free).alias("available"))
    )
    priced = F.when(F.col("usd").isNotNull(), F.col("nights"))
    return (
        per_price.groupBy("neighborhood", "month")
        .agg(
            F.sum("nights").alias("n_nights"),
            F.sum("available").alias("n_available"),
            ratio(F.sum(F.col("usd") * F.col("nights")), F.sum(priced)).alias("mean_price"),
            F.percentile("usd", 0.5, F.coalesce(priced, F.lit(0))).alias("median_price"),
        )
        .select("neighborhood", "month", "n_nights", "n_available", ratio(F.col("n_available"), F.col("n_nights")).alias("share"), "mean_price", "median_price")
    )


def ingest_calendar_files(files: DataFrame, target: str) -> DataFrame:
    """Write the listing nights of daily calendar files to ``target``; see
    :func:`load_records` for what stands beside them."""
    written = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("date"))
    values = {
        "listing_id": F.col("listing_id").try_cast("bigint"),
        "cal_date": written.try_cast("date"),
        "available": F.col("available"),
        "price_usd": money_amount(F.col("price")),
    }
    sources = {"listing_id": "listing_id", "date": "cal_date", "price": "price_usd"}
    unreadable = {to: F.col(source).isNotNull() & values[to].isNull() for source, to in sources.items()}
    return load_records(files, ["listing_id", "date", "available", "price"], values, unreadable, target)


def unbookable_nights(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Gaps of free nights between taken ones that are shorter than the listing's minimum stay.

    One row per gap, with its first and last night and what its nights would have earned
    (unreadable prices are skipped). Free nights next to a date that is not in the calendar
    may go on unseen and are no gap.
    """
    stays = listings.where("minimum_nights > 1").select(F.col("id").alias("listing_id"), "minimum_nights").dropDuplicates(["listing_id"])
    by_date = Window.partitionBy("listing_id").orderBy("cal_date")
    free = F.coalesce(F.col("available") == AVAILABLE, F.lit(False))
    nights = calendar_latest(calendar).where("cal_date is not null").withColumns(
        {
            "free": free,
            "follows": F.coalesce(F.date_add(F.lag("cal_date").over(by_date), 1) == F.col("cal_date"), F.lit(False)),
            "goes_on": F.coalesce(F.date_sub(F.lead("cal_date").over(by_date), 1) == F.col("cal_date"), F.lit(False)),
        }
    )
    # A taken night or a missing date ends a run, so all free nights of a run share the number.
    runs = nights.withColumn("run", F.count_if(~F.col("free") | ~F.col("follows")).over(by_date)).where("free")
    gaps = runs.groupBy("listing_id", "run").agg(
        F.min("cal_date").alias("first_night"),
        F.max("cal_date").alias("last_night"),
        F.count("*").cast("int").alias("nights"),
        F.sum(money_amount(F.col("price"))).alias("lost_usd"),
        F.every(F.col("follows") & F.col("goes_on")).alias("closed"),
    )
    short = gaps.where("closed").join(stays, "listing_id").where("nights < minimum_nights")
    return short.select("listing_id", "first_night", "last_night", "nights", "minimum_nights", "lost_usd")


def rental_price_rise(nights: DataFrame, calendar: DataFrame, listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Prices and free nights per neighborhood beside the same weekday a year (364 days) before.

    ``nights`` are newly delivered ones (``listing_id``, ``cal_date``, ``available``,
    ``price_usd``), ``calendar`` holds the earlier scrapes. Only nights known in both years
    count, and only those free and priced in both count for prices.
    """

    def state(price: Column) -> Column:
        return F.struct(F.coalesce(F.col("available") == AVAILABLE, F.lit(False)).alias("free"), price.alias("price"))

    # Dealt out by night first, so that no task sorts all the rows it reads.
    after = nights.repartition(*CALENDAR_KEYS).groupBy(*CALENDAR_KEYS).agg(F.max(state(F.col("price_usd"))).alias("after")).withColumn("cal_date", F.date_sub("cal_date", 364))
    before = calendar_latest(calendar).select(*CALENDAR_KEYS, state(money_amount(F.col("price"))).alias("before"))
    places = listing_neighborhoods(listings, zip_lookup).select(F.col("id").alias("listing_id"), "neighborhood")
    priced = F.col("before.free") & F.col("after.free") & F.col("before.price").isNotNull() & F.col("after.price").isNotNull()
    means = {f"price_{year}": ratio(F.sum(F.when(priced, F.col(f"{year}.price"))), F.count_if(priced)) for year in ("before", "after")}
    return (
        after.join(before, list(CALENDAR_KEYS))
        .join(places, "listing_id")
        .groupBy("neighborhood")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("before.free")).alias("free_before"),
            F.count_if(F.col("after.free")).alias("free_after"),
            F.count_if(priced).alias("n_priced"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .withColumn("rise", ratio(F.col("price_after"), F.col("price_before")) - 1)
    )


def review_points(listings: DataFrame, zip_lookup: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per listing row in a mapped zip and per score variant: listing_id, variant, x, y.

    x is the raw-row availability share (null when the listing has no available
    row); y is the review score, raw or transformed by ``(y / 100) ** 8 * 100``.
    """
    mapped = listings.join(zip_lookup.select(F.col("zip5").alias("zipcode")), "zipcode", "left_semi")
    shares = availability_share(calendar).select(F.col("listing_id").alias("id"), F.col("share").alias("x"))
    joined = mapped.select("id", "review_scores_rating").join(shares, "id", "left")
    score = F.col("review_scores_rating").cast("double")
    return melt(
        joined,
        [F.col("id").alias("listing_id"), "x"],
        "variant",
        {"raw": {"y": score}, "transformed": {"y": power_transform(score, SCORE_POWER, 100.0)}},
    )


def availability_review_fit(listings: DataFrame, zip_lookup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Least-squares line of review score on availability share, per score variant."""
    pts = review_points(listings, zip_lookup, calendar)
    return linear_fit(pts, F.col("x"), F.col("y"), by=["variant"])


def review_fit_fitted_values(listings: DataFrame, zip_lookup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fitted value and residual for each point used by the fits."""
    pts = review_points(listings, zip_lookup, calendar)
    used = pts.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    fits = linear_fit(pts, F.col("x"), F.col("y"), by=["variant"])
    out = fitted_values(used, fits, "x", ["variant"])
    return out.select("variant", "listing_id", "x", "y", "fitted", (F.col("y") - F.col("fitted")).alias("residual"))


def availability_density_grid(
    listings: DataFrame, zip_lookup: DataFrame, calendar: DataFrame, approx: bool = False, size: int = GRID_SIZE
) -> DataFrame:
    """Kernel density of (share, score) per variant on a ``size`` x ``size`` grid."""
    grid, _ = density_grid(review_points(listings, zip_lookup, calendar), "x", "y", ["variant"], size, approx)
    return grid


def availability_sparse_points(
    listings: DataFrame, zip_lookup: DataFrame, calendar: DataFrame, n: int = SPARSE_POINTS, size: int = GRID_SIZE
) -> DataFrame:
    """The ``n`` points per variant in the least dense grid cells, lowest density first.

    Each task keeps only its own ``n`` lowest points per variant before the shuffle.
    """
    pts = review_points(listings, zip_lookup, calendar)
    grid, params = density_grid(pts, "x", "y", ["variant"], size)
    located = density_at_points(pts, grid, params, "x", "y", ["variant"])
    ranked = first_rows(
        located, ["variant"], [F.col("density"), F.col("listing_id"), F.col("x"), F.col("y")], n, "rank"
    )
    return ranked.select(F.col("variant"), F.col("rank").cast("int"), "listing_id", "x", "y", "density")


# ---------------------------------------------------------------- jobs over a data folder


def booking_pace(calendar: DataFrame) -> DataFrame:
    """How fast free nights are booked, and taken ones come free again, by weeks ahead.

    Each pair of scrapes of one night that follow each other is a step, filed under the full
    weeks from the later scrape to the night. A rate is the number of changes over the days
    that the steps span, null without any. Scrapes after the night, or without a time, say nothing.
    """
    free = F.coalesce(F.col("available") == AVAILABLE, F.lit(False))
    scrapes = calendar.where("scraped_at IS NOT NULL").groupBy(*CALENDAR_KEYS, "scraped_at").agg(F.max(free).alias("free"))
    night = Window.partitionBy(*CALENDAR_KEYS).orderBy("scraped_at")
    at = F.unix_micros(F.col("scraped_at").cast("timestamp"))
    steps = (
        scrapes.withColumns({"was_free": F.lag("free").over(night), "days": (at - F.lag(at).over(night)) / 86_400e6})
        .withColumn("ahead", F.datediff("cal_date", F.to_date("scraped_at")))
        .where("was_free IS NOT NULL AND ahead >= 0")
    )
    was, now = F.col("was_free"), F.col("free")
    days_free, days_taken = (F.sum(F.when(c, F.col("days")).otherwise(0.0)) for c in (was, ~was))
    booked, released = F.count_if(was & ~now), F.count_if(~was & now)
    return steps.groupBy(F.floor(F.col("ahead") / 7).cast("int").alias("lead_weeks")).agg(
        F.count_if(was).alias("n_free"),
        days_free.alias("free_days"),
        booked.alias("n_booked"),
        ratio(booked, days_free).alias("booked_per_day"),
        F.count_if(~was).alias("n_taken"),
        days_taken.alias("taken_days"),
        released.alias("n_released"),
        ratio(released, days_taken).alias("released_per_day"),
    )


def _fit_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, root, t) for t in ("listings", "zip_lookup", "calendar"))


def calendar_latest_job(spark: SparkSession, root: str) -> DataFrame:
    table = run_dir(spark, "calendar_latest")
    merge_calendar(read_table(spark, root, "calendar"), table)
    return current_calendar(spark, table)


def calendar_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_quality_report(read_table(spark, root, "calendar"), read_table(spark, root, "listings"))


def neighborhood_price_season_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_price_season(*(read_table(spark, root, t) for t in ("calendar", "listings", "zip_lookup")))


def booking_pace_job(spark: SparkSession, root: str) -> DataFrame:
    return booking_pace(read_table(spark, root, "calendar"))


def ingest_calendar_files_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_calendar_files(read_table(spark, root, "calendar_files"), run_dir(spark, "ingest_calendar_files"))


def unbookable_nights_job(spark: SparkSession, root: str) -> DataFrame:
    return unbookable_nights(read_table(spark, root, "calendar"), read_table(spark, root, "listings"))


def rental_price_rise_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_price_rise(ingest_calendar_files_job(spark, root), *(read_table(spark, root, t) for t in ("calendar", "listings", "zip_lookup")))


def availability_share_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_share(read_table(spark, root, "calendar"))


def availability_share_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_share_latest(read_table(spark, root, "calendar"))


def availability_review_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_review_fit(*_fit_inputs(spark, root))


def review_fit_fitted_values_job(spark: SparkSession, root: str) -> DataFrame:
    return review_fit_fitted_values(*_fit_inputs(spark, root))


def availability_density_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_density_grid(*_fit_inputs(spark, root))


def availability_density_grid_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_density_grid(*_fit_inputs(spark, root), approx=True)


def availability_sparse_points_job(spark: SparkSession, root: str) -> DataFrame:
    return availability_sparse_points(*_fit_inputs(spark, root))

