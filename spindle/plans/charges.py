"""Hospital charges: loading the charge file, provider tables and charge distributions.

The charge file has one row per (diagnosis, provider). Money arrives as text such
as ``$23104.50``; it is turned into exact two-place decimals so that sums do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spindle.functions import money_amount, money_first_dollar, ratio
from spindle.operators.histogram import histogram
from spindle.operators.reshape import check_counts
from spindle.sources.tables import read_table, write_counts
from spindle.workspace import run_dir

MONEY_COLUMNS = {
    "average_covered_charges": "covered_charge",
    "average_total_payments": "total_payment",
    "average_medicare_payments": "medicare_payment",
}
PROVIDER_COLUMNS = (
    "provider_id",
    "provider_name",
    "provider_street_address",
    "provider_city",
    "provider_state",
    "provider_zip_code",
)
TEXT_COLUMNS = ("drg_definition", *PROVIDER_COLUMNS, "hospital_referral_region_description")

#: The 16 referral regions compared in the charge histograms.
HISTOGRAM_REGIONS = (
    "KA - Harlow", "WE - Pellham", "WE - Marlin Bay", "WE - Gallard", "WE - Juniper Falls",
    "NO - Fennimore", "NO - Ivel", "NO - Larkspur", "TR - Kestrel", "TR - Northam",
    "PL - Pike Crossing", "ME - Upton Vale", "ME - Harlow", "ME - Ashford", "ME - Rivenby",
    "SU - Dunmere",
)
#: Diagnoses of the charge histograms with their charge limits (lo, hi).
HISTOGRAM_DIAGNOSES = {
    "612 - RENAL & LOWER TRACT INFECTION W/O MCC": (0, 50001),
    "473 - MAJOR HIP & KNEE RECONSTRUCTION OF LOWER LIMB W/O MCC": (0, 100001),
}
HISTOGRAM_BINS = 50


def clean_charges(charges: DataFrame) -> DataFrame:
    """Charge rows with the three money texts replaced by ``decimal(18,2)`` amounts."""
    return charges.select(
        *TEXT_COLUMNS[:-1],
        "hospital_referral_region_description",
        "total_discharges",
        *[money_amount(F.col(src)).alias(dst) for src, dst in MONEY_COLUMNS.items()],
    )


def _unreadable(src: str):
    text = F.col(src)
    return (text.isNotNull()) & (text != "") & money_amount(text).isNull()


def ingest_charges(spark: SparkSession, source: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Write the cleaned charge table to ``target``; also return per-column unreadable counts,
    which are written beside it as ``<target>-unreadable``.

    The counts are taken by an observation on the same pass that writes the table,
    so the file is read once.
    """
    seen = Observation("unreadable_money")
    observed = source.observe(
        seen, *[F.count_if(_unreadable(src)).alias(dst) for src, dst in MONEY_COLUMNS.items()]
    )
    clean_charges(observed).write.mode("overwrite").parquet(target)
    write_counts(spark, seen.get, f"{target}-unreadable")
    return spark.read.parquet(target), dict(seen.get)


def charge_histograms(
    charges: DataFrame,
    diagnoses: dict[str, tuple[float, float]] = HISTOGRAM_DIAGNOSES,
    regions: Sequence[str] = HISTOGRAM_REGIONS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Covered-charge counts in ``bins`` right-closed bins per (diagnosis, region).

    Charges are read like a first-match substitution reads them: only the first
    ``$`` is removed, so text with a thousands comma is unreadable and left out.
    Both filters are pushed into the scan.
    """
    diag = F.col("drg_definition")
    limits = F.create_map(
        *[F.lit(x) for name, (d_lo, d_hi) in diagnoses.items() for x in (name, F.array(F.lit(d_lo), F.lit(d_hi)))]
    )
    lo = F.element_at(F.try_element_at(limits, F.col("diagnosis")), 1)
    hi = F.element_at(F.try_element_at(limits, F.col("diagnosis")), 2)
    rows = charges.filter(
        diag.isin(list(diagnoses)) & F.col("hospital_referral_region_description").isin(list(regions))
    ).select(
        F.col("drg_definition").alias("diagnosis"),
        F.col("hospital_referral_region_description").alias("region"),
        money_first_dollar(F.col("average_covered_charges")).alias("x"),
    )
    return histogram(rows, F.col("x"), ["diagnosis", "region"], lo, hi, bins)


def provider_dimension(charges: DataFrame) -> DataFrame:
    """Distinct provider descriptions (exact text; nulls equal) with their charge-row counts."""
    return charges.groupBy(*PROVIDER_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))


def provider_name_variants(charges: DataFrame) -> DataFrame:
    """Providers whose id carries two or more distinct names, with the names sorted."""
    names = charges.filter(F.col("provider_name").isNotNull()).select("provider_id", "provider_name").distinct()
    return (
        names.groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("provider_name")).alias("names"))
        .filter(F.col("n_names") >= 2)
    )


def provider_weighted_means(charges: DataFrame) -> DataFrame:
    """Discharge-weighted mean covered charge and Medicare payment per provider.

    Only complete rows count: discharges and all three money values present, so a
    missing total payment drops the row although it is not used. Weighted sums are
    exact decimals; the means are divided once, as doubles.
    """
    clean = clean_charges(charges)
    complete = clean.filter(
        F.col("total_discharges").isNotNull()
        & F.col("covered_charge").isNotNull()
        & F.col("total_payment").isNotNull()
        & F.col("medicare_payment").isNotNull()
    )
    d = F.col("total_discharges")
    sums = complete.groupBy("provider_id").agg(
        F.min("provider_state").alias("state"),
        F.sum(d).cast("bigint").alias("total_discharges"),
        F.sum(d * F.col("covered_charge")).alias("_covered"),
        F.sum(d * F.col("medicare_payment")).alias("_medicare"),
    )
    avg_cov = ratio(F.col("_covered"), F.col("total_discharges"))
    avg_med = ratio(F.col("_medicare"), F.col("total_discharges"))
    return sums.select(
        "provider_id",
        "state",
        "total_discharges",
        avg_cov.alias("avg_covered_charge"),
        avg_med.alias("avg_medicare_payment"),
    ).withColumn("markup", ratio(F.col("avg_covered_charge"), F.col("avg_medicare_payment")))


def diagnosis_costs(charges: DataFrame) -> DataFrame:
    """``discharges`` and their covered ``cost`` per provider and diagnosis, over rows with both."""
    return (
        charges.select("provider_id", "drg_definition", "total_discharges", money_amount(F.col("average_covered_charges")).alias("charge"))
        .where("charge is not null and total_discharges > 0")
        .groupBy("provider_id", "drg_definition")
        .agg(F.sum("total_discharges").alias("discharges"), F.sum(F.col("total_discharges") * F.col("charge")).alias("cost"))
    )


def case_mix_charge_index(charges: DataFrame) -> DataFrame:
    """Each provider's charges beside what the overall averages for its diagnoses would give.

    The standard charge of a diagnosis is its discharge-weighted mean over all providers. An
    index above 1 means charges above the standard, whatever the mix of diagnoses. Rows are
    first added up per provider and diagnosis, so only those sums meet the standards.
    """
    entries = diagnosis_costs(charges)
    standards = entries.groupBy("drg_definition").agg((F.sum("cost").cast("double") / F.sum("discharges")).alias("standard"))
    return (
        entries.join(standards, "drg_definition")
        .groupBy("provider_id")
        .agg(
            F.sum("discharges").alias("total_discharges"),
            F.count("*").alias("n_diagnoses"),
            F.sum("cost").cast("double").alias("actual"),
            F.sum(F.col("discharges") * F.col("standard")).alias("expected"),
        )
        .withColumn("charge_index", ratio(F.col("actual"), F.col("expected")))
    )


CHARGE_CHECKS = ("rows", "repeated_rows", "repeated_pairs", "covered_missing", "total_missing", "medicare_missing")


def charges_quality_report(charges: DataFrame) -> DataFrame:
    """Charge rows with missing or unreadable money, repeated rows and repeated pairs.

    Identical rows are counted first, with map-side combining, so a large group of
    copies stays spread out; the pair-level and total counts work on distinct rows.
    """
    all_columns = charges.columns
    identical = charges.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    missing = {
        f"{dst.split('_')[0]}_missing": F.sum(F.when(money_amount(F.col(src)).isNull(), copies).otherwise(0))
        for src, dst in MONEY_COLUMNS.items()
    }
    pairs = identical.groupBy("drg_definition", "provider_id").agg(
        F.sum(copies).alias("_rows"),
        F.sum(copies - 1).alias("_repeated"),
        *[m.alias(name) for name, m in missing.items()],
    )
    totals = pairs.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_repeated").alias("repeated_rows"),
        F.count_if(F.col("_rows") >= 2).alias("repeated_pairs"),
        *[F.sum(name).alias(name) for name in missing],
    )
    return check_counts(totals, CHARGE_CHECKS)


# ---------------------------------------------------------------- jobs over a data folder


def ingest_charges_job(spark: SparkSession, root: str) -> DataFrame:
    table, _ = ingest_charges(spark, read_table(spark, root, "charges"), run_dir(spark, "ingest_charges"))
    return table


def charge_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_histograms(read_table(spark, root, "charges"))


def provider_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_dimension(read_table(spark, root, "charges"))


def provider_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_name_variants(read_table(spark, root, "charges"))


def provider_weighted_means_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_weighted_means(read_table(spark, root, "charges"))


def case_mix_charge_index_job(spark: SparkSession, root: str) -> DataFrame:
    return case_mix_charge_index(read_table(spark, root, "charges"))


def charges_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return charges_quality_report(read_table(spark, root, "charges"))
