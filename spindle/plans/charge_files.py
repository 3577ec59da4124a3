"""Yearly charge files: loading them, and how much charges rose from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import money_amount, ratio
from spindle.operators.career import previous_period_value
from spindle.plans.charges import MONEY_COLUMNS, TEXT_COLUMNS
from spindle.sources.delivered import load_records, read_records
from spindle.sources.schemas import CHARGES
from spindle.sources.tables import read_table
from spindle.workspace import run_dir


def charge_values() -> dict[str, Column]:
    """The typed columns of a charge record, from its text; the year is a folder of its path."""
    year = F.regexp_extract("path", r"(?:^|/)([0-9]{4})/", 1)
    text = {c: F.col(c) for c in TEXT_COLUMNS}
    text["provider_id"] = F.col("provider_id").try_cast("bigint")
    amounts = {to: money_amount(F.col(source)) for source, to in MONEY_COLUMNS.items()}
    return {"year": year.try_cast("int"), **text, "total_discharges": F.col("total_discharges").try_cast("int"), **amounts}


def charge_records(files: DataFrame) -> DataFrame:
    """Typed charge rows of all complete files, without writing them."""
    records = read_records(files, CHARGES.fieldNames()).where("missing is null")
    return records.select(*[v.alias(k) for k, v in charge_values().items()])


def ingest_charge_files(files: DataFrame, target: str) -> DataFrame:
    """Write the charge rows of the files to ``target``; see :func:`load_records` for what
    stands beside them. Unreadable are money texts that are there but no amount."""
    unreadable = {to: F.col(source).isNotNull() & money_amount(F.col(source)).isNull() for source, to in MONEY_COLUMNS.items()}
    return load_records(files, CHARGES.fieldNames(), charge_values(), unreadable, target)


def charge_rise_by_state(charges: DataFrame) -> DataFrame:
    """How much charges rose per state and year, for the same hospitals and diagnoses.

    Each hospital's mean charge for a diagnosis is compared with the year before, and both are
    weighted by the earlier year's discharges: a fixed-weight price index. What was seen in one
    of the two years only does not count.
    """
    entity = ["provider_state", "provider_id", "drg_definition"]
    counted = charges.dropna(subset=["year", *entity, "covered_charge"]).where("total_discharges > 0")
    entries = counted.groupBy("year", *entity).agg(
        F.sum("total_discharges").alias("discharges"), F.sum(F.col("total_discharges") * F.col("covered_charge")).alias("cost")
    )
    before = previous_period_value(entity, "year", F.struct("discharges", "cost"))
    pairs = entries.withColumn("before", before).where("before is not null")
    later = F.col("before.discharges") * (F.col("cost").cast("double") / F.col("discharges"))
    return (
        pairs.groupBy("provider_state", "year")
        .agg(F.count("*").alias("n_pairs"), F.sum("before.cost").cast("double").alias("cost_before"), F.sum(later).alias("cost_after"))
        .withColumn("rise", ratio(F.col("cost_after"), F.col("cost_before")) - 1)
    )


# ---------------------------------------------------------------- jobs over a data folder


def ingest_charge_files_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_charge_files(read_table(spark, root, "charge_files"), run_dir(spark, "ingest_charge_files"))


def charge_rise_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_rise_by_state(charge_records(read_table(spark, root, "charge_files")))
