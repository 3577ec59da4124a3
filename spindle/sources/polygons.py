"""Polygon layers from binary map files, as feature rows with nested rings.

A folder (searched recursively) or a table of files holds layers as ``NAME.shp`` +
``NAME.dbf`` pairs. Spark reads the files as binary rows. Each file is decoded into records in
the task that read it (files are decoded in parallel and raw bytes never move), and
a layer's shapes and attribute records are paired by a join on (layer, position):
the i-th attribute record belongs to the i-th shape, a deleted attribute record
drops its shape, and shapes without an attribute file get no attributes. Write the
result to Parquet once and use that table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.sources.schemas import GEOMETRY
from spindle.sources.shapefile import attribute_rows, shape_rows
from spindle.sources.tables import read_table
from spindle.workspace import run_dir

SHAPE_SCHEMA = "layer string, position int, record int, geometry " + GEOMETRY.simpleString()
ATTRIBUTES = "array<struct<name:string,value:string>>"
ATTRIBUTE_SCHEMA = "layer string, position int, deleted boolean, attributes " + ATTRIBUTES


def decoded_layers(files: DataFrame, both: bool = False) -> DataFrame:
    """One row per feature of the map files given as rows of ``path`` and ``content``.

    ``layer`` is the path without its extension, so same-named layers in different folders
    stay apart; ``attributes`` are in field order. With ``both``, layers without an attribute
    file are set aside.
    """
    named = files.select(
        F.regexp_extract("path", r"^(.*)\.[^.]+$", 1).alias("layer"),
        F.lower(F.regexp_extract("path", r"\.([^.]+)$", 1)).alias("kind"),
        "content",
    )
    shape_files, attribute_files = (named.filter(F.col("kind") == kind).drop("kind") for kind in ("shp", "dbf"))
    if both:
        shape_files = shape_files.join(attribute_files.select("layer").distinct(), "layer", "left_semi")
    shapes = shape_files.mapInPandas(shape_rows, SHAPE_SCHEMA)
    attrs = attribute_files.mapInPandas(attribute_rows, ATTRIBUTE_SCHEMA)
    paired = shapes.join(attrs, ["layer", "position"], "left").filter(F.coalesce(~F.col("deleted"), F.lit(True)))
    return paired.select("layer", "record", F.coalesce("attributes", F.array().cast(ATTRIBUTES)).alias("attributes"), "geometry")


def read_polygon_layers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature: layer name, 1-based record number, text attributes, geometry."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{[sS][hH][pP],[dD][bB][fF]}")
        .load(folder)
    )
    fields = F.col("attributes")
    # Of fields with the same name, the last one counts.
    last = F.filter(fields, lambda f, i: F.size(fields) - F.array_position(F.reverse(fields["name"]), f["name"]) == i)
    return decoded_layers(files).select(
        F.regexp_extract("layer", r"([^/]+)$", 1).alias("layer"),
        "record",
        F.map_from_entries(last).alias("attributes"),
        "geometry",
    )


def ingest_polygon_layers_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of all delivered layers that have both of their files."""
    path = run_dir(spark, "ingest_polygon_layers")
    features = decoded_layers(read_table(spark, root, "map_files"), both=True)
    features.write.parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def layer_table(features: DataFrame, layer: str, columns: dict[str, str]) -> DataFrame:
    """Typed feature table of one layer: ``columns`` maps attribute names to Spark types."""
    one = features.filter(F.col("layer") == layer)
    return one.select(
        *[F.col("attributes").getItem(name).try_cast(dtype).alias(name) for name, dtype in columns.items()],
        "geometry",
    )
