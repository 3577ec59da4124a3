"""Explicit schemas of the input tables. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

#: A polygon layer's geometry: one element per closed ring.
POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("hole", T.BooleanType()),
        T.StructField("points", T.ArrayType(POINT)),
    ]
)
GEOMETRY = T.ArrayType(RING)


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name type, ..."`` text with simple types; needs no Spark session."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _SIMPLE[dtype]))
    return T.StructType(fields)


PLAYS = _schema(
    "game_id string, c_pitcher string, event int, outs_on_play int, b_dest int, f_dest int, "
    "s_dest int, t_dest int, f_pitcher string, s_pitcher string, t_pitcher string"
)
PLAYERS = _schema("id string, last string, first string, debut string")
CHARGES = _schema(
    "drg_definition string, provider_id bigint, provider_name string, provider_street_address string, "
    "provider_city string, provider_state string, provider_zip_code string, "
    "hospital_referral_region_description string, total_discharges int, "
    "average_covered_charges string, average_total_payments string, average_medicare_payments string"
)
GAZETTEER = _schema("address string, lat double, lon double")
COUNTIES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("aland", T.LongType()),
        T.StructField("geometry", GEOMETRY),
    ]
)
ZONES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("zcta5ce10", T.StringType()),
        T.StructField("pop10", T.LongType()),
        T.StructField("geometry", GEOMETRY),
    ]
)
ZIP_LOOKUP = _schema("zip5 string, neighborhood string")
NEIGHBORHOOD_LABELS = _schema("neighborhood string, abbrev string")
LISTINGS = _schema(
    "id bigint, host_id bigint, zipcode string, property_type string, room_type string, "
    "accommodates int, price string, bedrooms int, minimum_nights int, number_of_reviews int, "
    "review_scores_rating double, name string, description string"
)
CALENDAR = _schema(
    "listing_id bigint, cal_date date, available string, price string, scraped_at timestamp"
)
MAP_FILES = _schema("path string, content binary")
#: Delimited files as delivered, one row each.
TEXT_FILES = _schema("path string, content string")
LISTING_LOCATIONS = _schema("listing_id bigint, latitude double, longitude double")

TABLES: dict[str, T.StructType] = {
    "plays": PLAYS,
    "players": PLAYERS,
    "charges": CHARGES,
    "gazetteer": GAZETTEER,
    "counties": COUNTIES,
    "zones": ZONES,
    "zip_lookup": ZIP_LOOKUP,
    "neighborhood_labels": NEIGHBORHOOD_LABELS,
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "map_files": MAP_FILES,
    "charge_files": TEXT_FILES,
    "calendar_files": TEXT_FILES,
    "listing_locations": LISTING_LOCATIONS,
}


def with_fields(schema: T.StructType, extra: str) -> T.StructType:
    """A new schema: ``schema`` followed by the fields of the DDL text ``extra``."""
    return T.StructType(list(schema.fields) + list(_schema(extra).fields))
