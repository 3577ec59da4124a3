"""Which outline holds a point.

A point lies inside an outline if a ray from it crosses the outline's edges an odd number of
times, holes included. Only edges at the height of the point matter: the layer is cut into
horizontal bands, each with the edges that reach into it, and a point meets one band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 1024


def _crosses(e: Column, x: Column, y: Column) -> Column:
    """Whether a ray to the right meets the edge, which runs upward: its lower end counts, so
    that a ray through a corner crosses once."""
    left = (e["x2"] - e["x1"]) * (y - e["y1"]) > (x - e["x1"]) * (e["y2"] - e["y1"])
    return (e["y1"] <= y) & (y < e["y2"]) & left


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    level = (e["x1"] - x) * (e["y2"] - y) == (e["x2"] - x) * (e["y1"] - y)
    return level & y.between(e["y1"], e["y2"]) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))


def locate(points: DataFrame, edges: DataFrame, group: str, x: str, y: str, bands: int = BANDS) -> DataFrame:
    """``points`` with ``group``, the outline that holds each; null if none does.

    ``edges`` has ``group``, ``x1``, ``y1``, ``x2`` and ``y2`` of the outlines' edges, in any
    direction. A point on a border is inside; of several outlines, the first by name counts.
    Coordinates of points must be finite.
    """
    span = edges.agg(F.struct(F.min(F.least("y1", "y2")).alias("low"), F.max(F.greatest("y1", "y2")).alias("high")).alias("span")).scalar()

    def band(height: Column) -> Column:
        share = F.when(span["high"] > span["low"], (height - span["low"]) / (span["high"] - span["low"]))
        return F.floor(F.coalesce(share, F.lit(0.0)) * bands)

    # Edges run upward, whichever outline they are of: both sides of a border judge alike.
    start, end = F.struct(F.col("y1").alias("y"), F.col("x1").alias("x")), F.struct(F.col("y2").alias("y"), F.col("x2").alias("x"))
    low, high = F.least(start, end), F.greatest(start, end)
    edge = F.struct(low["x"].alias("x1"), low["y"].alias("y1"), high["x"].alias("x2"), high["y"].alias("y2"))
    outlines = (
        edges.select(group, edge.alias("edge"), F.explode(F.sequence(band(low["y"]), band(high["y"]))).alias("_band"))
        .groupBy("_band", group)
        .agg(F.collect_list("edge").alias("edges"))
        .groupBy("_band")
        .agg(F.collect_list(F.struct(F.col(group).alias("name"), "edges")).alias("_outlines"))
    )
    px, py = F.col(x), F.col(y)

    def holds(outline: Column) -> Column:
        crossed = F.size(F.filter(outline["edges"], lambda e: _crosses(e, px, py))) % 2 == 1
        return crossed | F.exists(outline["edges"], lambda e: _on_edge(e, px, py))

    first = F.array_min(F.transform(F.filter("_outlines", holds), lambda o: o["name"]))
    return points.withColumn("_band", band(py)).join(outlines, "_band", "left").withColumn(group, first).drop("_band", "_outlines")


#: Radius of the sphere that distances are measured on.
EARTH_KM = 6371.0


def surface_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometers along the surface between two places given in radians."""
    north, east = F.sin((lat2 - lat) / 2), F.sin((lon2 - lon) / 2)
    half_chord = F.sqrt(north * north + F.cos(lat) * F.cos(lat2) * (east * east))
    return 2 * EARTH_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))


def within_km(places: DataFrame, key: str, km: float) -> DataFrame:
    """Pairs of different places at most ``km`` apart, each both ways: ``key``, ``other`` and
    ``distance_km`` along the surface, and what further columns say about the other place.

    ``places`` has one row per ``key`` with ``lat`` and ``lon`` in degrees. Space is cut into
    cubes with sides of ``km``, so a place meets only those of its own and adjacent cubes, at
    the poles and the date line too. All pairs of a place are made in the task of its cube: a
    sum per place taken right away moves no pairs.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    told = [c for c in places.columns if c not in (key, "lat", "lon")]
    # Slightly wider than km, so that rounding puts no partner two cubes away.
    cubes = places.select(key, lat.alias("lat"), lon.alias("lon"), *(F.floor(c * (EARTH_KM / km * (1 - 1e-9))).alias(a) for a, c in axes.items()), *told)
    reached = cubes.select(F.col(key).alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *axes, *told)
    for a in axes:
        reached = reached.withColumn(a, F.explode(F.sequence(F.col(a) - 1, F.col(a) + 1)))
    distance = surface_km(*(F.col(c) for c in ("lat", "lon", "lat2", "lon2")))
    pairs = cubes.drop(*told).join(reached, list(axes)).where(F.col(key) != F.col("other"))
    return pairs.select(key, "other", distance.alias("distance_km"), *told).where(F.col("distance_km") <= km)
