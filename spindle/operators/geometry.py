"""Polygon tables as plain Spark columns.

A layer is one row per feature with a nested ``geometry`` column:
``array<struct<piece int, hole boolean, points array<struct<lon, lat>>>>``, one
element per closed ring (first point repeated at the end). Coordinates are planar.

Per-feature bounding boxes are higher-order expressions over the nested arrays
and need no shuffle; area, perimeter and centroid come from edge tables. Vertex tables come from generators.
Dissolving is an edge-table job: shared borders cancel in a grouped aggregation and
only the remaining boundary of each group is chained into rings, by a small
per-group Python step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.rings import chain_rings
from spindle.sources.schemas import GEOMETRY

# ---------------------------------------------------------------- vertices and boxes


def vertices(layer: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per stored ring point: ``keep`` columns, ring (1-based), piece, hole, seq (1-based), lon, lat."""
    rings = layer.select(*keep, F.posexplode("geometry").alias("_ring_pos", "_ring"))
    points = rings.select(
        *keep,
        (F.col("_ring_pos") + 1).cast("int").alias("ring"),
        F.col("_ring.piece").alias("piece"),
        F.col("_ring.hole").alias("hole"),
        F.posexplode("_ring.points").alias("_pos", "_pt"),
    )
    return points.select(
        *keep,
        "ring",
        "piece",
        "hole",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.col("_pt.lon").alias("lon"),
        F.col("_pt.lat").alias("lat"),
    )


def _all_points(geometry: Column) -> Column:
    return F.flatten(F.transform(geometry, lambda r: r["points"]))


def bounding_box(geometry: Column) -> dict[str, Column]:
    """min_lon, max_lon, min_lat, max_lat over every point of the geometry (null if none)."""
    pts = _all_points(geometry)
    lon = F.transform(pts, lambda p: p["lon"])
    lat = F.transform(pts, lambda p: p["lat"])
    return {
        "min_lon": F.array_min(lon),
        "max_lon": F.array_max(lon),
        "min_lat": F.array_min(lat),
        "max_lat": F.array_max(lat),
    }


def padded_extent(points: DataFrame, lon: str = "lon", lat: str = "lat", pad: float = 0.1) -> DataFrame:
    """One-row box around the points, padded by ``pad``; with width, height, area and ``10 / height``."""
    box = points.agg(
        (F.min(lon) - pad).alias("min_lon"),
        (F.max(lon) + pad).alias("max_lon"),
        (F.min(lat) - pad).alias("min_lat"),
        (F.max(lat) + pad).alias("max_lat"),
    )
    width = F.col("max_lon") - F.col("min_lon")
    height = F.col("max_lat") - F.col("min_lat")
    return box.select(
        "*",
        width.alias("width"),
        height.alias("height"),
        (width * height).alias("area"),
        F.when(height != 0, F.lit(10.0) / height).alias("height_scale"),
    )


def overlapping_boxes(layer: DataFrame, extent: DataFrame) -> Column:
    """True where the row's box (min/max lon/lat columns) overlaps the one-row ``extent``.

    The extent enters as one scalar subquery (a struct of its four bounds): it is
    computed once and then used as a constant in the filter, with no join.
    """
    box = extent.select(F.struct("min_lon", "max_lon", "min_lat", "max_lat").alias("box")).scalar()
    return (
        (F.col("min_lon") <= box["max_lon"])
        & (F.col("max_lon") >= box["min_lon"])
        & (F.col("min_lat") <= box["max_lat"])
        & (F.col("max_lat") >= box["min_lat"])
    )


# ---------------------------------------------------------------- ring sums


def _ring_sums(ring: Column) -> tuple[Column, Column, Column]:
    """Shoelace sums of one ring: (2 * signed area, 6 * area * cx, 6 * area * cy)."""
    pts = ring["points"]
    n = F.size(pts)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def term(i, part):
        a, b = F.element_at(pts, i), F.element_at(pts, i + 1)
        cross = a["lon"] * b["lat"] - b["lon"] * a["lat"]
        if part == "a":
            return cross
        if part == "x":
            return (a["lon"] + b["lon"]) * cross
        return (a["lat"] + b["lat"]) * cross

    def total(part):
        return F.when(
            n >= 2,
            F.aggregate(F.transform(idx, lambda i: term(i, part)), F.lit(0.0), lambda acc, v: acc + v),
        ).otherwise(F.lit(0.0))

    return total("a"), total("x"), total("y")


# ---------------------------------------------------------------- dissolve

#: Coordinates are snapped to this many units per degree before edges are matched.
SNAP = 1e9


def boundary_edges(layer: DataFrame, group: str) -> DataFrame:
    """Directed boundary edges of the union of each group's polygons.

    Rings are oriented with the interior on the left (outer rings counter-clockwise,
    holes clockwise) and cut into edges between snapped vertices. An edge shared by
    two member polygons appears once in each direction and cancels; what is left is
    the boundary of the union. Returns ``group, x1, y1, x2, y2`` (unsnapped
    coordinates) plus the snapped integer ends ``a`` and ``b``.
    """
    rings = layer.select(group, F.explode("geometry").alias("_r")).filter(F.size("_r.points") >= 4)
    a2, _, _ = _ring_sums(F.col("_r"))
    ccw = F.when(F.col("_r.hole"), a2 < 0).otherwise(a2 > 0)
    pts = F.when(ccw, F.col("_r.points")).otherwise(F.reverse(F.col("_r.points")))
    ordered = rings.select(group, pts.alias("_pts"))
    edges = ordered.select(
        group,
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("_pts") - 1),
                lambda i: F.struct(
                    F.element_at("_pts", i)["lon"].alias("x1"),
                    F.element_at("_pts", i)["lat"].alias("y1"),
                    F.element_at("_pts", i + 1)["lon"].alias("x2"),
                    F.element_at("_pts", i + 1)["lat"].alias("y2"),
                ),
            )
        ).alias("_e"),
    ).select(group, "_e.*")

    def snap(c):
        return F.round(F.col(c) * F.lit(SNAP)).cast("bigint")

    edges = edges.select(
        "*",
        F.struct(snap("x1").alias("x"), snap("y1").alias("y")).alias("a"),
        F.struct(snap("x2").alias("x"), snap("y2").alias("y")).alias("b"),
    ).filter(F.col("a") != F.col("b"))
    undirected = F.struct(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
    direction = F.when(F.col("a") < F.col("b"), F.lit(1)).otherwise(F.lit(-1))
    net = edges.groupBy(group, undirected.alias("_u")).agg(
        F.sum(direction).alias("_net"),
        F.max_by(F.struct("x1", "y1", "x2", "y2", "a", "b"), F.col("a") < F.col("b")).alias("_fwd"),
        F.max_by(F.struct("x1", "y1", "x2", "y2", "a", "b"), F.col("a") > F.col("b")).alias("_bwd"),
    )
    kept = net.filter(F.col("_net") != 0)
    chosen = F.when(F.col("_net") > 0, F.col("_fwd")).otherwise(F.col("_bwd"))
    return kept.select(group, chosen.alias("_e")).select(group, "_e.*")


def edge_measures(edges: DataFrame, group: str) -> DataFrame:
    """Area, perimeter and centroid of each group's union straight from its boundary edges."""
    cross = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    length = F.sqrt((F.col("x2") - F.col("x1")) ** 2 + (F.col("y2") - F.col("y1")) ** 2)
    sums = edges.groupBy(group).agg(
        (F.sum(cross) / 2.0).alias("area"),
        F.sum(length).alias("perimeter"),
        (F.sum((F.col("x1") + F.col("x2")) * cross) / 6.0).alias("_mx"),
        (F.sum((F.col("y1") + F.col("y2")) * cross) / 6.0).alias("_my"),
    )
    return sums.select(
        group,
        "area",
        "perimeter",
        F.when(F.col("area") != 0, F.col("_mx") / F.col("area")).alias("lon"),
        F.when(F.col("area") != 0, F.col("_my") / F.col("area")).alias("lat"),
    )


RING_CHAIN_SCHEMA = (
    "{group} string, n_pieces int, n_holes int, area double, perimeter double, geometry "
    + GEOMETRY.simpleString()
)


def dissolve(layer: DataFrame, group: str) -> DataFrame:
    """Union of each group's polygons: ``group, n_pieces, n_holes, area, perimeter, geometry``.

    For layers that tile without overlap and share vertices along common borders.
    Shared borders cancel in a grouped aggregation over edges; only the boundary
    that survives is sent, one group per call, to be chained into rings. Area and
    perimeter are sums over those same edges.
    """
    flat = boundary_edges(layer, group).select(
        F.col(group).cast("string").alias(group),
        "x1", "y1", "x2", "y2",
        F.col("a.x").alias("ax"), F.col("a.y").alias("ay"), F.col("b.x").alias("bx"), F.col("b.y").alias("by"),
    )
    return flat.groupBy(group).applyInPandas(chain_rings, RING_CHAIN_SCHEMA.format(group=group))
