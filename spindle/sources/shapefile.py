"""Decoding one polygon layer (a ``.shp`` geometry file and its ``.dbf`` attribute file).

Runs inside Python workers, one file per call: geometry files and attribute files
are decoded separately, each in the task that read it, and their records are paired
by position in Spark. The module imports nothing from the package and is pickled by
value, so executors need not have the package installed.

Supported: polygon records (shape types 5, 15 and 25; only x and y are read) and
null records, with text, numeric, float, logical and date attributes returned as
text. Rings are returned in file order; clockwise rings are outer rings (numbered
as pieces from 1) and counter-clockwise rings are holes, each given the piece of the
smallest outer ring that contains it.
"""

from __future__ import annotations

import struct
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLYGON_TYPES = (5, 15, 25)


def _signed_area2(points):
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(points, points[1:]))


def _inside(pt, ring):
    x, y = pt
    hit = False
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        if (ya > y) != (yb > y) and xa + (y - ya) * (xb - xa) / (yb - ya) > x:
            hit = not hit
    return hit


def _rings_to_geometry(rings):
    outers = [(k, r) for k, r in enumerate(rings) if _signed_area2(r) < 0]
    piece_of = {k: n + 1 for n, (k, _) in enumerate(outers)}
    geometry = []
    for k, ring in enumerate(rings):
        if k in piece_of:
            piece, hole = piece_of[k], False
        else:
            probe = ((ring[0][0] + ring[1][0]) / 2.0, (ring[0][1] + ring[1][1]) / 2.0) if len(ring) > 1 else ring[0]
            owners = [(abs(_signed_area2(r)), piece_of[j]) for j, r in outers if _inside(probe, r)]
            piece, hole = (min(owners)[1] if owners else 0), True
        geometry.append({"piece": piece, "hole": hole, "points": [{"lon": x, "lat": y} for x, y in ring]})
    return geometry


def read_shapes(shp: bytes):
    """(record number, geometry or None) for each record of a ``.shp`` file."""
    out = []
    pos = 100
    while pos + 8 <= len(shp):
        number, words = struct.unpack(">ii", shp[pos : pos + 8])
        body = shp[pos + 8 : pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else 0
        if kind not in POLYGON_TYPES:
            out.append((number, None))
            continue
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44 : 44 + 4 * n_parts]))
        base = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[base : base + 16 * n_points])
        points = list(zip(coords[0::2], coords[1::2]))
        bounds = starts + [n_points]
        rings = [points[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
        out.append((number, _rings_to_geometry(rings)))
    return out


def read_attributes(dbf: bytes):
    """A list of (field name, text or None when blank) per ``.dbf`` record; None if deleted."""
    count = struct.unpack("<I", dbf[4:8])[0]
    header, size = struct.unpack("<HH", dbf[8:12])
    fields = []
    pos = 32
    while pos < header - 1 and dbf[pos] != 0x0D:
        name = dbf[pos : pos + 11].split(b"\x00")[0].decode("ascii", "replace").strip()
        fields.append((name, dbf[pos + 16]))
        pos += 32
    records = []
    for i in range(count):
        rec = dbf[header + i * size : header + (i + 1) * size]
        if not rec or rec[:1] == b"*":
            records.append(None)
            continue
        values, at = [], 1
        for name, width in fields:
            raw = rec[at : at + width]
            at += width
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            text = text.strip()
            values.append((name, text if text else None))
        records.append(values)
    return records


def shape_rows(batches):
    """mapInPandas over ``.shp`` file rows (layer, content) -> one row per shape record.

    ``position`` is the 0-based place of the record in the file, which pairs it with
    the attribute record at the same place.
    """
    import pandas as pd

    for pdf in batches:
        rows = []
        for layer, content in zip(pdf["layer"], pdf["content"]):
            for i, (number, geometry) in enumerate(read_shapes(bytes(content))):
                rows.append((layer, i, number, geometry))
        yield pd.DataFrame(rows, columns=["layer", "position", "record", "geometry"])


def attribute_rows(batches):
    """mapInPandas over ``.dbf`` file rows (layer, content) -> one row per attribute record.

    Deleted records are kept as rows with ``deleted`` set, so the shape at the same
    place can be dropped with them.
    """
    import pandas as pd

    for pdf in batches:
        rows = []
        for layer, content in zip(pdf["layer"], pdf["content"]):
            for i, values in enumerate(read_attributes(bytes(content))):
                named = None if values is None else [{"name": n, "value": v} for n, v in values]
                rows.append((layer, i, values is None, named))
        yield pd.DataFrame(rows, columns=["layer", "position", "deleted", "attributes"])
