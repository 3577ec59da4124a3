"""Reading polygon layers from binary map files built byte by byte in the test."""

from __future__ import annotations

import os
import struct

from spindle.sources.polygons import ingest_polygon_layers_job, layer_table, read_polygon_layers


def _shp(records):
    body = b""
    for number, rings in enumerate(records, start=1):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for r in rings for p in r]
            starts = [sum(len(r) for r in rings[:i]) for i in range(len(rings))]
            content = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(pts))
            content += struct.pack(f"<{len(starts)}i", *starts)
            content += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        body += struct.pack(">2i", number, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8)
    return header + body


def _dbf(rows, fields):
    size = 1 + sum(w for _, _, w in fields)
    head = struct.pack("<B3BIHH20x", 3, 120, 1, 1, len(rows), 32 + 32 * len(fields) + 1, size)
    desc = b"".join(struct.pack("<11sc4xBB14x", n.encode(), k.encode(), w, 0) for n, k, w in fields)
    recs = b""
    for deleted, values in rows:
        recs += b"*" if deleted else b" "
        for (name, kind, width), v in zip(fields, values):
            raw = v.encode("utf-8")
            recs += raw.rjust(width) if kind == "N" else raw.ljust(width)
    return head + desc + b"\r" + recs + b"\x1a"


def test_reads_rings_holes_attributes_and_null_shapes(spark, scratch):
    outer = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]  # clockwise
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]  # counter-clockwise
    square = [(10.0, 0.0), (10.0, 1.0), (11.0, 1.0), (11.0, 0.0), (10.0, 0.0)]
    folder = os.path.join(scratch, "maps", "nested")
    os.makedirs(folder)
    fields = [("code", "C", 8), ("pop", "N", 10)]
    with open(os.path.join(folder, "parcels.shp"), "wb") as f:
        f.write(_shp([[outer, hole], None, [square], [square]]))
    with open(os.path.join(folder, "parcels.dbf"), "wb") as f:
        f.write(_dbf([(False, ["A1", "12"]), (False, ["B2", ""]), (False, ["Ç3", "7"]), (True, ["gone", "1"])], fields))
    features = read_polygon_layers(spark, os.path.join(scratch, "maps"))
    rows = {r.record: r for r in features.collect()}
    assert sorted(rows) == [1, 2, 3]
    first = rows[1]
    assert first.layer == "parcels" and first.attributes == {"code": "A1", "pop": "12"}
    assert [(g.piece, g.hole, len(g.points)) for g in first.geometry] == [(1, False, 5), (1, True, 5)]
    assert rows[2].geometry is None and rows[2].attributes["pop"] is None
    assert rows[3].attributes["code"] == "Ç3"
    typed = layer_table(features, "parcels", {"code": "string", "pop": "bigint"}).collect()
    assert sorted((r.code, r.pop) for r in typed) == [("A1", 12), ("B2", None), ("Ç3", 7)]


def test_layers_are_paired_by_name_and_missing_attributes_are_empty(spark, scratch):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    folder = os.path.join(scratch, "maps")
    os.makedirs(os.path.join(folder, "a"))
    os.makedirs(os.path.join(folder, "b"))
    fields = [("code", "C", 4)]
    # layer "roads" has no attribute file; layer "lots" has fewer attribute records than shapes
    with open(os.path.join(folder, "a", "roads.shp"), "wb") as f:
        f.write(_shp([[square], [square]]))
    with open(os.path.join(folder, "b", "lots.shp"), "wb") as f:
        f.write(_shp([[square], [square], [square]]))
    with open(os.path.join(folder, "b", "lots.dbf"), "wb") as f:
        f.write(_dbf([(False, ["x"]), (False, ["y"])], fields))
    got = sorted(
        (r.layer, r.record, dict(r.attributes)) for r in read_polygon_layers(spark, folder).collect()
    )
    assert got == [
        ("lots", 1, {"code": "x"}),
        ("lots", 2, {"code": "y"}),
        ("lots", 3, {}),
        ("roads", 1, {}),
        ("roads", 2, {}),
    ]


def test_delivered_files_are_read_whole(spark, scratch):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    long = "é" * 70
    fields = [("name", "C", 150), ("name", "C", 4)]
    files = [
        ("maps/a/lots.shp", _shp([[square], None])),
        ("maps/a/lots.DBF", _dbf([(False, [long, "x"]), (False, ["", "y"])], fields)),
        ("maps/b/lots.SHP", _shp([[square]])),
        ("maps/b/lots.dbf", _dbf([(False, ["b", "z"])], fields)),
        ("maps/c/lots.shp", _shp([[square]])),
        ("maps/d/lots.dbf", _dbf([(False, ["d", ""])], fields)),
        ("maps/a/lots.prj", b"other"),
    ]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch}/map_files.parquet")
    rows = ingest_polygon_layers_job(spark, scratch).collect()
    assert sorted((r.layer, r.record, [tuple(a) for a in r.attributes], r.geometry is None) for r in rows) == [
        ("maps/a/lots", 1, [("name", long), ("name", "x")], False),
        ("maps/a/lots", 2, [("name", None), ("name", "y")], True),
        ("maps/b/lots", 1, [("name", "b"), ("name", "z")], False),
    ]
