"""Chaining a group's boundary edges into closed rings, inside a Python worker.

This module imports nothing from the package, and it is pickled by value, so the
function reaches executors that do not have the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_rings(pdf):
    """Chain one group's directed boundary edges into closed rings (runs in a Python worker).

    At a vertex with several outgoing edges the sharpest left turn is taken, so two
    parts that touch only at a corner stay separate rings. A walk that meets a vertex
    twice is split there, so a hole that touches the outline at a corner stays a hole. Rings with positive area
    are outer rings, numbered as pieces; each hole joins the smallest outer ring that
    contains it.
    """
    import math

    import pandas as pd

    group_col = pdf.columns[0]
    key = pdf[group_col].iloc[0]
    out_edges: dict[tuple, list[int]] = {}
    for i, (ax, ay) in enumerate(zip(pdf["ax"], pdf["ay"])):
        out_edges.setdefault((ax, ay), []).append(i)
    used = [False] * len(pdf)
    x1, y1, x2, y2 = (pdf[c].to_numpy() for c in ("x1", "y1", "x2", "y2"))
    bx, by = pdf["bx"].to_numpy(), pdf["by"].to_numpy()

    def heading(i):
        return math.atan2(y2[i] - y1[i], x2[i] - x1[i])

    ax, ay = pdf["ax"].to_numpy(), pdf["ay"].to_numpy()

    def simple_rings(walk):
        path, place = [], {}
        for i in walk:
            place[(ax[i], ay[i])] = len(path)
            path.append(i)
            first = place.get((bx[i], by[i]))
            if first is not None:
                ring, path = path[first:], path[:first]
                for j in ring:
                    del place[(ax[j], ay[j])]
                yield ring
        if path:
            yield path

    rings = []
    for start in range(len(pdf)):
        if used[start]:
            continue
        ring = [start]
        used[start] = True
        current = start
        while True:
            nxt = [j for j in out_edges.get((bx[current], by[current]), []) if not used[j]]
            if not nxt:
                break
            h_in = heading(current)

            def left_turn(j):
                turn = heading(j) - h_in
                while turn <= -math.pi:
                    turn += 2 * math.pi
                while turn > math.pi:
                    turn -= 2 * math.pi
                return turn

            current = max(nxt, key=left_turn)
            used[current] = True
            ring.append(current)
            if (bx[current], by[current]) == (ax[start], ay[start]):
                break
        for part in simple_rings(ring):
            pts = [(x1[i], y1[i]) for i in part] + [(x1[part[0]], y1[part[0]])]
            area2 = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(pts, pts[1:]))
            rings.append((area2, pts))

    outers = [r for r in rings if r[0] > 0]
    holes = [r for r in rings if r[0] <= 0]

    def inside(pt, poly):
        x, y = pt
        hit = False
        for (xa, ya), (xb, yb) in zip(poly, poly[1:]):
            if (ya > y) != (yb > y):
                xc = xa + (y - ya) * (xb - xa) / (yb - ya)
                if xc > x:
                    hit = not hit
        return hit

    geometry = [{"piece": k + 1, "hole": False, "points": [{"lon": p[0], "lat": p[1]} for p in pts]}
                for k, (_, pts) in enumerate(outers)]
    boxes = [(min(xs), min(ys), max(xs), max(ys)) for xs, ys in (zip(*pts) for _, pts in outers)]
    for _, pts in holes:
        probe = ((pts[0][0] + pts[1][0]) / 2.0, (pts[0][1] + pts[1][1]) / 2.0)
        near = [
            k for k, (left, low, right, top) in enumerate(boxes)
            if left <= probe[0] <= right and low <= probe[1] <= top
        ]
        owners = [k for k in near if inside(probe, outers[k][1])]
        owner = min(owners, key=lambda k: outers[k][0]) + 1 if owners else 0
        geometry.append({"piece": owner, "hole": True, "points": [{"lon": p[0], "lat": p[1]} for p in pts]})
    area = float(((x1 * y2) - (x2 * y1)).sum() / 2.0)
    perimeter = float((((x2 - x1) ** 2 + (y2 - y1) ** 2) ** 0.5).sum())
    return pd.DataFrame(
        {
            group_col: [key],
            "n_pieces": [len(outers)],
            "n_holes": [len(holes)],
            "area": [area],
            "perimeter": [perimeter],
            "geometry": [geometry],
        }
    )
