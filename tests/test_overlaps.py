"""Overlapping field boundaries against closed forms and a plain scan along many lines. All boundaries are made up for the tests."""

import json
import math
import random
import uuid

import pytest

from furrow.functions.polygons import EARTH_RADIUS_M
from furrow.operators.overlaps import measure_overlaps
from furrow.session import run_folder


def box(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def hectares(west: float, south: float, east: float, north: float) -> float:
    return EARTH_RADIUS_M**2 * math.radians(east - west) * (math.sin(math.radians(north)) - math.sin(math.radians(south))) / 1e4


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def overlaps(spark, boundaries: dict, **options) -> dict:
    rows = spark.createDataFrame(list(boundaries.items()), "fieldId string, feature string")
    found = measure_overlaps(rows, run_folder(spark, f"overlaps-{uuid.uuid4().hex[:6]}"), **options).collect()
    assert len({r.fieldId for r in found}) == len(found)
    return {r.fieldId: (r.hectares, r.overlap_hectares) for r in found}


def close(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys()
    for key, pair in expected.items():
        assert got[key] == pytest.approx(pair, rel=1e-6, abs=1e-9), key


def test_boxes_with_holes_copies_and_a_field_over_many(spark):
    small = {f"s{i}": (8.02 + i / 50, 50.01, 8.03 + i / 50, 50.02) for i in range(20)}
    wide = (8.0, 50.0, 8.5, 50.1)
    boundaries = {k: polygon(box(*b)) for k, b in small.items()} | {
        "wide": polygon(box(*wide)),
        "holed": polygon(box(20, 10, 20.1, 10.1), box(20.02, 10.02, 20.08, 10.08)), "in hole": polygon(box(20.03, 10.03, 20.04, 10.04)),
        "same": polygon(box(-3.01, -40, -3, -39.99)), "reversed": json.dumps({"type": "Feature", "geometry": {"type": "MultiPolygon", "coordinates": [[box(-3.01, -40, -3, -39.99)[::-1]]]}}),
        "twin 1": polygon(box(1, 1, 1.2, 1.2)), "twin 2": polygon(box(1, 1, 1.2, 1.2)), "beside": polygon(box(1.2, 1, 1.3, 1.2)),
    }
    odd = {"none": None, "empty": "", "mask": "*****", "cut": boundaries["wide"][:-5], "point": '{"type":"Point","coordinates":[1,2]}', "bare": "[1]", "no rings": '{"type":"Polygon","coordinates":[]}', "nan": polygon([[math.nan, 1], [2, 2], [3, 1]])}
    expected = {k: (hectares(*b), hectares(*b)) for k, b in small.items()}
    expected["wide"] = hectares(*wide), sum(hectares(*b) for b in small.values())
    expected["holed"] = hectares(20, 10, 20.1, 10.1) - hectares(20.02, 10.02, 20.08, 10.08), 0
    expected["in hole"] = hectares(20.03, 10.03, 20.04, 10.04), 0
    expected |= {k: (hectares(-3.01, -40, -3, -39.99),) * 2 for k in ("same", "reversed")} | {k: (hectares(1, 1, 1.2, 1.2),) * 2 for k in ("twin 1", "twin 2")}
    expected["beside"] = hectares(1.2, 1, 1.3, 1.2), 0
    close(overlaps(spark, boundaries | odd), expected)


def scan(rings: dict[str, list], lines: int = 4000) -> dict:
    """Areas by the inside runs of each boundary along evenly spaced parallels."""
    south, north = (f(y for ring in rings.values() for _, y in ring) for f in (min, max))
    step, sums = (north - south) / lines, {k: [0.0, 0.0] for k in rings}
    for i in range(lines):
        y, marks = south + (i + 0.5) * step, []
        for key, ring in rings.items():
            cuts = sorted(x0 + (y - y0) / (y1 - y0) * (x1 - x0) for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]) if (y0 > y) != (y1 > y))
            marks += [(x, key) for x in cuts]
        inside, before = set(), 0.0
        for x, key in sorted(marks):
            for k in inside:
                sums[k][0] += (x - before) * math.cos(math.radians(y))
                sums[k][1] += (x - before) * math.cos(math.radians(y)) * (len(inside) > 1)
            inside ^= {key}
            before = x
    scale = EARTH_RADIUS_M**2 * math.radians(1) * math.radians(step) / 1e4
    return {k: (a * scale, b * scale) for k, (a, b) in sums.items()}


@pytest.mark.parametrize("most_edges", [1 << 13, 60])
def test_crossing_boundaries_equal_plain_scan(spark, most_edges):
    """The second run cuts crowded cells into finer ones."""
    rng = random.Random(4)
    rings = {f"f{i}": [(10 + rng.random() / 20, 45 + rng.random() / 20) for _ in range(rng.randint(3, 9))] for i in range(12)}
    got, expected = overlaps(spark, {k: polygon(r) for k, r in rings.items()}, most_edges=most_edges), scan(rings)
    for key, pair in expected.items():
        assert got[key] == pytest.approx(pair, rel=2e-3, abs=0.5), key


def test_no_fields(spark):
    assert overlaps(spark, {"none": None}) == {}
