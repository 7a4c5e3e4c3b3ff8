"""Areas of longitude-latitude polygons on a sphere, alone and where they overlap; numpy code for use inside tasks.

A shape is an array of edges ``x0, y0, x1, y1`` in degrees that together close all rings. A point is inside by the
even-odd rule, so holes and crossing rings need no special care.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np

EARTH_RADIUS_M = 6_371_008.8
#: Edge pairs, and edges across strips, looked at in one go; more are taken in turn.
BLOCK = 1 << 21


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def read_boundary(text: str) -> np.ndarray | None:
    """Edges of a GeoJSON Polygon or MultiPolygon, bare or in a Feature; None for anything else."""
    try:
        shape = json.loads(text, parse_constant=_no_constant)
        shape = shape["geometry"] if shape["type"] == "Feature" else shape
        polygons = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}[shape["type"]](shape["coordinates"])
        edges = []
        for ring in (ring for polygon in polygons for ring in polygon):
            points = np.array([(x, y) for x, y, *_ in ring], dtype=float)
            edges.append(np.hstack([points, np.roll(points, -1, axis=0)]))
        edges = np.concatenate(edges)
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return edges if np.isfinite(edges).all() else None


def ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sizes 2, 0, 3: owners 0 0 2 2 2 and steps 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _cut_at_lines(edges: np.ndarray, axis: int, size: float) -> np.ndarray:
    """Split edges where they cross multiples of ``size``; neighbouring parts share their point exactly."""
    start, end, other = edges[:, axis], edges[:, 2 + axis], 1 - axis
    first, last = np.floor(np.minimum(start, end) / size) + 1, np.ceil(np.maximum(start, end) / size) - 1
    lines = np.maximum(last - first + 1, 0).astype(np.int64)
    if not lines.any():
        return edges
    of, step = ragged(lines + 1)
    parts = edges[of]

    def point(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.where(end[of] > start[of], first[of] + step, last[of] - step) * size
        rise = end[of] - start[of]
        share = (at - start[of]) / np.where(rise == 0, 1, rise)
        return at, edges[of, other] + share * (edges[of, 2 + other] - edges[of, other])

    for inner, step_of, column in ((step > 0, step - 1, 0), (step < lines[of], step, 2)):
        at, across = point(step_of)
        parts[inner, column + axis], parts[inner, column + other] = at[inner], across[inner]
    return parts


def cells_of(edges: np.ndarray, size: float) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """Column, row, edges and whether it fills the cell, for each square cell that a shape reaches into.

    What lies left of a cell matters only by the heights at which it leaves the shape open there: these become edges along
    the cell's border.
    """
    parts = _cut_at_lines(_cut_at_lines(edges, 0, size), 1, size)
    parts = parts[parts[:, 1] != parts[:, 3]]
    columns = np.floor((parts[:, 0] + parts[:, 2]) / 2 / size).astype(np.int64)
    rows = np.floor((parts[:, 1] + parts[:, 3]) / 2 / size).astype(np.int64)
    for row in np.unique(rows):
        here = rows == row
        in_row, in_columns = parts[here], columns[here]
        wall = np.zeros(0)
        for column in range(in_columns.min(), in_columns.max() + 1):
            own = in_row[in_columns == column]
            if not len(own) and not len(wall):
                continue
            heights, times = np.unique(np.concatenate([wall, own[:, 1], own[:, 3]]), return_counts=True)
            after = heights[times % 2 == 1]
            sides = [_upright(column * size, wall), _upright((column + 1) * size, after)]
            full = not len(own) and wall.tolist() == [row * size, (row + 1) * size]
            yield column, int(row), np.concatenate([own, *sides]), full
            wall = after


def _upright(x: float, heights: np.ndarray) -> np.ndarray:
    low, high = heights[::2], heights[1::2]
    return np.stack([np.full(len(low), x), low, np.full(len(low), x), high], axis=1)


def _crossings(x: np.ndarray, slope: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Heights at which edges cross; edges are sorted by their lower end."""
    heights, after = [], np.searchsorted(low, high) - np.arange(len(low)) - 1
    after = np.maximum(after, 0)
    ends, at = np.cumsum(after), 0
    while at < len(low):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK)))
        one, step = ragged(after[at:upto])
        one += at
        two = one + 1 + step
        bottom, top = low[two], np.minimum(high[one], high[two])
        gap = lambda y: x[one] + slope[one] * (y - low[one]) - x[two] - slope[two] * (y - low[two])
        below, above = gap(bottom), gap(top)
        cross = below * above < 0
        heights.append((bottom + (top - bottom) * (below / np.where(cross, below - above, 1)))[cross])
        at = upto
    return np.concatenate(heights) if heights else np.zeros(0)


def measure(edges: np.ndarray, owner: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hectares of each shape, and of its part that is also inside another; shape ``i`` lies there ``copies[i]`` times.

    Lines through all corners and crossings cut the plane into strips in which no edges cross. There the shapes are
    runs between edges, read from left to right.
    """
    up = edges[:, 1] < edges[:, 3]
    x0, y0, x1, y1 = np.where(up[:, None], edges, edges[:, [2, 3, 0, 1]]).T
    rising = np.flatnonzero(y0 < y1)
    rising = rising[np.argsort(y0[rising], kind="stable")]
    owner, x, low, high = owner[rising], x0[rising] - edges[:, 0].min(initial=0), y0[rising], y1[rising]
    slope = (x1[rising] - x0[rising]) / (high - low)
    areas, shared = np.zeros(len(copies)), np.zeros(len(copies))
    if not len(low):
        return areas, shared
    heights = np.unique(np.concatenate([low, high, _crossings(x, slope, low, high)]))
    middle, half = np.radians(heights[1:] + heights[:-1]) / 2, np.radians(np.diff(heights)) / 2
    width = 2 * np.cos(middle) * np.sin(half)
    lean = -2 * np.sin(middle) * (np.sin(half) - half * np.cos(half))
    first, last = np.searchsorted(heights, low), np.searchsorted(heights, high)
    in_strip = np.cumsum(np.bincount(first, minlength=len(heights)) - np.bincount(last, minlength=len(heights)))[:-1]
    ends, at = np.cumsum(in_strip), 0
    while at < len(middle):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK)))
        begin = np.clip(first, at, upto)
        edge, step = ragged(np.clip(last, at, upto) - begin)
        strip = begin[edge] + step
        across = x[edge] + slope[edge] * (np.degrees(middle[strip]) - low[edge])
        left = np.radians(across) * width[strip] + slope[edge] * lean[strip]
        order = np.lexsort((across, strip))
        strip, across, left, own = strip[order], across[order], left[order], owner[edge[order]]
        enters = np.empty(len(order))
        enters[np.lexsort((np.arange(len(order)), own, strip))] = 1 - 2 * (np.arange(len(order)) % 2)
        depth = np.cumsum(enters * copies[own])
        covered = np.concatenate([[0], np.cumsum(np.where(depth[:-1] > 1.5, np.diff(left), 0))])
        areas -= np.bincount(own, enters * left, minlength=len(copies))
        shared -= np.bincount(own, enters * covered, minlength=len(copies))
        at = upto
    return areas * EARTH_RADIUS_M**2 / 1e4, shared * EARTH_RADIUS_M**2 / 1e4
