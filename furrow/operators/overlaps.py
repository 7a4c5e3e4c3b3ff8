"""How much of each mapped shape also lies inside other shapes.

Shapes are cut into square map cells, and cells are compared on their own, so no two shapes meet outside the
cells they share. Three rules keep every task small however crowded a place is:

- Equal boundaries travel as one shape with a number of copies.
- A cell that two shapes fill is overlapped everywhere; its pieces need no comparison.
- A cell whose other pieces have too many edges is cut into smaller ones, until they are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.polygons import cells_of, measure, ragged, read_boundary

#: Degrees; a power of two, so that cell borders are exact numbers.
CELL = 1 / 32
#: Each level cuts a cell into this many columns and rows.
FINER = 4
#: At this level a cell is about 5 cm wide.
DEEPEST = 8
MOST_EDGES = 1 << 13
CELL_KEY = ["level", "column", "row"]
PIECES = "shape binary, copies long, level int, column long, row long, fills boolean, size long, hectares double, edges array<double>"


def _pieces(shapes: Iterator[tuple[bytes, int, np.ndarray]], level: int) -> Iterator[pa.RecordBatch]:
    """One row for each cell of each shape, in small batches."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.list_(pa.float64())]
    rows, held = [], 0
    for shape, copies, edges in shapes:
        for column, row, part, fills in cells_of(edges, CELL / FINER**level):
            area = measure(part, np.zeros(len(part), np.int64), np.ones(1))[0][0]
            rows.append((shape, copies, level, column, row, fills, len(part), area, part.ravel()))
            held += len(part) + 10
            if held > 1 << 16:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _cut_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def shapes():
        for batch in batches:
            for shape, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (edges := read_boundary(text)) is not None:
                    yield shape, copies, edges

    return _pieces(shapes(), 0)


def _cut_pieces(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    def shapes():
        for batch in batches:
            for shape, copies, edges in zip(*(batch.column(c) for c in ("shape", "copies", "edges"))):
                yield shape.as_py(), copies.as_py(), edges.values.to_numpy().reshape(-1, 4)

    return _pieces(shapes(), level)


def _compare(cell: pa.Table) -> pa.Table:
    """Overlapped hectares of each piece in one cell."""
    edges = cell["edges"].combine_chunks()
    owner, _ = ragged(edges.value_lengths().to_numpy() // 4)
    shared = measure(edges.flatten().to_numpy().reshape(-1, 4), owner, cell["copies"].to_numpy())[1]
    return pa.table({"shape": cell["shape"], "shared": pa.array(shared)})


def cut_into_cells(boundaries: DataFrame, folder: str, most_edges: int = MOST_EDGES) -> DataFrame:
    """Pieces of all ``boundaries`` (``shape``, ``copies``, ``boundary``) by cell, with ``filled``, the shapes that fill the cell, and ``others``, its other pieces.

    Every level is written below ``folder`` before the next one reads it.
    """
    spark, done = boundaries.sparkSession, []
    pieces = boundaries.select("shape", "copies", "boundary").mapInArrow(_cut_boundaries, PIECES)
    for level in range(DEEPEST + 1):
        path = f"{folder}/cells-{level}"
        pieces.write.parquet(path)
        pieces = spark.read.schema(PIECES).parquet(path)
        cells = pieces.groupBy(CELL_KEY).agg(
            F.sum(F.when(F.col("fills"), F.col("copies")).otherwise(0)).alias("filled"), F.count("*").alias("pieces"), F.sum("size").alias("edges_in_cell")
        )
        known = pieces.join(cells, CELL_KEY)
        crowded = (F.col("edges_in_cell") > most_edges) & (F.col("filled") < 2) & (F.col("pieces") > 1)
        if level == DEEPEST or cells.filter(crowded).isEmpty():
            done.append(known)
            break
        done.append(known.filter(~crowded))
        pieces = known.filter(crowded).select(pieces.columns).mapInArrow(partial(_cut_pieces, level=level + 1), PIECES)
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def measure_overlaps(fields: DataFrame, folder: str, key: str = "fieldId", boundary: str = "feature", most_edges: int = MOST_EDGES) -> DataFrame:
    """``key``, ``hectares`` inside its boundary and ``overlap_hectares`` that also lie inside another row's boundary.

    Boundaries are GeoJSON Polygons or MultiPolygons in degrees, bare or in a Feature, on a sphere. Rows without one give no row
    and overlap nothing. Ground under several others counts once. ``folder`` takes intermediate tables.
    """
    hashed = fields.select(key, F.col(boundary).alias("boundary")).filter("boundary is not null").withColumn("shape", F.unhex(F.md5("boundary")))
    pieces = cut_into_cells(hashed.groupBy("shape").agg(F.count("*").alias("copies"), F.any_value("boundary").alias("boundary")), folder, most_edges)
    compare = (F.col("filled") < 2) & (F.col("pieces") > 1)
    everywhere = (F.col("filled") > 1) | (F.col("copies") > 1)
    settled = pieces.select("shape", "hectares", F.when(~compare & everywhere, F.col("hectares")).otherwise(0.0).alias("shared"))
    compared = pieces.filter(compare).select(*CELL_KEY, "shape", "copies", "edges").groupBy(CELL_KEY).applyInArrow(_compare, "shape binary, shared double")
    sums = settled.unionByName(compared.withColumn("hectares", F.lit(0.0))).groupBy("shape").agg(F.sum("hectares").alias("hectares"), F.sum("shared").alias("shared"))
    overlap = F.round(F.greatest(F.least("shared", "hectares"), F.lit(0.0)), 9)  # neighbours that only touch differ by rounding errors
    return hashed.join(sums, "shape").select(key, "hectares", overlap.alias("overlap_hectares"))
