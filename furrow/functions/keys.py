"""Derived key expressions: content UUIDs, composite keys and child ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_uuid(*parts: str | Column, sep: str = "|") -> Column:
    """UUID-shaped id from SHA-256 of the parts joined by ``sep`` (null parts as '').

    The first 32 hex characters are written 8-4-4-4-12, so a replay of the
    same content gives the same id.
    """
    seed = F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
    digest = F.sha2(seed, 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def composite_key(*parts: str | Column, sep: str = "-", null_marker: str = "NULL") -> Column:
    """Parts joined by ``sep``, each null part written as ``null_marker``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit(null_marker)) for p in parts])


def child_id(parent_id: str | Column, table: str, position: str | Column | None = None) -> Column:
    """First 24 hex characters of SHA-1 over parent id, child table name and position."""
    pieces = [_col(parent_id), F.lit(table)]
    if position is not None:
        pieces.append(_col(position).cast("string"))
    return F.substring(F.sha1(F.concat(*pieces)), 1, 24)
