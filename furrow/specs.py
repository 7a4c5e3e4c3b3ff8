"""Declarative descriptions of feeds and their fields.

A feed says where its record key sits, which event types mean insert, update
and delete, and which payload paths become which output columns. Operators
read these frozen dataclasses; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ENVELOPE_OUTPUT = ("dateTimeOccurred", "eventSource", "eventType", "eventId", "created_at", "avroFilePath", "is_deleted")


@dataclass(frozen=True)
class FieldSpec:
    """One declared field: a dotted source path and its output column.

    ``path`` starting with ``data.`` is a payload path; anything else is an
    envelope column. ``fallbacks`` are paths tried in order when the primary
    path is null. ``members`` lists the declared members of an array of
    structs as ``(name, type)`` pairs; undeclared members are dropped.
    """

    path: str
    dtype: str = "string"
    name: str | None = None
    prefix: str = ""
    pii: bool = False
    fallbacks: tuple[str, ...] = ()
    members: tuple[tuple[str, str], ...] | None = None
    raw_type: str | None = None

    @property
    def column(self) -> str:
        return self.name or (self.prefix + self.path.split(".")[-1])

    @property
    def source_type(self) -> str:
        return self.raw_type or self.dtype


@dataclass(frozen=True)
class FeedSpec:
    """A change feed: key, operation types and declared fields in output order."""

    name: str
    entity: str
    key_path: str
    inserts: tuple[str, ...]
    updates: tuple[str, ...] = ()
    deletes: tuple[str, ...] = ()
    fields: tuple[FieldSpec, ...] = ()
    path_prefix: str | None = None
    time_path: str = "dateTimeOccurred"
    extra_raw: tuple[FieldSpec, ...] = field(default=())

    @property
    def key(self) -> str:
        for f in self.fields:
            if f.path == self.key_path:
                return f.column
        return self.key_path.split(".")[-1]

    @property
    def upserts(self) -> tuple[str, ...]:
        return self.inserts + self.updates

    @property
    def pii_columns(self) -> tuple[str, ...]:
        return tuple(f.column for f in self.fields if f.pii)

    @property
    def payload_columns(self) -> tuple[str, ...]:
        return tuple(f.column for f in self.fields)

    @property
    def output_columns(self) -> tuple[str, ...]:
        cols = list(self.payload_columns)
        for c in ENVELOPE_OUTPUT:
            if c not in cols:
                cols.append(c)
        return tuple(cols)


def _insert_path(tree: dict, parts: list[str], dtype: str) -> None:
    head, rest = parts[0], parts[1:]
    if not rest:
        tree.setdefault(head, dtype)
        return
    sub = tree.setdefault(head, {})
    if isinstance(sub, dict):
        _insert_path(sub, rest, dtype)


def _to_struct(tree: dict) -> T.StructType:
    fields = []
    for name, value in tree.items():
        dt = _to_struct(value) if isinstance(value, dict) else T._parse_datatype_string(value)
        fields.append(T.StructField(name, dt, True))
    return T.StructType(fields)


def raw_schema(feed: FeedSpec) -> T.StructType:
    """The declared read schema of a feed's raw files: only the declared paths."""
    tree: dict = {}
    envelope = ["dateTimeOccurred", "data", "eventSource", "eventType", "eventId"]
    for name in envelope:
        if name != "data":
            tree[name] = "string"
        else:
            tree["data"] = {}
    for f in feed.fields + feed.extra_raw:
        if f.members is not None:
            members = ",".join(f"{n}:{t}" for n, t in f.members)
            _insert_path(tree, f.path.split("."), f.raw_type or f"array<struct<{members}>>")
        else:
            _insert_path(tree, f.path.split("."), f.source_type)
        for fb in f.fallbacks:
            _insert_path(tree, fb.split("."), f.source_type)
    tree["avroFilePath"] = "string"
    return _to_struct(tree)
