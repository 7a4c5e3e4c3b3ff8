"""Envelope operators: flatten, type, classify and key-check raw change events.

Every operator is one ``select`` or ``filter`` of column expressions, so a
whole conform step compiles into a single whole-stage-codegen span and
Catalyst prunes unused payload paths down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank_key
from ..functions.time import event_time, utc_date_text
from ..specs import FeedSpec, FieldSpec

OP_INSERT, OP_UPDATE, OP_DELETE = "insert", "update", "delete"


def _field_type(schema: T.DataType, parts: list[str]) -> T.DataType | None:
    current = schema
    for part in parts:
        if not isinstance(current, T.StructType):
            return None
        match = [f for f in current.fields if f.name == part]
        if not match:
            return None
        current = match[0].dataType
    return current


def path_column(df: DataFrame, path: str, dtype: str | None = None) -> Column:
    """The column at a dotted path, or a typed null when the path is absent."""
    parts = path.split(".")
    found = _field_type(df.schema, parts)
    if found is None:
        return F.lit(None).cast(dtype or "string")
    col = F.col(parts[0])
    for part in parts[1:]:
        col = col.getField(part)
    return col


def conform_array(df: DataFrame, spec: FieldSpec) -> Column:
    """Array elements reshaped to the declared members, in element order.

    Undeclared members are dropped, absent members are typed nulls, a null
    element stays null and struct-valued members become JSON text.
    """
    parts = spec.path.split(".")
    found = _field_type(df.schema, parts)
    target = f"array<struct<{','.join(f'{n}:{t}' for n, t in spec.members)}>>"
    if found is None:
        return F.lit(None).cast(target)
    element = found.elementType if isinstance(found, T.ArrayType) else None
    present = {f.name: f.dataType for f in element.fields} if isinstance(element, T.StructType) else {}

    def reshape(x: Column) -> Column:
        members = []
        for name, dtype in spec.members:
            if name not in present:
                members.append(F.lit(None).cast(dtype).alias(name))
            elif isinstance(present[name], (T.StructType, T.MapType, T.ArrayType)) and dtype == "string":
                members.append(F.to_json(x.getField(name)).alias(name))
            else:
                members.append(x.getField(name).cast(dtype).alias(name))
        return F.when(x.isNotNull(), F.struct(*members))

    return F.transform(path_column(df, spec.path), reshape).cast(target)


def flatten_envelope(events: DataFrame, fields: tuple[FieldSpec, ...] | list[FieldSpec]) -> DataFrame:
    """Declared paths as flat, prefixed columns in declared order; values as they are.

    A missing path or a null ancestor gives null, and undeclared fields are
    dropped. Types are not converted here; see :func:`coerce_types`.
    """
    cols = []
    for spec in fields:
        col = path_column(events, spec.path, spec.source_type)
        for fb in spec.fallbacks:
            col = F.coalesce(col, path_column(events, fb, spec.source_type))
        cols.append(col.alias(spec.column))
    return events.select(*cols)


def coerce_column(col: Column, dtype: str) -> Column:
    """Cast to the declared type; NaN becomes null for floating types."""
    if dtype in ("double", "float"):
        cast = col.cast(dtype)
        return F.when(~F.isnan(cast), cast)
    return col.cast(dtype)


def coerce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to their declared types, NaN to null; others unchanged."""
    return df.select(*[coerce_column(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def merge_fallback(events: DataFrame, primary: str, fallbacks: tuple[str, ...], name: str) -> Column:
    """The primary path, or the first non-null fallback when it is null."""
    return F.coalesce(path_column(events, primary), *[path_column(events, fb) for fb in fallbacks]).alias(name)


def operation(event_type: Column, feed: FeedSpec) -> Column:
    """insert / update / delete by exact event type; null for unlisted types."""
    op = F.lit(None).cast("string")
    expr = None
    for types, label in ((feed.inserts, OP_INSERT), (feed.updates, OP_UPDATE), (feed.deletes, OP_DELETE)):
        if types:
            cond = event_type.isin(*types)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return op if expr is None else expr


def classify_events(df: DataFrame, feed: FeedSpec, event_type_col: str = "eventType") -> DataFrame:
    """Label rows by operation and drop rows of unlisted (or differently cased) types."""
    labelled = df.withColumn("operation", operation(F.col(event_type_col), feed))
    return labelled.filter(F.col("operation").isNotNull())


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or exactly empty; white-space keys are kept."""
    return df.filter(~is_blank_key(F.col(key)))


def feed_rows(raw: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows of the raw table that belong to the feed (mixed feeds by folder)."""
    if feed.path_prefix:
        return raw.filter(F.col("avroFilePath").startswith(feed.path_prefix))
    return raw


def conform_feed(raw: DataFrame, feed: FeedSpec, keep_blank_keys: bool = False) -> DataFrame:
    """Flatten, type and classify a feed's raw events.

    Output: the feed's payload columns (typed, NaN as null), the envelope
    (``dateTimeOccurred`` parsed to a UTC timestamp), ``created_at`` as the
    UTC day of the event, ``avroFilePath``, and ``operation``. Rows of
    unlisted types are dropped; so are blank keys unless ``keep_blank_keys``.
    """
    events = feed_rows(raw, feed)
    payload = []
    for spec in feed.fields:
        if spec.members is not None:
            col = conform_array(events, spec)
        else:
            col = path_column(events, spec.path, spec.source_type)
            for fb in spec.fallbacks:
                col = F.coalesce(col, path_column(events, fb, spec.source_type))
            col = coerce_column(col, spec.dtype)
        payload.append(col.alias(spec.column))
    ts = event_time(F.col(feed.time_path))
    envelope = [
        ts.alias("dateTimeOccurred"),
        F.col("eventSource"),
        F.col("eventType"),
        F.col("eventId"),
        utc_date_text(ts).alias("created_at"),
        F.col("avroFilePath"),
    ]
    names = set(feed.payload_columns)
    envelope = [c for c, n in zip(envelope, ["dateTimeOccurred", "eventSource", "eventType", "eventId", "created_at", "avroFilePath"]) if n not in names]
    conformed = events.select(*payload, *envelope, operation(F.col("eventType"), feed).alias("operation"))
    conformed = conformed.filter(F.col("operation").isNotNull())
    if not keep_blank_keys:
        conformed = drop_blank_keys(conformed, feed.key)
    return conformed
