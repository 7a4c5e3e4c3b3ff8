"""Document normalisation: nested exports to relational tables.

A collection is read as nested rows (``$oid`` / ``$date`` wrappers, embedded
structs and arrays). Embedded children are lifted into their own tables
with ids derived from the parent id, id arrays become bridge tables, and the
main table keeps flat columns only. Every step is a projection or an
explode, so all tables of a collection come from one lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import child_id
from ..functions.text import NULL_TOKENS, digit_flag_words, nullify_tokens
from ..functions.time import iso_utc_time

OID = "$oid"
DATE = "$date"


def promote_object_id(docs: DataFrame, id_col: str = "Id") -> DataFrame:
    """Replace ``_id.$oid`` with a plain first column; no-op without ``_id``."""
    if "_id" not in docs.columns:
        return docs
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "_id"]
    return docs.select(F.col("_id").getField(OID).alias(id_col), *rest)


def _path(df: DataFrame, path: str) -> Column:
    parts = path.split(".")
    col = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        col = col.getField(p)
    return col


def map_columns(docs: DataFrame, mapping: dict, schema: T.StructType) -> DataFrame:
    """Project documents onto a fixed target layout.

    ``mapping`` maps each target column to a source path, a dict of member
    paths (a struct), or nothing (a typed null). A path ending in ``.$date``
    is read as a UTC timestamp; a path through an array yields an array.
    Scalars are cast to the target type.
    """
    cols = []
    for field in schema.fields:
        source = mapping.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(source, dict):
            members = [_path(docs, p).alias(n) for n, p in source.items()]
            cols.append(F.struct(*members).cast(field.dataType).alias(field.name))
        elif source.endswith("." + DATE):
            cols.append(iso_utc_time(_path(docs, source)).alias(field.name))
        else:
            cols.append(_path(docs, source).cast(field.dataType).alias(field.name))
    return docs.select(*cols)


def nullify_sentinels(docs: DataFrame, cols: list[str], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Exact missing-value tokens become null in the named text columns."""
    return docs.select(*[nullify_tokens(F.col(c), tokens).alias(c) if c in cols else F.col(f"`{c}`") for c in docs.columns])


def normalize_digit_flags(docs: DataFrame, cols: list[str]) -> DataFrame:
    """``0`` / ``1`` become ``false`` / ``true`` in the named text columns."""
    return docs.select(*[digit_flag_words(F.col(c)).alias(c) if c in cols else F.col(f"`{c}`") for c in docs.columns])


def nested_to_json(docs: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Struct, array and map columns (all, or the named ones) as JSON text."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    chosen = cols if cols is not None else [f.name for f in docs.schema.fields if isinstance(f.dataType, nested)]
    return docs.select(*[F.to_json(F.col(f"`{c}`")).alias(c) if c in chosen else F.col(f"`{c}`") for c in docs.columns])


@dataclass(frozen=True)
class ChildSpec:
    """An embedded child lifted into its own table.

    ``path`` is the struct or array column; ``table`` names the child table
    (and seeds its derived id); ``columns`` maps output names to member
    paths; ``clean`` lists members whose missing-value tokens become null;
    ``json`` lists members written as JSON text with every key present (a
    null member is written as null). ``id_path`` is the member that holds the
    child's own id; without it the id is hashed from the parent's.
    """

    path: str
    table: str
    columns: tuple[tuple[str, str], ...]
    clean: tuple[str, ...] = ()
    json: tuple[str, ...] = ()
    children: tuple["ChildSpec", ...] = ()
    id_column: str | None = None
    id_path: str | None = None

    @property
    def parent_key(self) -> str:
        """Column added to the parent for a struct child (``farm`` -> ``farmId``)."""
        return self.id_column or f"{self.path.split('.')[-1]}Id"


def _member(item: Column, path: str) -> Column:
    col = item
    for p in path.split("."):
        col = col.getField(p)
    return col


def _child_key(item: Column, spec: ChildSpec, parent: str, *position: Column) -> Column:
    return _member(item, spec.id_path) if spec.id_path else child_id(F.col(parent), spec.table, *position)


def _child_columns(item: Column, spec: ChildSpec) -> list[Column]:
    out = []
    for name, path in spec.columns:
        col = _member(item, path)
        if path.endswith("." + DATE):
            col = iso_utc_time(col)
        if name in spec.json:
            col = F.to_json(col, {"ignoreNullFields": "false"})
        if name in spec.clean:
            col = nullify_tokens(col)
        out.append(col.alias(name))
    return out


def extract_child_struct(docs: DataFrame, spec: ChildSpec, parent_id: str = "Id") -> DataFrame:
    """One child row per document, also for a null struct."""
    item = F.col(spec.path)
    return docs.select(
        _child_key(item, spec, parent_id).alias("Id"),
        F.col(parent_id).alias("parentId"),
        *_child_columns(item, spec),
    )


def extract_child_array(docs: DataFrame, spec: ChildSpec, parent_id: str = "Id") -> DataFrame:
    """One child row per array element (null or empty arrays give none); a hashed id includes the position."""
    exploded = docs.select(F.col(parent_id).alias("parentId"), F.posexplode(F.col(spec.path)).alias("position", "_item"))
    return exploded.select(
        _child_key(F.col("_item"), spec, "parentId", F.col("position")).alias("Id"),
        "parentId",
        F.col("position").cast("int").alias("position"),
        *_child_columns(F.col("_item"), spec),
    )


def extract_links(docs: DataFrame, source_id: str, array: str, kind: str, member: str | None = OID) -> DataFrame:
    """Bridge rows (source id, kind, target id) from an id array or a single id; one row per distinct pair.

    Ids may be strings or ``{$oid}`` structs; null ones give no row.
    """
    kept = docs.schema[array].dataType
    is_array = isinstance(kept, T.ArrayType)
    element = kept.elementType if is_array else kept
    exploded = docs.select(F.col(source_id).alias("trialId"), F.explode(F.col(array) if is_array else F.array(F.col(array))).alias("_e"))
    target = F.col("_e").getField(member) if isinstance(element, T.StructType) and member else F.col("_e")
    if not isinstance(element, (T.StructType, T.StringType)):
        raise TypeError(f"{array} holds {element.simpleString()}, not ids")
    return exploded.select("trialId", F.lit(kind).alias("kind"), target.alias("targetId")).filter(
        F.col("targetId").isNotNull()
    ).distinct()


def attach_parent_keys(children: DataFrame, bridge: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Children with the ids of every parent listing them (left join: orphans get null)."""
    return children.join(bridge, on=child_key, how="left").select(child_key, parent_key)


@dataclass(frozen=True)
class CollectionSpec:
    """How one collection becomes relational tables.

    ``children`` are embedded structs or arrays lifted into tables (which may
    have children of their own); ``links`` are (id array column, bridge kind)
    pairs; ``clean`` lists text columns whose missing-value tokens become null.
    The main table keeps the remaining columns: ``$oid`` / ``$date`` wrappers
    unwrapped, other nested values as JSON text, and one id column per struct
    child.
    """

    name: str
    children: tuple[ChildSpec, ...] = ()
    links: tuple[tuple[str, str], ...] = ()
    clean: tuple[str, ...] = ()


def _unwrap(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StructType) and [f.name for f in dtype.fields] == [OID]:
        return F.col(f"`{name}`").getField(OID).alias(name)
    if isinstance(dtype, T.StructType) and [f.name for f in dtype.fields] == [DATE]:
        return iso_utc_time(F.col(f"`{name}`").getField(DATE)).alias(name)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(f"`{name}`")).alias(name)
    return F.col(f"`{name}`")


def _lift(parent: DataFrame, child: ChildSpec, tables: dict[str, DataFrame], parent_id: str = "Id") -> None:
    is_array = isinstance(_resolve_type(parent, child.path), T.ArrayType)
    item = "_item"
    if is_array:
        exploded = parent.select(F.col(parent_id).alias("parentId"), F.posexplode(F.col(child.path)).alias("position", item))
        rows = exploded.select(
            _child_key(F.col(item), child, "parentId", F.col("position")).alias("Id"),
            "parentId",
            F.col("position").cast("int").alias("position"),
            *_child_columns(F.col(item), child),
            F.col(item),
        )
    else:
        rows = parent.select(
            _child_key(F.col(child.path), child, parent_id).alias("Id"),
            F.col(parent_id).alias("parentId"),
            *_child_columns(F.col(child.path), child),
            F.col(child.path).alias(item),
        )
    tables[child.table] = rows.drop(item)
    for grandchild in child.children:
        _lift(rows, ChildSpec(**{**grandchild.__dict__, "path": f"{item}.{grandchild.path}"}), tables)


def _resolve_type(df: DataFrame, path: str) -> T.DataType:
    dtype: T.DataType = df.schema
    for part in path.split("."):
        dtype = dtype[part].dataType if isinstance(dtype, T.StructType) else dtype
    return dtype


def normalize_collection(docs: DataFrame, spec: CollectionSpec) -> dict[str, DataFrame]:
    """All tables of one collection: the main table, child tables and bridge tables.

    Tables are named ``spec.name`` (main), each child's ``table`` and
    ``<spec.name>_<kind>`` for bridges; all come from one lazy plan over ``docs``.
    """
    with_id = promote_object_id(docs)
    moved = {c.path for c in spec.children} | {a for a, _ in spec.links}
    struct_children = [c for c in spec.children if not isinstance(_resolve_type(with_id, c.path), T.ArrayType)]
    keys = with_id.select(*with_id.columns, *[_child_key(F.col(c.path), c, "Id").alias(c.parent_key) for c in struct_children])
    main = keys.select(*[_unwrap(with_id, c) for c in with_id.columns if c not in moved], *[c.parent_key for c in struct_children])
    tables = {spec.name: nullify_sentinels(main, list(spec.clean))}
    for child in spec.children:
        _lift(with_id, child, tables)
    for array, kind in spec.links:
        tables[f"{spec.name}_{kind}"] = extract_links(with_id, "Id", array, kind)
    return tables
