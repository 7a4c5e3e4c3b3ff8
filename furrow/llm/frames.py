"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import checkpoint_root


def fresh_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, with underscores added where ``df`` already uses them."""
    taken, names = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"{name}_"
        taken.add(name.lower())
        names.append(name)
    return names


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The rows then survive lost executors, and later steps don't repeat the
    work before them.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(text: str) -> Column:
    """UTF-8 length of a text column; null counts as no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
