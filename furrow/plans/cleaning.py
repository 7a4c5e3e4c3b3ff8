"""Column-cleaning reports: strict JSON, masked geometry and Python-literal repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import default_masked_json as masked_default
from ..functions.json import ensure_json_text, is_strict_json, repaired_json_text
from .common import table


def ensure_json(spark: SparkSession, root: str) -> DataFrame:
    """Soil result text as valid JSON: valid JSON kept, other text as a JSON string."""
    ev = table(spark, root, "analysis_events")
    return ev.select("eventId", F.col("data.soilResults").alias("soilResults"), ensure_json_text(F.col("data.soilResults")).alias("soilResults_json"))


def default_masked_json(spark: SparkSession, root: str) -> DataFrame:
    """Field geometry with null or masked text replaced by an empty JSON object."""
    ev = table(spark, root, "field_events")
    return ev.select("eventId", masked_default(F.col("data.feature")).alias("feature_out"))


def parse_json_or_keep(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation text as JSON: valid JSON as it is, other text as a JSON string."""
    ev = table(spark, root, "analysis_events")
    text = F.col("data.recommendation")
    return ev.select("eventId", is_strict_json(text).alias("is_json"), ensure_json_text(text).alias("value_json"))


def repair_literal_json(spark: SparkSession, root: str) -> DataFrame:
    """Python-literal result text repaired into JSON; null where it still does not parse."""
    ev = table(spark, root, "analysis_events")
    return ev.select(
        "eventId",
        repaired_json_text(F.col("data.soilResults"), booleans=True).alias("soil_json"),
        repaired_json_text(F.col("data.recommendation"), booleans=False).alias("rec_json"),
    )
