"""Reference SQL (DuckDB dialect) for :mod:`furrow.plans.cleaning` and the JSON curations.

JSON results are compared by parsed value, so key order and number spelling
may differ from Spark's output.
"""

from __future__ import annotations

from .. import feeds
from .conformed_sql import feed_state_sql


def ensure_json_sql(col: str) -> str:
    """Valid JSON (whole text, white space around allowed) as JSON text, else a JSON string."""
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN json_valid(trim({col})) AND trim({col}) <> '' THEN json(trim({col})) ELSE to_json({col}) END"


def repair_sql(col: str, booleans: bool) -> str:
    """Strip one outer double quote each side, None -> "N/A", ' -> \", optionally True/False lowered."""
    text = f"regexp_replace(regexp_replace({col}, '^\"', ''), '\"$', '')"
    text = f"replace(replace({text}, 'None', '\"N/A\"'), '''', '\"')"
    if booleans:
        text = f"replace(replace({text}, 'True', 'true'), 'False', 'false')"
    return f"CASE WHEN json_valid(trim({text})) AND trim({text}) <> '' THEN json(trim({text})) END"


ENSURE_JSON_SQL = f"""
SELECT eventId, data.soilResults AS soilResults, {ensure_json_sql('data.soilResults')} AS soilResults_json FROM analysis_events
"""

PARSE_JSON_OR_KEEP_SQL = f"""
SELECT eventId,
       CASE WHEN data.recommendation IS NULL THEN NULL ELSE json_valid(trim(data.recommendation)) AND trim(data.recommendation) <> '' END AS is_json,
       {ensure_json_sql('data.recommendation')} AS value_json
FROM analysis_events
"""

REPAIR_LITERAL_JSON_SQL = f"""
SELECT eventId, {repair_sql('data.soilResults', True)} AS soil_json, {repair_sql('data.recommendation', False)} AS rec_json FROM analysis_events
"""

DEFAULT_MASKED_JSON_SQL = """
SELECT eventId, CASE WHEN data.feature IS NULL OR data.feature = '*****' THEN '{}' ELSE data.feature END AS feature_out FROM field_events
"""

CURATED_VEGETATION_SQL = f"""
SELECT * EXCLUDE (avroFilePath, is_deleted) REPLACE ({ensure_json_sql('imageUrl')} AS imageUrl)
FROM ({feed_state_sql(feeds.VEGETATION_INDEX, "analysis_events")}) s
"""

CURATED_SOIL_SQL = f"""
SELECT * EXCLUDE (avroFilePath, is_deleted) REPLACE ({ensure_json_sql('soilResults')} AS soilResults, {ensure_json_sql('recommendation')} AS recommendation)
FROM ({feed_state_sql(feeds.SOIL_RESULTS, "analysis_events")}) s
"""
