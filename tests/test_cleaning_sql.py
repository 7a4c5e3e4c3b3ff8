"""JSON cleaning queries and JSON curations equal their reference SQL, compared by parsed value."""

from __future__ import annotations

import pytest

from furrow.plans import cleaning, cleaning_sql, curation

from .conftest import assert_same, duck

CASES = [
    ("ensure_json", cleaning.ensure_json, cleaning_sql.ENSURE_JSON_SQL, ("soilResults_json",)),
    ("parse_json_or_keep", cleaning.parse_json_or_keep, cleaning_sql.PARSE_JSON_OR_KEEP_SQL, ("value_json",)),
    ("repair_literal_json", cleaning.repair_literal_json, cleaning_sql.REPAIR_LITERAL_JSON_SQL, ("soil_json", "rec_json")),
    ("default_masked_json", cleaning.default_masked_json, cleaning_sql.DEFAULT_MASKED_JSON_SQL, ()),
    ("curate_vegetation_index", curation.curate_vegetation_index, cleaning_sql.CURATED_VEGETATION_SQL, ("imageUrl",)),
    ("curate_soil_results", curation.curate_soil_results, cleaning_sql.CURATED_SOIL_SQL, ("soilResults", "recommendation")),
]


@pytest.mark.parametrize("name,query,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, query, sql, json_cols, folder):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), duck(root), sql, json_cols)
