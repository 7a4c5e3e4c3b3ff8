"""Column functions on hand-made odd values: strict JSON, literal repair, tokens, flags, ids."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from furrow.functions.json import default_masked_json, ensure_json_text, is_strict_json, repaired_json_text, strict_json_variant
from furrow.functions.keys import child_id, composite_key, content_uuid
from furrow.functions.text import digit_flag_words, nullify_tokens, text_boolean
from furrow.functions.time import batch_id, event_time, landing_day


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def python_strict(text):
    if text is None:
        return None
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


ODD_TEXTS = ['{"a": 1}', "12 abc", '{"a":1}{"b":2}', "[1,2]", '"x"', "abc", " {\"a\": 1} ", "", "null", "1,2", "*****", "{'a': 1}", None, '  [true, {"k": null}]  ', "1],[2"]


def test_strict_json_agrees_with_a_strict_parser(spark):
    assert one_col(spark, ODD_TEXTS, is_strict_json) == [python_strict(t) for t in ODD_TEXTS]


def test_ensure_json_keeps_json_and_wraps_text(spark):
    out = one_col(spark, ODD_TEXTS, ensure_json_text)
    for text, got in zip(ODD_TEXTS, out):
        if text is None:
            assert got is None
        elif python_strict(text):
            assert json.loads(got) == json.loads(text)
        else:
            assert json.loads(got) == text


def test_json_keeps_numbers_and_names_as_written(spark):
    texts = ["1e400", "1" * 50, '{"a": 1, "a": 2}', "NaN", "-Infinity", "01", '{"a": .5}', ' [1] ', '["\\u00e9"]', "\n"]
    kept = ["1e400", "1" * 50, '{"a": 1, "a": 2}', '"NaN"', '"-Infinity"', '"01"', json.dumps('{"a": .5}'), "[1]", '["\\u00e9"]', '"\\n"']
    assert one_col(spark, texts, ensure_json_text) == kept


def test_strict_value_can_be_read_by_path(spark):
    read = lambda c: F.try_variant_get(strict_json_variant(c), "$.b", "double")
    assert one_col(spark, ['{"b": 2.5}', '{"b": 2.5} x', "{'b': 2.5}", None], read) == [2.5, None, None, None]


def test_literal_repair(spark):
    # Made-up result texts in the shape of Python literals.
    texts = ["\"{'pH': 7.1, 'K': None, 'ok': True}\"", "[{'p': 'N 30', 'split': False}]", "{'note': 'farmer's own'}", None, "plain"]
    soil = one_col(spark, texts, lambda c: repaired_json_text(c, booleans=True))
    rec = one_col(spark, texts, lambda c: repaired_json_text(c, booleans=False))
    assert json.loads(soil[0]) == {"pH": 7.1, "K": "N/A", "ok": True}
    assert json.loads(soil[1]) == [{"p": "N 30", "split": False}]
    assert soil[2] is None and soil[3] is None and soil[4] is None
    assert rec[1] is None


def test_masked_geometry(spark):
    assert one_col(spark, [None, "*****", "", "{bad", '{"a":1}'], default_masked_json) == ["{}", "{}", "", "{bad", '{"a":1}']


def test_tokens_and_flags(spark):
    values = ["@NULL@", "NULL", " NULL", "none", "N/A", "na", "", "x", None]
    assert one_col(spark, values, nullify_tokens) == [None, None, " NULL", "none", None, None, None, "x", None]
    assert one_col(spark, ["true", "FALSE", "1", " true", "yes", None], text_boolean) == [True, False, None, None, None, None]
    assert one_col(spark, ["0", "1", "true", None, "01"], digit_flag_words) == ["false", "true", "true", None, "01"]


def test_event_times(spark):
    values = [
        "2024-01-01T10:00:00.123Z", "2024-01-01T10:00:00Z", "Mon Jan 01 2024 01:00:00 GMT+0300 (Moscow Standard Time)",
        "Sun Dec 31 2023 23:30:00 GMT-0100 (Azores Standard Time)", "2024-01-01", "garbage", None,
        "2024-01-01T10:00:00+03", "2024-01-01T10:00:00.123+0330", "2024-01-01T10:00:00",
    ]
    assert one_col(spark, values, event_time) == [
        dt.datetime(2024, 1, 1, 10, 0, 0, 123000), dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2023, 12, 31, 22, 0),
        dt.datetime(2024, 1, 1, 0, 30), None, None, None, None, None, None,
    ]


def test_landing_day_and_commit(spark):
    paths = ["field/year=2024/month=03/day=07/field+0+1.avro", "odd/path.avro", None]
    assert one_col(spark, paths, landing_day) == ["2024-03-07", None, None]
    assert one_col(spark, paths, batch_id) == [20240307, None, None]


def test_derived_ids(spark):
    df = spark.createDataFrame([("p1", "a", None)], "p string, a string, b string")
    row = df.select(
        child_id(F.col("p"), "trial_farms").alias("farm"),
        child_id(F.col("p"), "trial_fields", F.lit(0)).alias("field0"),
        composite_key(F.col("a"), F.col("b"), F.lit("x")).alias("ck"),
        content_uuid(F.col("p"), F.col("b")).alias("u"),
    ).first()
    assert row.farm == hashlib.sha1(b"p1trial_farms").hexdigest()[:24]
    assert row.field0 == hashlib.sha1(b"p1trial_fields0").hexdigest()[:24]
    assert row.ck == "a-NULL-x"
    h = hashlib.sha256(b"p1|").hexdigest()
    assert row.u == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def test_rewriting_raw_files_keeps_fields_of_every_file(spark, tmp_path):
    """Made-up files of one topic, one of which has a field that the other lacks."""
    from furrow.sources.raw import rewrite_raw_files

    root, targets = f"{tmp_path}/raw", [("e1", "t/a.avro"), ("e2", "t/b.avro")]
    from furrow.sources.raw import AVRO, write_raw_files

    one = spark.createDataFrame([("e1", "x", "t/a.avro"), ("e3", "z", "t/a.avro")], "id string, name string, avroFilePath string")
    two = spark.createDataFrame([("e2", "y", 5, "t/b.avro")], "id string, name string, extra int, avroFilePath string")
    write_raw_files(spark, one, root, f"{tmp_path}/s1")
    write_raw_files(spark, two, root, f"{tmp_path}/s2")

    def mask(rows, listed):
        found = rows.join(listed, (rows["source_file"] == listed["source_file"]) & (rows["id"] == listed["_entity"]), "left").drop(listed["source_file"])
        return found.withColumn("name", F.when(F.col("_erase"), "*****").otherwise(F.col("name"))).drop("_entity", "_erase")

    rewrite_raw_files(spark, root, spark.createDataFrame(targets, "entity_id string, raw_file string"), mask, f"{tmp_path}/s3")
    after = spark.read.format(AVRO).schema("id string, name string, extra int").option("recursiveFileLookup", "true").load(root)
    assert sorted(map(tuple, after.collect()), key=str) == [("e1", "*****", None), ("e2", "*****", 5), ("e3", "z", None)]
