"""Warehouse reports and account views over the conformed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import feeds
from ..functions.json import strict_json_variant
from ..functions.text import text_boolean
from ..functions.time import batch_id as commit_of
from ..functions.time import event_time
from ..operators import curate as presets
from ..operators.curate import curate
from ..operators.envelope import conform_feed
from ..operators.marts import area_movement as movement
from ..operators.marts import daily_activity, duplicate_geometry_flags, history_versions, kpi_long, recency_flags
from ..operators.overlaps import measure_overlaps
from ..operators.snapshots import active_spans, crop_area, month_span, monthly_crops, monthly_fields, monthly_versions
from ..operators.reconcile import reconcile_three_sources, reconcile_two_sources, typed_view
from ..operators.warehouse import backfill_from_lookup, operation_counts as count_operations
from ..session import run_folder
from ..sources import history, warehouse
from ..sources.accounts import poll_changes
from .common import RUN_ID, table
from .conformed import feed_raw, feed_state

# Denormalised farms ----------------------------------------------------------


def join_farm_owner(spark: SparkSession, root: str) -> DataFrame:
    """Conformed farms with their owning user's name, client and onboarding flag."""
    farms = feed_state(spark, root, feeds.FARMS)
    users = feed_state(spark, root, feeds.USERS).select(
        F.col("id").alias("userId"), "userName", "clientCode", "onboarded"
    )
    return farms.join(users, on="userId", how="inner").select(*farms.columns, "userName", "clientCode", "onboarded")


def migrate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Curated users rewritten to the new layout: renamed, added and dropped columns."""
    users = curate(feed_state(spark, root, feeds.USERS), presets.USERS)
    return migrate_layout(
        users,
        target=(
            ("userId", "string"), ("displayName", "string"), ("onboarded", "boolean"), ("clientCode", "string"),
            ("countryCode", "string"), ("dateTimeOccurred", "timestamp"), ("eventType", "string"),
            ("eventId", "string"), ("created_at", "string"),
        ),
        renames={"userName": "displayName"},
    )


def migrate_layout(df: DataFrame, target: tuple[tuple[str, str], ...], renames: dict[str, str]) -> DataFrame:
    """Rewrite a table into a new layout by column name.

    Target columns fed by a renamed or same-named source column keep their
    values (cast to the target type); new columns are typed nulls; source
    columns not in the target are dropped.
    """
    source_for = {new: old for old, new in renames.items()}
    cols = []
    for name, dtype in target:
        src = source_for.get(name, name)
        cols.append((F.col(src).cast(dtype) if src in df.columns else F.lit(None).cast(dtype)).alias(name))
    return df.select(*cols)


def correct_success_flag(spark: SparkSession, root: str) -> DataFrame:
    """Vegetation-index results whose success flag is corrected by the message."""
    state = feed_state(spark, root, feeds.VEGETATION_INDEX)
    return state.select("eventId", corrected_success("success", "message").alias("success"), "message")


def corrected_success(flag: str, message: str):
    """A true flag becomes false when the message is set and not exactly 'None'."""
    bad = F.col(message).isNotNull() & (F.col(message) != "None")
    return F.when(F.col(flag) & bad, F.lit(False)).otherwise(F.col(flag))


def operation_counts(spark: SparkSession, root: str, job: str = "field-ingest", run_id: str = RUN_ID) -> DataFrame:
    """Classified field events per (operation, raw file), counted before any key check."""
    return count_operations(feed_raw(spark, root, feeds.FIELDS), feeds.FIELDS, job, run_id)


def backfill_boundary_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fields whose missing boundary id is taken from the best candidate scoring >= 0.7."""
    fields = feed_state(spark, root, feeds.FIELDS).select("fieldId", "boundaryId")
    lookup = table(spark, root, "boundary_matches")
    return backfill_from_lookup(fields, lookup)


# Activity marts ---------------------------------------------------------------


def _activity_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in ("field_events", "farm_events"):
        ev = table(spark, root, name).select(
            F.col("data.userId").alias("userId"), event_time("dateTimeOccurred").alias("event_time"), "eventType",
            "avroFilePath", "eventId",
        )
        parts.append(ev.filter(F.col("userId").isNotNull() & F.col("event_time").isNotNull()).dropDuplicates(["avroFilePath", "eventId"]))
    return parts[0].unionByName(parts[1])


def daily_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Field and farm events per user, UTC day and event type."""
    return daily_activity(_activity_rows(spark, root))


def activity_recency_flags(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Each user's last field or farm activity and 12- and 36-month activity flags."""
    return recency_flags(_activity_rows(spark, root), as_of)


def duplicate_boundary_flags(spark: SparkSession, root: str) -> DataFrame:
    """Live fields whose geometry text equals another live field's."""
    return duplicate_geometry_flags(feed_state(spark, root, feeds.FIELDS))


def field_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Hectares of each live field's boundary, and of its part inside other fields' boundaries."""
    fields = feed_state(spark, root, feeds.FIELDS).filter("not is_deleted")
    return measure_overlaps(fields, run_folder(spark, "field-overlaps"))


def _field_versions(spark: SparkSession, root: str) -> DataFrame:
    conformed = conform_feed(feed_raw(spark, root, feeds.FIELDS), feeds.FIELDS)
    return history_versions(conformed, "fieldId", keep=("fieldName", "farmId", "fieldSize", "countryId"))


def field_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each field with valid_from / valid_to."""
    return _field_versions(spark, root).drop("countryId")


def area_movement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly field area per country with the area that arrived and left since the last month."""
    return movement(_field_versions(spark, root), "fieldId", "fieldSize", "countryId").withColumnRenamed("grp", "countryId")


def _monthly_fields(spark: SparkSession, root: str) -> DataFrame:
    fields, seasons = (conform_feed(feed_raw(spark, root, feed), feed) for feed in (feeds.FIELDS, feeds.SEASONS))
    span = month_span(fields) or (1, 0)  # without a dated event no month is reported
    return monthly_fields(
        monthly_versions(fields, feeds.FIELDS, span, ("userId", "countryId", "fieldSize", "fieldSizeUOMId", "feature")),
        monthly_crops(monthly_versions(seasons, feeds.SEASONS, span, ("fieldId", "startDate", "cropType"))),
        active_spans(_activity_rows(spark, root)),
    )


def monthly_crop_area(spark: SparkSession, root: str) -> DataFrame:
    """Fields and hectares by month start, country and crop, with those that have a boundary and an active user."""
    return crop_area(_monthly_fields(spark, root))


def kpi_long_format(spark: SparkSession, root: str) -> DataFrame:
    """Per-field agronomic KPIs as long (field, kpi, value) rows.

    Vegetation-index results give mean index, cloud cover and requested
    area; soil analyses give pH and phosphorus from their result JSON.
    """
    veg = feed_state(spark, root, feeds.VEGETATION_INDEX)
    veg_long = kpi_long(
        veg.select("fieldId", "seasonId", "eventId", "dateTimeOccurred", "meanValue", "cloudCoverage", "area"),
        ["fieldId", "seasonId", "eventId", "dateTimeOccurred"],
        {"ndvi_mean": F.col("meanValue"), "cloud_coverage": F.col("cloudCoverage"), "requested_area": F.col("area")},
    )
    soil = curate(feed_state(spark, root, feeds.SOIL_RESULTS), presets.SOIL_RESULTS)
    parsed = strict_json_variant(F.col("soilResults"))
    soil_long = kpi_long(
        soil.select("fieldId", "seasonId", "eventId", "dateTimeOccurred", parsed.alias("_v")),
        ["fieldId", "seasonId", "eventId", "dateTimeOccurred"],
        {
            "soil_ph": F.try_variant_get(F.col("_v"), "$.pH", "double"),
            "soil_p_value": F.try_variant_get(F.col("_v"), "$.P.value", "double"),
        },
    )
    return veg_long.unionByName(soil_long).filter(F.col("fieldId").isNotNull())


# Accounts ---------------------------------------------------------------------


def reconcile_accounts_two_sources(spark: SparkSession, root: str) -> DataFrame:
    """One row per account from legacy and current sources, newer winning, current on ties."""
    return reconcile_two_sources(table(spark, root, "legacy_accounts"), table(spark, root, "current_accounts"))


def reconcile_accounts_three_sources(spark: SparkSession, root: str) -> DataFrame:
    """Legacy, current and profile sources merged with per-column survivorship."""
    return reconcile_three_sources(
        table(spark, root, "legacy_accounts"), table(spark, root, "current_accounts"), table(spark, root, "account_profiles")
    )


def typed_account_view(spark: SparkSession, root: str) -> DataFrame:
    """Current account landing columns under warehouse names and types."""
    return typed_view(
        table(spark, root, "current_accounts"),
        [
            ("id", "id", "string"), ("created_timestamp", "created", "timestamp"), ("updated_timestamp", "updated", "timestamp"),
            ("user_email", "user_email", "string"), ("name", "name", "string"), ("role", "role", "string"),
            ("updated_by", "last_updated_by", "string"), ("country_code", "country_code", "string"),
            ("farms_mapped", "farms_mapped", "flag"), ("marketing_consent", "marketing_consent", "flag"),
        ],
        {"source_system": "current"},
    )


def normalize_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Legacy account text flags as booleans (true / false in any case, else null)."""
    legacy = table(spark, root, "legacy_accounts")
    return legacy.select("id", text_boolean("farms_mapped").alias("farms_mapped"), text_boolean("marketing_consent").alias("marketing_consent"))


def poll_account_changes(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Account profiles changed after the last mark, with the next mark stored."""
    folder = run_folder(spark, "poll")
    return poll_changes(table(spark, root, "account_profiles"), ["updated_at", "created_at"], since, f"{folder}/changed", f"{folder}/marks")


def query_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per country and role, computed by SQL inside the warehouse."""
    folder = run_folder(spark, "warehouse-query")
    name = f"wh_{folder.rsplit('-', 1)[-1]}.current_accounts"
    warehouse.publish_table(spark, table(spark, root, "current_accounts"), name, f"{folder}/current_accounts")
    sql = (
        f"SELECT country_code, lower(role) AS role, count(*) AS accounts, "
        f"count_if(archived) AS archived_accounts, max(updated_timestamp) AS last_update "
        f"FROM {name} GROUP BY country_code, lower(role)"
    )
    return warehouse.query_warehouse(spark, sql)


# Field history by commit -------------------------------------------------------


def _field_history(spark: SparkSession, root: str) -> str:
    """Build the field history by commit from the landed events; returns its folder."""
    path = f"{run_folder(spark, 'history')}/fields"
    history.append_commits(conform_feed(feed_raw(spark, root, feeds.FIELDS), feeds.FIELDS), feeds.FIELDS, path)
    return path


def scan_as_of(spark: SparkSession, root: str, n: int = 20231231) -> DataFrame:
    """The field table as it stood after commit ``n``."""
    return history.read_as_of(spark, _field_history(spark, root), feeds.FIELDS, n).drop("batch_id")


def scan_changes(spark: SparkSession, root: str, begin: int = 20240101, end: int = 20240331) -> DataFrame:
    """Latest state of each field whose winning row was committed in (begin, end]."""
    return history.read_changes(spark, _field_history(spark, root), feeds.FIELDS, begin, end)


def commit_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last commit of the field history."""
    commits = table(spark, root, "field_events").select(commit_of(F.col("avroFilePath")).alias("batch_id"))
    return commits.agg(F.min("batch_id").alias("first_commit"), F.max("batch_id").alias("last_commit"))


def preview_snapshot(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` conformed fields by event time (nulls first), then field id."""
    state = feed_state(spark, root, feeds.FIELDS)
    top = state.orderBy(F.col("dateTimeOccurred").asc_nulls_first(), F.col("fieldId").asc()).limit(n)
    w = Window.orderBy(F.col("dateTimeOccurred").asc_nulls_first(), F.col("fieldId").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
