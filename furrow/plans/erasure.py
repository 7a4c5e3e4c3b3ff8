"""The user-erasure flow over imported users, their farms, fields, seasons and maps.

Steps: open requests from deletion events, triage them against known users,
collect each user's ownership closure, emit farm deletes into the raw zone
so change capture tombstones them, erase raw history through the lineage
ledger, purge extracted attachments, verify every layer, advance requests
and write responses. Each step is a DataFrame function over all requests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds
from ..operators import attachments, erasure
from ..operators import curate as presets
from ..operators.curate import curate
from ..operators.envelope import conform_feed
from ..operators.lineage import close_erasures as close_ledger
from ..operators.lineage import files_to_erase as ledger_files
from ..operators.lineage import pending_erasures as ledger_pending
from ..operators.lineage import record_lineage as ledger_rows
from ..session import run_folder
from ..sources import fs
from ..sources.ledger import append_lineage, read_ledger, replace_ledger
from ..sources.raw import MAX_RECORDS_PER_FILE, rewrite_raw_files, write_raw_files
from .common import NOW, table
from .ingest import conformed_state, read_raw

OUT_ROOT = "map-extracted"
BUFFER_DAYS = 30
USER_PII = list(feeds.MIGRATED_USERS.pii_columns)
FARM_PII = list(feeds.MIGRATED_FARMS.pii_columns)


def user_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw imported-user records."""
    return table(spark, root, "migrated_events").filter(F.col("avroFilePath").startswith("imported-user/"))


def migrated(spark: SparkSession, paths: str | list[str], feed) -> DataFrame:
    """Conformed state of one imported feed over one or more raw locations."""
    return conformed_state(read_raw(spark, paths, feed), feed)


def _raw(root: str) -> str:
    return f"{root.rstrip('/')}/migrated_events.parquet"


def open_erasure_requests(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """One RECEIVED erasure request per deletion request id, stored in the request ledger."""
    requests = erasure.open_requests(user_rows(spark, root), now)
    ledger = f"{run_folder(spark, 'requests')}/requests"
    requests.write.mode("overwrite").parquet(ledger)
    return spark.read.parquet(ledger)


def _triaged(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    rows = user_rows(spark, root)
    return erasure.triage_requests(erasure.open_requests(rows, now), erasure.known_users(rows), now)


def triage_erasure_requests(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Requests marked INPROGRESS or USER_NOT_AVAILABLE; the ledger is updated."""
    ledger = f"{run_folder(spark, 'requests')}/requests"
    _triaged(spark, root, now).write.mode("overwrite").parquet(ledger)
    return spark.read.parquet(ledger)


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Requested user ids that no imported-user record knows."""
    rows = user_rows(spark, root)
    return erasure.missing_keys(erasure.open_requests(rows, NOW), erasure.known_users(rows))


@dataclass
class Attachments:
    """Extracted map files of one run: the member listing and where bytes went."""

    members: DataFrame
    storage_root: str


def expand(spark: SparkSession, root: str, storage_root: str) -> Attachments:
    """Extract every archive named by an imported map record, once, and list the members."""
    maps = table(spark, root, "migrated_events").filter(F.col("avroFilePath").startswith("imported-map/"))
    referenced = maps.select(F.col("data.sourceFile.name").alias("path"))
    members = attachments.expand_archives(table(spark, root, "map_archives"), referenced, OUT_ROOT, storage_root)
    listing = f"{storage_root}/_members"
    members.write.mode("overwrite").parquet(listing)
    return Attachments(spark.read.parquet(listing), storage_root)


def expand_map_archives(spark: SparkSession, root: str) -> DataFrame:
    """Members of referenced archives extracted under map-extracted/."""
    return expand(spark, root, run_folder(spark, "attachments")).members


def curated_maps(spark: SparkSession, root: str, extracted: Attachments) -> DataFrame:
    return locate_maps(migrated(spark, _raw(root), feeds.MIGRATED_MAPS), extracted)


def locate_maps(state: DataFrame, extracted: Attachments) -> DataFrame:
    """Conformed map records curated, with the location and size of each one's extracted file."""
    return attachments.validate_attachments(curate(state, presets.MIGRATED_MAPS), extracted.members, OUT_ROOT)


def curate_migrated_maps(spark: SparkSession, root: str) -> DataFrame:
    """Curated map records with the location and size of their extracted map file."""
    from .curation import write_curated

    extracted = expand(spark, root, run_folder(spark, "attachments"))
    return write_curated(spark, curated_maps(spark, root, extracted), "migrated_maps")


def _named(spark: SparkSession, raw: str | list[str], feed, column: str, wanted: DataFrame, path: str) -> DataFrame:
    """Current rows of the keys that ever named a wanted id, written to ``path`` for the steps that read them."""
    found = erasure.rows_naming(conform_feed(read_raw(spark, raw, feed), feed), feed, column, wanted)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def closure(spark: SparkSession, root: str, now: dt.datetime, extracted: Attachments) -> DataFrame:
    """Ownership closure of every in-progress request, followed down from the users level by level."""
    folder, raw = f"{run_folder(spark, 'closure')}", _raw(root)
    _triaged(spark, root, now).filter(F.col("status") == erasure.INPROGRESS).write.parquet(f"{folder}/requests")
    requests = spark.read.parquet(f"{folder}/requests")
    farms = _named(spark, raw, feeds.MIGRATED_FARMS, "sourceUserId", requests.withColumnRenamed("source_user_id", "sourceUserId"), f"{folder}/farms")
    fields = _named(spark, raw, feeds.MIGRATED_FIELDS, "sourceFarmId", farms, f"{folder}/fields")
    seasons = _named(spark, raw, feeds.MIGRATED_SEASONS, "sourceFieldId", fields, f"{folder}/seasons")
    maps = _named(spark, raw, feeds.MIGRATED_MAPS, "seasonId", seasons.withColumnRenamed("sourceSeasonId", "seasonId"), f"{folder}/maps")
    return erasure.cascade_closure(requests, erasure.cascade_long(requests, farms, fields, seasons, locate_maps(maps, extracted)))


def cascade_erasure_closure(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Farms, fields, seasons and map files owned by each in-progress request's user."""
    extracted = expand(spark, root, run_folder(spark, "attachments"))
    return closure(spark, root, now, extracted).drop("client_code")


def cascade_file(deletes: DataFrame, now: dt.datetime) -> Column:
    """Raw file of each farm delete. Deletes are spread over as many files as leave each about half of the allowed records."""
    files = 2 * deletes.count() // MAX_RECORDS_PER_FILE + 1
    name = now.strftime("imported-farm/year=%Y/month=%m/day=%d/imported-farm+erasure+%Y%m%d%H%M%S")
    return F.concat(F.lit(f"{name}+"), F.pmod(F.xxhash64("eventId"), F.lit(files)).cast("string"), F.lit(".avro"))


def emit(spark: SparkSession, closure_df: DataFrame, raw_zone: str, now: dt.datetime) -> tuple[DataFrame, str]:
    """Write one farm-deleted raw envelope per closure farm under imported-farm/."""
    deletes = erasure.cascade_delete_events(closure_df, now)
    day = now.strftime("year=%Y/month=%m/day=%d")
    location = f"{raw_zone}/imported-farm/{day}"
    erasure.cascade_envelopes(deletes, cascade_file(deletes, now)).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(location)
    return deletes, location


def emit_cascade_deletes(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Farm-deleted events emitted for every farm in each erasure closure."""
    folder = run_folder(spark, "cascade")
    extracted = expand(spark, root, f"{folder}/attachments")
    deletes, _ = emit(spark, closure(spark, root, now, extracted), f"{folder}/raw", now)
    return deletes


def record_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage rows of accepted imported-user events, appended to the ledger."""
    rows = ledger_rows(conform_feed(read_raw(spark, _raw(root), feeds.MIGRATED_USERS), feeds.MIGRATED_USERS), feeds.MIGRATED_USERS)
    ledger = f"{run_folder(spark, 'lineage')}/lineage"
    append_lineage(spark, rows, ledger)
    return read_ledger(spark, ledger)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_rows(conform_feed(read_raw(spark, _raw(root), feeds.MIGRATED_USERS), feeds.MIGRATED_USERS), feeds.MIGRATED_USERS)


def pending_erasures(spark: SparkSession, root: str, days: int = 30, now: dt.datetime = NOW) -> DataFrame:
    """Imported users with a pending delete in the ledger, recent ones only when days > 0."""
    return ledger_pending(_ledger(spark, root), feeds.MIGRATED_USERS.name, now, days).drop("table_name")


def files_to_erase(spark: SparkSession, root: str, days: int = 30, now: dt.datetime = NOW) -> DataFrame:
    """Distinct raw files holding any event of each pending imported user."""
    ledger = _ledger(spark, root)
    pending = ledger_pending(ledger, feeds.MIGRATED_USERS.name, now, days)
    return ledger_files(ledger, pending).drop("table_name")


def close_erasures(spark: SparkSession, root: str, days: int = 30, now: dt.datetime = NOW) -> DataFrame:
    """The ledger, updated in place: pending deletes performed and rewritten files dated."""
    folder = run_folder(spark, "close-erasures")
    append_lineage(spark, _ledger(spark, root), f"{folder}/lineage")
    ledger = read_ledger(spark, f"{folder}/lineage")
    pending = ledger_pending(ledger, feeds.MIGRATED_USERS.name, now, days)
    closed = close_ledger(ledger, pending, ledger_files(ledger, pending), now)
    return replace_ledger(closed, f"{folder}/lineage", f"{folder}/closed")


def mask_nested_pii(spark: SparkSession, root: str) -> DataFrame:
    """Season records of deleted seasons with the nested geometry masked."""
    events = table(spark, root, "season_events")
    ids = events.filter(F.col("eventType") == "SeasonDeleted").select(F.col("data.id").alias("id"))
    masked = erasure.mask_payload(events, "data.id", ids, ["data.field.feature"])
    return masked.select(
        "eventId", "avroFilePath", F.col("data.id").alias("id"), F.col("data.field").isNull().alias("field_is_null"),
        F.col("data.field.feature").alias("feature"),
    )


def purge(spark: SparkSession, extracted: Attachments, closure_df: DataFrame) -> DataFrame:
    files = closure_df.select(F.explode("map_files").alias("path"))
    return attachments.purge_attachments(extracted.members, files, extracted.storage_root)


def purge_attachments(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Extracted files left after removing those listed by erasure closures."""
    extracted = expand(spark, root, run_folder(spark, "attachments"))
    remaining = purge(spark, extracted, closure(spark, root, now, extracted))
    return remaining


def _layers(spark: SparkSession, raw_paths: list[str], closure_df: DataFrame, folder: str):
    """The layers' rows of the users and farms that the closure lists."""
    users = _named(spark, raw_paths, feeds.MIGRATED_USERS, "sourceUserId", closure_df.select(F.col("source_user_id").alias("sourceUserId")), f"{folder}/layers/users")
    farms = _named(spark, raw_paths, feeds.MIGRATED_FARMS, "sourceFarmId", closure_df.select(F.explode("farm_ids").alias("sourceFarmId")), f"{folder}/layers/farms")
    return [
        ("migrated_users", users, "sourceUserId", USER_PII, "user"),
        ("curated_migrated_users", curate(users, presets.MIGRATED_USERS), "sourceUserId", USER_PII, "user"),
        ("migrated_farms", farms, "sourceFarmId", FARM_PII, "farm"),
    ]


@dataclass
class Verdicts:
    requests: DataFrame
    closure: DataFrame
    erased: DataFrame
    files: DataFrame
    extracted: Attachments


def verdicts(spark: SparkSession, root: str, now: dt.datetime, folder: str, raw_paths: list[str] | None = None) -> Verdicts:
    """Run the cascade and return each request's erasure and file verdicts."""
    extracted = expand(spark, root, f"{folder}/attachments")
    closure(spark, root, now, extracted).write.parquet(f"{folder}/closure")
    closure_df = spark.read.parquet(f"{folder}/closure")
    _, cascade = emit(spark, closure_df, f"{folder}/raw", now)
    raw_paths = (raw_paths or [_raw(root)]) + [cascade]
    remaining = purge(spark, extracted, closure_df)
    erased = erasure.verify_erasure(closure_df, _layers(spark, raw_paths, closure_df, folder))
    listing = attachments.extracted_listing(spark, extracted.storage_root, OUT_ROOT) if fs.exists(spark, f"{extracted.storage_root}/{OUT_ROOT}") else remaining.select("path")
    files = erasure.verify_files_gone(closure_df, listing)
    requests = _triaged(spark, root, now).filter(F.col("status") == erasure.INPROGRESS)
    return Verdicts(requests, closure_df, erased, files, extracted)


def verify_erasure(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Per request: every listed user and farm has all personal data null in every layer."""
    return verdicts(spark, root, now, run_folder(spark, "verify")).erased


def verify_files_gone(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Per request: none of its extracted map files still exists."""
    return verdicts(spark, root, now, run_folder(spark, "verify")).files


def advance_erasure_requests(spark: SparkSession, root: str, now: dt.datetime = NOW, buffer_days: int = BUFFER_DAYS) -> DataFrame:
    """In-progress requests completed when verified, failed when overdue."""
    v = verdicts(spark, root, now, run_folder(spark, "advance"))
    return erasure.advance_requests(v.requests, v.erased, v.files, now, buffer_days)


def write_responses(advanced: DataFrame, outbox: str, staging: str) -> None:
    """Write each finished request's JSON response to folder/year/month/day/<request id>.json.

    A repeated run replaces the file. Characters that could lead out of the folder become underscores.
    """
    safe = lambda c: F.regexp_replace(c, r"[/\\]|^\.+$", "_")
    path = F.concat_ws("/", safe("folder"), "year", "month", "day", F.concat(safe("request_id"), F.lit(".json")))
    files = erasure.responses(advanced).select(path.alias("file"), F.col("json").alias("value"))
    if not files.isEmpty():
        write_raw_files(advanced.sparkSession, files, outbox, staging, "text", path_col="file")


def responses_into(spark: SparkSession, root: str, folder: str, now: dt.datetime = NOW, buffer_days: int = BUFFER_DAYS) -> tuple[DataFrame, str]:
    """Run the flow up to the responses, writing them to ``folder/outbox``."""
    v = verdicts(spark, root, now, folder)
    advanced = erasure.advance_requests(v.requests, v.erased, v.files, now, buffer_days).persist()
    outbox = f"{folder}/outbox"
    write_responses(advanced, outbox, f"{folder}/staging/responses")  # before the status: a failed write is repeated by the next run
    advanced.write.mode("overwrite").parquet(f"{folder}/requests/advanced")
    advanced.unpersist()
    return erasure.responses(spark.read.parquet(f"{folder}/requests/advanced")).drop("body"), outbox


def erasure_responses(spark: SparkSession, root: str, now: dt.datetime = NOW, buffer_days: int = BUFFER_DAYS) -> DataFrame:
    """JSON responses of completed or failed requests, written to the outbox."""
    return responses_into(spark, root, run_folder(spark, "responses"), now, buffer_days)[0]


def run_erasure_workflow(
    spark: SparkSession,
    root: str,
    raw_root: str,
    folder: str,
    now: dt.datetime = NOW,
    buffer_days: int = BUFFER_DAYS,
    fmt: str = "org.apache.spark.sql.avro.AvroFileFormat",
) -> DataFrame:
    """The whole erasure flow over a raw zone of imported records.

    ``raw_root`` holds the raw files of every imported topic; ``root`` holds
    the uploaded archives. Emitted farm deletes land in the raw zone and are
    applied by change capture; raw user files are masked in place; the
    request ledger is written last. Returns (request_id, status, status_reason).
    """
    from ..plans.ingest import IngestPaths, run_ingest

    def raw(feed) -> DataFrame:
        return read_raw(spark, raw_root, feed, fmt)

    users_raw = spark.read.format(fmt).option("recursiveFileLookup", "true").load(raw_root).filter(
        F.col("avroFilePath").startswith("imported-user/")
    )
    opened = erasure.open_requests(users_raw, now)
    triaged = erasure.triage_requests(opened, erasure.known_users(users_raw), now)
    ledger_dir = f"{folder}/requests"
    triaged.write.mode("overwrite").parquet(f"{ledger_dir}/triaged")
    triaged = spark.read.parquet(f"{ledger_dir}/triaged")
    in_progress = triaged.filter(F.col("status") == erasure.INPROGRESS)

    # Attachments named by map records, extracted once for this run.
    maps_raw = spark.read.format(fmt).option("recursiveFileLookup", "true").load(raw_root).filter(
        F.col("avroFilePath").startswith("imported-map/")
    )
    storage = f"{folder}/attachments"
    members = attachments.expand_archives(
        table(spark, root, "map_archives"), maps_raw.select(F.col("data.sourceFile.name").alias("path")), OUT_ROOT, storage
    )
    members.write.mode("overwrite").parquet(f"{storage}/_members")
    extracted = Attachments(spark.read.parquet(f"{storage}/_members"), storage)
    maps = locate_maps(conformed_state(raw(feeds.MIGRATED_MAPS), feeds.MIGRATED_MAPS), extracted)

    long = erasure.cascade_long(
        in_progress,
        conformed_state(raw(feeds.MIGRATED_FARMS), feeds.MIGRATED_FARMS),
        conformed_state(raw(feeds.MIGRATED_FIELDS), feeds.MIGRATED_FIELDS),
        conformed_state(raw(feeds.MIGRATED_SEASONS), feeds.MIGRATED_SEASONS),
        maps,
    )
    closure_df = erasure.cascade_closure(in_progress, long)
    closure_df.write.mode("overwrite").parquet(f"{folder}/closure")
    closure_df = spark.read.parquet(f"{folder}/closure")

    # Cascade: farm deletes into the raw zone, then change capture applies them.
    deletes = erasure.cascade_delete_events(closure_df, now)
    envelopes = erasure.cascade_envelopes(deletes, cascade_file(deletes, now))
    if not envelopes.isEmpty():
        write_raw_files(spark, envelopes.withColumn("_file", F.col("avroFilePath")), raw_root, f"{folder}/staging/cascade", fmt, path_col="_file")
    conformed = f"{folder}/zones"
    for feed in (feeds.MIGRATED_USERS, feeds.MIGRATED_FARMS):
        run_ingest(spark, raw(feed), feed, IngestPaths.under(conformed, feed), job=f"{feed.name}-ingest", run_id="erasure")
    farms_table = spark.read.parquet(f"{conformed}/conformed/{feeds.MIGRATED_FARMS.name}")
    users_table = spark.read.parquet(f"{conformed}/conformed/{feeds.MIGRATED_USERS.name}")

    # Raw history: every file holding a pending entity's events is masked in place.
    ledger = read_ledger(spark, f"{conformed}/ledger/lineage")
    pending = ledger_pending(ledger, feeds.MIGRATED_USERS.name, now, 0)
    targets = ledger_files(ledger, pending)
    targets.write.mode("overwrite").parquet(f"{folder}/erase_targets")
    targets = spark.read.parquet(f"{folder}/erase_targets")
    rewrite_raw_files(
        spark, raw_root, targets,
        lambda rows, listed: erasure.mask_listed(rows, listed, feeds.MIGRATED_USERS.key_path, [f"data.{c}" for c in USER_PII]),
        f"{folder}/staging/erase", fmt,
    )
    replace_ledger(close_ledger(ledger, pending, targets, now), f"{conformed}/ledger/lineage", f"{folder}/staging/ledger")

    # Attachments, verification, status and responses.
    remaining = purge(spark, extracted, closure_df)
    remaining.write.mode("overwrite").parquet(f"{folder}/attachments_left")
    layers = [
        ("migrated_users", users_table, "sourceUserId", USER_PII, "user"),
        ("curated_migrated_users", curate(users_table, presets.MIGRATED_USERS), "sourceUserId", USER_PII, "user"),
        ("migrated_farms", farms_table, "sourceFarmId", FARM_PII, "farm"),
    ]
    erased = erasure.verify_erasure(closure_df, layers)
    listing = attachments.extracted_listing(spark, storage, OUT_ROOT) if fs.exists(spark, f"{storage}/{OUT_ROOT}") else remaining.select("path")
    files_gone = erasure.verify_files_gone(closure_df, listing)
    advanced = erasure.advance_requests(in_progress, erased, files_gone, now, buffer_days)
    advanced.write.mode("overwrite").parquet(f"{folder}/staging/advanced")
    advanced = spark.read.parquet(f"{folder}/staging/advanced")
    write_responses(advanced, f"{folder}/outbox", f"{folder}/staging/responses")
    final = triaged.join(advanced.select("request_id", F.col("status").alias("_s"), F.col("status_reason").alias("_r"), F.col("status_updated_at").alias("_u")), "request_id", "left")
    final = final.select(
        "request_id", "source_user_id", "client_code",
        F.coalesce(F.col("_s"), F.col("status")).alias("status"),
        F.when(F.col("_s").isNotNull(), F.col("_r")).otherwise(F.col("status_reason")).alias("status_reason"),
        "created_ts",
        F.coalesce(F.col("_u"), F.col("status_updated_at")).alias("status_updated_at"),
    )
    final.write.mode("overwrite").parquet(f"{ledger_dir}/final")
    return spark.read.parquet(f"{ledger_dir}/final").select("request_id", "status", "status_reason")
