"""Normalisation of the field-trial document export into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import child_id
from ..functions.time import iso_utc_time
from .. import feeds
from ..operators.documents import (
    ChildSpec,
    CollectionSpec,
    attach_parent_keys as attach_parents,
    extract_child_array,
    extract_child_struct,
    extract_links,
    map_columns,
    nested_to_json as to_json_columns,
    normalize_collection as normalize,
    normalize_digit_flags as digit_flags,
    nullify_sentinels as nullify,
    promote_object_id as promote,
)
from ..operators.erasure import masked_value
from ..session import run_folder
from ..sources import warehouse
from .common import table
from .conformed import feed_state

TRIAL_FARM = ChildSpec(
    path="farm",
    table="trial_farms",
    columns=(("name", "name"), ("address", "address"), ("areaHa", "areaHa"), ("contact", "contact")),
    clean=("name", "address"),
    json=("contact",),
)
TRIAL_FIELDS = ChildSpec(
    path="fields",
    table="trial_fields",
    columns=(("name", "name"), ("crop", "crop"), ("areaHa", "areaHa"), ("sampledAt", "sampledAt.$date")),
    clean=("name", "crop"),
)
USER_CONSENTS = ChildSpec(path="otherConsent", table="user_consents", id_path="id", columns=(("value", "value"), ("updatedAt", "updatedAt")))
#: Farm and contact data of a trial document, by top-level column.
TRIAL_PII = {"farm": ("name", "address", "areaHa", "contact.name", "contact.phone"), "fields": ("name", "areaHa")}
TRIAL_LINKS = (("demoSites", "demoSites"), ("results", "results"))
CLEANED_TEXT = ["status", "isPublic", "name"]
TRIALS = CollectionSpec("trials", children=(TRIAL_FARM, TRIAL_FIELDS), links=TRIAL_LINKS, clean=tuple(CLEANED_TEXT))


def trials(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trial_documents")


def main_table(docs: DataFrame) -> DataFrame:
    """The flat trial table: wrappers unwrapped, tokens nulled, children linked by farmId."""
    return normalize_collection(docs)["trials"]


def normalize_collection(docs: DataFrame) -> dict[str, DataFrame]:
    """All tables of the trial collection: main, farm and field children, bridges."""
    return normalize(docs, TRIALS)


def normalize_trial_documents(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the export and replace each warehouse table; return the main table."""
    folder = run_folder(spark, "documents")
    database = f"docs_{folder.rsplit('-', 1)[-1]}"
    for name, df in normalize_collection(trials(spark, root)).items():
        warehouse.write_full_refresh(df, f"{database}.{name}", root=f"{folder}/{name}")
    return spark.table(f"{database}.trials")


def extract_trial_farms(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's embedded farm as its own row with a derived id."""
    return extract_child_struct(promote(trials(spark, root)), TRIAL_FARM)


def extract_trial_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each element of a trial's field array as a row with a position-aware id."""
    return extract_child_array(promote(trials(spark, root)), TRIAL_FIELDS)


def extract_trial_links(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows from trials to the demo sites and results they list."""
    docs = promote(trials(spark, root))
    parts = [extract_links(docs, "Id", array, kind) for array, kind in TRIAL_LINKS]
    return parts[0].unionByName(parts[1])


def extract_trial_countries(spark: SparkSession, root: str) -> DataFrame:
    """Each trial with the id of its country, null where it names none."""
    return promote(trials(spark, root)).select(F.col("Id").alias("trialId"), F.col("country").getField("$oid").alias("countryId"))


def extract_user_consents(spark: SparkSession, root: str) -> DataFrame:
    """Every consent of the imported users that are not deleted, with the id that the record gives it."""
    users = feed_state(spark, root, feeds.MIGRATED_USERS).filter(~F.col("is_deleted"))
    consents = extract_child_array(users, USER_CONSENTS, parent_id="sourceUserId")
    return consents.select(F.col("parentId").alias("sourceUserId"), "position", F.col("Id").alias("consentId"), "value", "updatedAt")


def anonymize_trial_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole export with farm and contact data masked, so that it can be shared; return the masked parts."""
    docs = trials(spark, root)
    masked = {name: F.col(name) for name in TRIAL_PII}
    for name, paths in TRIAL_PII.items():
        for path in paths:
            masked[name] = masked_value(masked[name], docs.schema[name].dataType, path.split("."))
    folder = f"{run_folder(spark, 'anonymized')}/trial_documents"
    docs.withColumns(masked).write.parquet(folder)
    field = lambda f: F.when(f.isNotNull(), F.struct(*[f.getField(c).alias(c) for c in ("name", "crop", "areaHa")]))
    return promote(spark.read.parquet(folder)).select("Id", "farm", F.transform("fields", field).alias("fields"))


def attach_child_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each trial with the id of its extracted farm."""
    docs = promote(trials(spark, root))
    return docs.select("Id", "name", child_id(F.col("Id"), TRIAL_FARM.table).alias("farmId"))


def attach_parent_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every listed result id with each trial that lists it."""
    docs = promote(trials(spark, root))
    bridge = extract_links(docs, "Id", "results", "results").select(F.col("targetId").alias("resultId"), "trialId")
    results = bridge.select("resultId").distinct()
    return attach_parents(results, bridge, "resultId", "trialId")


def promote_object_id(spark: SparkSession, root: str) -> DataFrame:
    """Trials with ``_id.$oid`` promoted to a plain Id column."""
    return promote(trials(spark, root)).select("Id", "name", "status", "isPublic")


DOCUMENT_LAYOUT = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("countryId", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("fieldNames", T.ArrayType(T.StringType())),
        T.StructField("farmContact", T.StructType([T.StructField("name", T.StringType()), T.StructField("phone", T.StringType())])),
    ]
)
DOCUMENT_MAPPING = {
    "Id": "_id.$oid",
    "title": "name",
    "countryId": "country.$oid",
    "createdAt": "createdAt.$date",
    "region": None,
    "fieldNames": "fields.name",
    "farmContact": {"name": "farm.contact.name", "phone": "farm.contact.phone"},
}


def map_document_columns(spark: SparkSession, root: str) -> DataFrame:
    """Trials mapped onto the fixed target layout."""
    return map_columns(trials(spark, root), DOCUMENT_MAPPING, DOCUMENT_LAYOUT)


def hash_child_ids(spark: SparkSession, root: str) -> DataFrame:
    """Derived child ids of each trial's farm and first field."""
    docs = promote(trials(spark, root))
    return docs.select(
        F.col("Id").alias("parentId"),
        child_id(F.col("Id"), TRIAL_FARM.table).alias("farm_child_id"),
        child_id(F.col("Id"), TRIAL_FIELDS.table, F.lit(0)).alias("first_field_id"),
    )


def nullify_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Trials with missing-value tokens turned into nulls."""
    return nullify(promote(trials(spark, root)).select("Id", "status", "isPublic", "name"), CLEANED_TEXT)


def normalize_digit_flags(spark: SparkSession, root: str) -> DataFrame:
    """Trials with 0 / 1 public flags rewritten as false / true."""
    return digit_flags(promote(trials(spark, root)).select("Id", "isPublic"), ["isPublic"])


def nested_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Trials with farm, fields and tags as JSON text."""
    return to_json_columns(promote(trials(spark, root)).select("Id", "farm", "fields", "tags"), ["farm", "fields", "tags"])


def write_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the warehouse trial table twice with the same extract; one copy remains."""
    folder = run_folder(spark, "full-refresh")
    name = f"docs_{folder.rsplit('-', 1)[-1]}.trials"
    main = main_table(trials(spark, root))
    for _ in range(2):
        warehouse.write_full_refresh(main, name, root=f"{folder}/trials")
    return spark.table(name)
