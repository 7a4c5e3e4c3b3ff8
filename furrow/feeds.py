"""The platform's change feeds.

Each feed lists its record key, the event types that insert, update and
delete, and the payload fields in output order; ``pii`` marks personal data
that a delete nulls and an erasure masks.
"""

from __future__ import annotations

from .specs import FeedSpec, FieldSpec


def _data(*names: str, pii: tuple[str, ...] = (), types: dict | None = None) -> tuple[FieldSpec, ...]:
    types = types or {}
    return tuple(FieldSpec(f"data.{n}", types.get(n, "string"), pii=n in pii) for n in names)


USERS = FeedSpec(
    name="users",
    entity="user",
    key_path="data.id",
    inserts=("UserCreated",),
    updates=("UserUpdated",),
    deletes=("UserDeleted",),
    fields=_data(
        "id", "userName", "onboarded", "clientCode", "createdBy", "createdDateTime", "modifiedBy", "modifiedDateTime",
        pii=("userName",),
        types={"onboarded": "boolean"},
    ),
)

FARMS = FeedSpec(
    name="farms",
    entity="farm",
    key_path="data.farmId",
    inserts=("FarmAdded",),
    updates=("FarmUpdated",),
    deletes=("FarmDeleted",),
    fields=_data(
        "farmId", "farmName", "userId", "organizationId", "regionId", "countryId", "address", "zipcode",
        "noOfFarmHands", "farmSizeUOMId", "createdBy", "createdDateTime",
        pii=("address", "zipcode"),
        types={"noOfFarmHands": "smallint"},
    )
    + (FieldSpec("modifiedBy"), FieldSpec("modifiedDateTime")),
)

FIELDS = FeedSpec(
    name="fields",
    entity="field",
    key_path="data.fieldId",
    inserts=("FieldAdded",),
    updates=("FieldUpdated",),
    deletes=("FieldDeleted",),
    fields=_data(
        "fieldId", "fieldName", "userId", "organizationId", "farmId", "regionId", "countryId", "fieldSize",
        "changedFieldSize", "fieldSizeUOMId", "feature", "center", "geoHash", "geometryHash", "boundaryId",
        "createdBy", "createdDateTime", "modifiedBy", "modifiedDateTime",
        pii=("feature", "center"),
        types={"fieldSize": "double", "changedFieldSize": "double"},
    ),
)

SEASONS = FeedSpec(
    name="seasons",
    entity="season",
    key_path="data.id",
    inserts=("SeasonCreated",),
    updates=("SeasonUpdated",),
    deletes=("SeasonDeleted",),
    fields=(
        FieldSpec("data.id"),
        FieldSpec("data.fieldId", fallbacks=("data.field.fieldId",)),
        FieldSpec("data.field.feature", pii=True),
    )
    + _data(
        "seasonName", "cropType", "startDate", "endDate", "expectedYield", "expectedYieldUOMId", "createdDateTime",
        types={"expectedYield": "double"},
    ),
)

MIGRATED_USERS = FeedSpec(
    name="migrated_users",
    entity="migrated_user",
    key_path="data.sourceUserId",
    inserts=("UserMigrated",),
    deletes=("UserDeleted",),
    path_prefix="imported-user/",
    fields=_data(
        "sourceUserId", "phone", "email", "firstName", "lastName", "postalCode", "clientCode", "deletionRequestId",
        pii=("phone", "email", "firstName", "lastName", "postalCode"),
    )
    + (
        FieldSpec(
            "data.otherConsent",
            "array<struct<id:int,value:string,updatedAt:string>>",
            members=(("id", "int"), ("value", "string"), ("updatedAt", "string")),
        ),
    ),
)

MIGRATED_FARMS = FeedSpec(
    name="migrated_farms",
    entity="migrated_farm",
    key_path="data.sourceFarmId",
    inserts=("FarmMigrated",),
    deletes=("FarmDeleted",),
    path_prefix="imported-farm/",
    fields=_data(
        "sourceFarmId", "sourceUserId", "farmName", "address", "zipcode", "farmSize", "clientCode",
        pii=("address", "zipcode"),
        types={"farmSize": "double"},
    ),
)

MIGRATED_FIELDS = FeedSpec(
    name="migrated_fields",
    entity="migrated_field",
    key_path="data.sourceFieldId",
    inserts=("FieldMigrated",),
    path_prefix="imported-field/",
    fields=_data("sourceFieldId", "sourceFarmId", "fieldName", "fieldSize", "clientCode", types={"fieldSize": "double"}),
)

MIGRATED_SEASONS = FeedSpec(
    name="migrated_seasons",
    entity="migrated_season",
    key_path="data.sourceSeasonId",
    inserts=("SeasonMigrated",),
    path_prefix="imported-season/",
    fields=_data("sourceSeasonId", "sourceFieldId", "clientCode")
    + (
        FieldSpec(
            "data.expectedYieldDetails",
            "array<struct<expectedYield:double,expectedYieldPeriod:string,expectedYieldUOMId:string>>",
            members=(("expectedYield", "double"), ("expectedYieldPeriod", "string"), ("expectedYieldUOMId", "string")),
        ),
    ),
)

MIGRATED_MAPS = FeedSpec(
    name="migrated_maps",
    entity="migrated_map",
    key_path="data.mapFile",
    inserts=("MapMigrated",),
    path_prefix="imported-map/",
    fields=(
        FieldSpec("data.mapFile"),
        FieldSpec("data.seasonId"),
        FieldSpec("data.sourceFile.name", prefix="sourceFile_"),
        FieldSpec("data.sourceFile.receivedDate", prefix="sourceFile_"),
        FieldSpec("data.filesCountInZip", "int"),
        FieldSpec("data.clientCode"),
    ),
)

VEGETATION_INDEX = FeedSpec(
    name="vegetation_index",
    entity="vegetation_index",
    key_path="eventId",
    inserts=("NDVIPerformed",),
    fields=(
        FieldSpec("data.fieldId"),
        FieldSpec("data.seasonId"),
        FieldSpec("data.request.date"),
        FieldSpec("data.request.requestType"),
        FieldSpec("data.request.area", "double"),
        FieldSpec("data.response.success", "boolean"),
        FieldSpec("data.response.message"),
        FieldSpec("data.response.payload.imageUrl"),
        FieldSpec("data.response.payload.meanValue", "double"),
        FieldSpec("data.response.payload.cloudCoverage", "double"),
    ),
)

SOIL_RESULTS = FeedSpec(
    name="soil_results",
    entity="soil_result",
    key_path="eventId",
    inserts=("SoilAnalysisCalculationV2Performed", "SoilProductRecommendationV1Performed"),
    fields=(
        FieldSpec("data.fieldId"),
        FieldSpec("data.seasonId"),
        FieldSpec("data.response.success", "boolean"),
        FieldSpec("data.response.message"),
        FieldSpec("data.soilResults"),
        FieldSpec("data.recommendation"),
    ),
)

# Imported records share one raw feed; the first folder of the raw file path
# names the topic, which selects the feed.
MIGRATED_BY_TOPIC = {
    "imported-user": MIGRATED_USERS,
    "imported-farm": MIGRATED_FARMS,
    "imported-field": MIGRATED_FIELDS,
    "imported-season": MIGRATED_SEASONS,
    "imported-map": MIGRATED_MAPS,
}

ALL_FEEDS = (
    USERS, FARMS, FIELDS, SEASONS, MIGRATED_USERS, MIGRATED_FARMS, MIGRATED_FIELDS, MIGRATED_SEASONS,
    MIGRATED_MAPS, VEGETATION_INDEX, SOIL_RESULTS,
)
