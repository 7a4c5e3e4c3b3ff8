"""Fields as they stood at the start of every month, with their crop and whether their user was active.

Of all events of a key between two month starts only the last one shows at the next start. Keeping just that one, as Spark can already do
before the shuffle, leaves at most one row per key and month, however many events a key has. Each such
row holds until the key's next one, so fields, seasons and activity are joined as spans and only spread over months while they are
counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import MASK
from ..specs import FeedSpec
from .envelope import OP_DELETE
from .merge import is_delete, latest_per_key

ACTIVE_MONTHS = 12
HECTARES_PER_ACRE = 0.40468564224


def month_of(time: Column) -> Column:
    """The month of an instant, counted from year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def next_month_start(time: Column) -> Column:
    """The month that begins at or after an instant, counted from year 0."""
    return month_of(time) + (time > F.date_trunc("month", time)).cast("int")


def month_date(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def month_span(conformed: DataFrame) -> tuple[int, int] | None:
    """The first and last month start that the dated events of a feed reach; None without any."""
    at = next_month_start(F.col("dateTimeOccurred"))
    first, last = conformed.agg(F.min(at), F.max(at)).first()
    return None if first is None else (first, last)


def monthly_versions(conformed: DataFrame, feed: FeedSpec, span: tuple[int, int], keep: tuple[str, ...]) -> DataFrame:
    """Live rows of a feed with the months ``since`` to ``until`` at whose start they are its latest state.

    Events without a time count from the first month. Ties are settled as in the feed's table.
    """
    first, last = span
    since = F.greatest(F.coalesce(next_month_start(F.col("dateTimeOccurred")), F.lit(first)), F.lit(first))
    rows = conformed.select(feed.key, since.alias("since"), "dateTimeOccurred", "operation", "eventId", *keep).filter(F.col("since") <= last)
    shown = latest_per_key(rows, [feed.key, "since"], [F.col("dateTimeOccurred"), is_delete(), F.col("eventId")])
    following = F.lead("since").over(Window.partitionBy(feed.key).orderBy("since"))
    spans = shown.withColumn("until", F.coalesce(following - 1, F.lit(last)))
    return spans.filter(F.col("operation") != OP_DELETE).select(feed.key, "since", "until", *keep)


def monthly_crops(seasons: DataFrame) -> DataFrame:
    """``fieldId`` and ``crops``, its crop by month: that of the season with the latest start so far, then of the greatest id.

    ``seasons`` are monthly versions with ``id``, ``fieldId``, ``startDate`` and ``cropType``.
    """
    started = F.when(F.col("startDate").rlike(r"^\d{4}-\d\d-\d\d$"), F.expr("try_cast(startDate AS DATE)"))
    dated = seasons.withColumn("start", started).withColumn("since", F.greatest("since", next_month_start(F.col("start").cast("timestamp"))))
    growing = dated.filter("start is not null and fieldId is not null and since <= until").withColumn("month", F.explode(F.sequence("since", "until")))
    newest = growing.groupBy("fieldId", "month").agg(F.max(F.struct("start", "id", "cropType")).alias("season"))
    return newest.groupBy("fieldId").agg(F.map_from_entries(F.collect_list(F.struct("month", "season.cropType"))).alias("crops"))


def active_spans(activity: DataFrame, months: int = ACTIVE_MONTHS) -> DataFrame:
    """``userId`` and ``active``, the spans of month starts that have an event at most so many months before them."""
    at = F.col("event_time")
    spans = F.struct(next_month_start(at).alias("since"), (month_of(at) + months).alias("until"))
    return activity.groupBy("userId").agg(F.collect_set(spans).alias("active"))


def monthly_fields(fields: DataFrame, crops: DataFrame, active: DataFrame) -> DataFrame:
    """One row for each live field and month start: user, country, crop, hectares, whether it has a boundary and an active user.

    ``fields`` are monthly versions with ``userId``, ``countryId``, ``fieldSize``, ``fieldSizeUOMId`` and ``feature``.
    """
    size = F.coalesce(F.col("fieldSize"), F.lit(0.0)) * F.when(F.lower("fieldSizeUOMId") == "ac", HECTARES_PER_ACRE).otherwise(1.0)
    spans = fields.select(
        "fieldId", "since", "until", "userId", "countryId", size.alias("hectares"), F.coalesce(~F.col("feature").isin("", MASK), F.lit(False)).alias("has_boundary")
    )
    joined = spans.join(crops, "fieldId", "left").join(active, "userId", "left").withColumn("month", F.explode(F.sequence("since", "until")))
    is_active = F.exists("active", lambda s: F.col("month").between(s["since"], s["until"]))
    return joined.select(
        month_date(F.col("month")).alias("snapshot_date"), "fieldId", "userId", "countryId", F.try_element_at("crops", F.col("month")).alias("cropType"),
        "hectares", "has_boundary", F.coalesce(is_active, F.lit(False)).alias("is_active"),
    )


def crop_area(monthly: DataFrame) -> DataFrame:
    """Number and hectares of all fields, those with a boundary and active ones, by month start, country and crop."""
    parts = {"": F.lit(True), "boundary_": F.col("has_boundary"), "active_": F.col("is_active")}
    counts = [F.count_if(which).alias(f"{part}fields") for part, which in parts.items()]
    areas = [F.sum(F.when(which, F.col("hectares")).otherwise(0.0)).alias(f"{part}hectares") for part, which in parts.items()]
    return monthly.groupBy("snapshot_date", "countryId", "cropType").agg(*counts, *areas)
