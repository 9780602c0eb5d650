"""Activity counts and rankings by user, mode and time. Duplicate labels are counted separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.clock import DAY_S, HOUR_S, epoch_seconds
from waymark.functions.geo import clamp
from waymark.functions.labels import (
    duration_s,
    normalized_mode,
    has_positive_duration,
    has_mode,
    has_start_time,
    mode_is,
    start_year,
)
from waymark.primitives.ranking import top_rows

_HOURS_PER_WEEK = 7 * 24
# Aligns weeks to Monday, since 1970-01-01 was a Thursday.
_EPOCH_WEEK_OFFSET_S = 3 * DAY_S


def user_activity_counts(activities: DataFrame) -> DataFrame:
    """Count activities per user. Users without activities are omitted."""
    return activities.groupBy("user_id").agg(F.count("*").alias("activity_count"))


def avg_activities_per_user(activities: DataFrame) -> DataFrame:
    """Return the mean activity count of users with activities, rounded to four decimals, or null for empty input."""
    return user_activity_counts(activities).agg(
        F.round(F.avg("activity_count"), 4).alias("avg_activities")
    )


def top_users_by_activities(activities: DataFrame, limit: int | None = 20) -> DataFrame:
    """Rank users by activity count and return the top ``limit``, or all of them if ``limit`` is None."""
    return top_rows(
        user_activity_counts(activities), "activity_count", "user_id", limit
    )


def users_by_mode(activities: DataFrame, mode: str = "Taxi") -> DataFrame:
    """Return the distinct users who have used ``mode`` at least once."""
    return activities.where(mode_is(mode)).select("user_id").distinct()


def mode_counts(activities: DataFrame) -> DataFrame:
    """Rank modes by activity count. A null mode is listed with a count of 0."""
    return top_rows(
        _count_modes(activities), "activity_count", "transportation_mode", limit=None
    )


def user_mode_counts(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Count activities per known user and mode, and add a per-user total that includes activities without a mode."""
    counts = activities.groupBy("user_id", normalized_mode()).agg(
        F.count("transportation_mode").alias("activity_count"),
        F.count("*").alias("user_activity_count"),
    )
    user_total = F.sum("user_activity_count").over(Window.partitionBy("user_id"))
    return _filter_known_users(counts, users).withColumn(
        "user_activity_count", user_total
    )


def top_mode_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each known user's most used mode."""
    top_modes = (
        _count_modes(activities, "user_id")
        .groupBy("user_id")
        .agg(most_used_mode().alias("top"))
    )
    return _filter_known_users(top_modes, users).select(
        "user_id", "top.transportation_mode", "top.activity_count"
    )


def most_used_mode() -> Column:
    """Aggregate per-mode counts to a struct for the most used mode. Ties are broken by mode name, ascending."""
    return F.min(
        F.struct(-F.col("activity_count"), "transportation_mode", "activity_count")
    )


def yearly_activity_totals(activities: DataFrame) -> DataFrame:
    """Return the activity count and total hours per start year. Durations are truncated to hours before summing."""
    whole_hours = F.zeroifnull((duration_s() / HOUR_S).cast("long"))
    by_year = activities.where(has_start_time()).groupBy(start_year())
    return by_year.agg(
        F.count("*").alias("activity_count"), F.sum(whole_hours).alias("total_hours")
    )


def top_year(activities: DataFrame, measure: str) -> DataFrame:
    """Return the year with the highest ``activity_count`` or ``total_hours``. Ties go to the earliest year."""
    yearly_totals = yearly_activity_totals(activities).select("start_year", measure)
    return yearly_totals.orderBy(F.desc(measure), "start_year").limit(1)


def compare_top_years(activities: DataFrame) -> DataFrame:
    """Return the year with the most activities, the year with the most hours, and whether they are the same."""

    def top_year_by(measure: str) -> Column:
        return F.max_by("start_year", F.struct(measure, -F.col("start_year")))

    top_years = yearly_activity_totals(activities).agg(
        top_year_by("activity_count").alias("year_most_activities"),
        F.max("activity_count").alias("activity_count"),
        top_year_by("total_hours").alias("year_most_hours"),
        F.max("total_hours").alias("total_hours"),
    )
    return top_years.dropna().withColumn(
        "same_year", F.col("year_most_activities") == F.col("year_most_hours")
    )


def monthly_mode_share(activities: DataFrame) -> DataFrame:
    """Compute each mode's share of activities per month, along with its share in the previous calendar month."""
    month_start = F.trunc(F.col("start_date_time").cast("date"), "month").alias(
        "month_start"
    )
    monthly = activities.where(has_mode() & has_start_time()).select(
        month_start, normalized_mode(), "user_id"
    )
    counts = monthly.groupBy("month_start", "transportation_mode").agg(
        F.count("*").alias("activity_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    month_total = F.sum("activity_count").over(Window.partitionBy("month_start"))
    shares = counts.withColumn("mode_share", F.col("activity_count") / month_total)

    # If a mode is absent from the previous month, its share defaults to 0, or null if that month has no activities.
    defaults = monthly.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.lit(0.0).alias("prev_share"),
    )
    mode_window = Window.partitionBy("transportation_mode").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(mode_window), 1) == F.col(
        "month_start"
    )
    prev_share = F.when(
        is_consecutive, F.lag("mode_share").over(mode_window)
    ).otherwise(F.col("prev_share"))
    return shares.join(defaults.distinct(), "month_start", "left").withColumn(
        "prev_share", prev_share
    )


def mode_time_by_hour(activities: DataFrame) -> DataFrame:
    """Sum travel time per mode and hour of the week.

    Each activity is exploded to one row per hour of the week that it overlaps, so at most 168 rows for any duration.
    """
    intervals = activities.where(has_mode() & has_positive_duration()).select(
        normalized_mode(),
        (epoch_seconds("start_date_time") + _EPOCH_WEEK_OFFSET_S).alias("from_s"),
        (epoch_seconds("end_date_time") + _EPOCH_WEEK_OFFSET_S).alias("until_s"),
    )
    first_hour = F.floor(F.col("from_s") / HOUR_S)
    last_hour = F.floor((F.col("until_s") - 1) / HOUR_S)
    hours = F.sequence(
        first_hour, F.least(last_hour, first_hour + (_HOURS_PER_WEEK - 1))
    )
    slots = intervals.withColumn("hour", F.explode(hours)).withColumn(
        "slot", F.pmod("hour", F.lit(_HOURS_PER_WEEK))
    )

    def slot_seconds_before(time_col: str) -> Column:
        week_s = _HOURS_PER_WEEK * HOUR_S
        slot_offset_s = F.pmod(time_col, F.lit(week_s)) - F.col("slot") * HOUR_S
        return F.floor(F.col(time_col) / week_s) * HOUR_S + clamp(
            slot_offset_s, 0, HOUR_S
        )

    weekday_no = (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday_no")
    hour_of_day = (F.col("slot") % 24).cast("int").alias("hour_of_day")
    return slots.groupBy("transportation_mode", weekday_no, hour_of_day).agg(
        F.sum(slot_seconds_before("until_s") - slot_seconds_before("from_s")).alias(
            "total_s"
        ),
        F.count("*").alias("activity_count"),
    )


def _count_modes(activities: DataFrame, *keys: str) -> DataFrame:
    return activities.groupBy(*keys, normalized_mode()).agg(
        F.count("transportation_mode").alias("activity_count")
    )


def _filter_known_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
