"""Repair jobs for stored tables. Each job writes the corrected tables to a store and returns a report of its changes.

The jobs are idempotent, and their input may be read from the same store they write to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.ids import assign_ids
from waymark.operators.tagging import tag_by_interval
from waymark.operators.tracks import join_tagged_activities
from waymark.runtime import broadcast_if_small, materialize
from waymark.sources.delivery import Delivery
from waymark.sources.parsing import FILE_KEY
from waymark.sources.store import Store


def upsert_activities(
    activities: DataFrame, delivery: Delivery, store: Store
) -> DataFrame:
    """Upsert redelivered labels into the activities table, keyed on user, start time and end time.

    Matched rows keep their id and are updated with the delivered mode, unmatched labels are inserted, and no rows are
    deleted. Labels with the same key are deduplicated by keeping the highest line number. Returns the merged rows
    with ``stored_id`` and ``outcome`` columns.
    """
    merge_keys = ["user_id", "start_date_time", "end_date_time"]
    labels = delivery.labels().materialized()
    latest_mode = F.max_by("transportation_mode", "line_no").alias("delivered_mode")
    delivered = materialize(labels.rows().groupBy(merge_keys).agg(latest_mode))

    max_id = activities.agg(F.max("id")).first()[0] or 0
    inserted = assign_ids(
        delivered.join(activities, merge_keys, "left_anti"),
        merge_keys,
        max_id,
        sized_by=delivered,
    )
    existing = activities.withColumn("stored_id", F.col("id")).join(
        delivered, merge_keys, "left"
    )
    mode = F.coalesce("delivered_mode", "transportation_mode")
    outcome = (
        F.when(F.isnull("stored_id"), "inserted")
        .when(mode.eqNullSafe(F.col("transportation_mode")), "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        existing.unionByName(inserted, allowMissingColumns=True).select(
            "id",
            "stored_id",
            "user_id",
            mode.alias("transportation_mode"),
            *merge_keys[1:],
            outcome.alias("outcome")
        )
    )
    quarantine = labels.quarantine()
    if store.exists("quarantine"):
        quarantine = quarantine.unionByName(
            store.read("quarantine").join(quarantine, FILE_KEY, "left_anti")
        )
    store.replace(activities=merged, quarantine=quarantine)
    return merged


def retag_trackpoints(
    activities: DataFrame, points: DataFrame, store: Store
) -> DataFrame:
    """Tag each trackpoint with the activity whose interval contains it. Returns the points whose tag changed."""
    point_times = points.select(
        "id", "user_id", "date_time", F.col("activity_id").alias("old_activity_id")
    )
    changed = materialize(
        tag_by_interval(point_times, activities)
        .where(~F.col("activity_id").eqNullSafe(F.col("old_activity_id")))
        .select(
            "id",
            "user_id",
            "old_activity_id",
            F.col("activity_id").alias("new_activity_id"),
        )
    )
    corrections = broadcast_if_small(
        changed.select("id", "new_activity_id", F.lit(True).alias("is_changed"))
    )
    activity_id = F.when(F.col("is_changed"), F.col("new_activity_id")).otherwise(
        F.col("activity_id")
    )
    store.replace(
        trackpoints=points.join(corrections, "id", "left").withColumn(
            "activity_id", activity_id
        )
    )
    return changed


def deduplicate_tables(
    activities: DataFrame, points: DataFrame, store: Store
) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id. Returns each removed id with its ``kept_id``.

    Trackpoints that reference a duplicate activity are first remapped to the kept one. This avoids orphaned
    references, and points that differed only in those references are then treated as duplicates.
    """
    duplicate_activities = _find_duplicate_ids(activities)
    retagged = join_tagged_activities(points, broadcast_if_small(duplicate_activities))
    retagged = retagged.withColumn(
        "activity_id", F.coalesce("kept_id", "activity_id")
    ).drop("kept_id")
    duplicate_points = _find_duplicate_ids(retagged)
    store.replace(
        trackpoints=retagged.join(
            broadcast_if_small(duplicate_points), "id", "left_anti"
        ),
        activities=activities.join(duplicate_activities, "id", "left_anti"),
    )
    return duplicate_activities.select(
        F.lit("activities").alias("table_name"), "*"
    ).union(duplicate_points.select(F.lit("trackpoints"), "*"))


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``kept_id`` of duplicates. Unlike a window, an aggregate and join can split skewed keys."""
    contents = df.select("id", F.struct(*df.drop("id").columns).alias("content"))
    groups = contents.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.where(F.col("copies") > 1))
    duplicates = contents.join(broadcast_if_small(duplicate_groups), "content").where(
        F.col("id") != F.col("kept_id")
    )
    return materialize(duplicates.select("id", "kept_id"))
