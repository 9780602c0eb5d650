"""Table maintenance queries: copy, append, audit, repair, export and delete stored data."""

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import cleaning, erasure, loading, repairs
from waymark.operators import audits, ids, trips
from waymark.operators.movement import DEFAULT_USER
from waymark.operators.tracks import deduplicate_log_lines, enrich_points
from waymark.runtime import new_scratch_path
from waymark.schemas import CORE_TABLES, LINE_KEY
from waymark.sources import geojson
from waymark.sources.delivery import packed_delivery
from waymark.sources.jdbc import Database
from waymark.sources.store import Store
from waymark.sources.tables import ParquetFolder, read_table, read_tables


def write_users(spark: SparkSession, folder: str) -> DataFrame:
    """Append the users to an empty store and read them back."""
    return _copy_tables_to_store(spark, folder, "users").read("users")


def write_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Append the activities to an empty store and read them back."""
    return _copy_tables_to_store(spark, folder, "activities").read("activities")


def write_trackpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Append the trackpoints to an empty store and read them back."""
    return _copy_tables_to_store(spark, folder, "trackpoints").read("trackpoints")


def jdbc_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the core tables to the configured JDBC database, read them back and return the enriched trackpoints."""
    database = Database.configured(spark)
    database.replace_tables(ParquetFolder(spark, folder))
    return enrich_points(*map(database.read, CORE_TABLES))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged points and assign sequential IDs from 1, ordered by user, file and line."""
    line_keys_df = read_table(spark, folder, "staged_points").select(*LINE_KEY)
    return ids.assign_ids(
        deduplicate_log_lines(line_keys_df), LINE_KEY, sized_by=line_keys_df
    )


def append_trackpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged points, with IDs and activity tags, to a copy of the trackpoints and return the new rows."""
    store = _copy_tables_to_store(spark, folder, "trackpoints")
    return loading.append_staged_points(
        *read_tables(spark, folder, "staged_points", "activities"), store
    )


def upsert_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming labels into a copy of the activities table."""
    tables = ParquetFolder(spark, folder)
    return repairs.upsert_activities(
        tables.read("activities"), packed_delivery(tables), Store.temporary(spark)
    )


def retag_trackpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trackpoints with recomputed activity IDs and return the changes."""
    return repairs.retag_trackpoints(
        *read_tables(spark, folder, "activities", "trackpoints"), Store.temporary(spark)
    )


def undo_double_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated activities and trackpoints, and return the removed duplicates."""
    return repairs.deduplicate_tables(
        *read_tables(spark, folder, "activities", "trackpoints"), Store.temporary(spark)
    )


def clean_trackpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid points with short altitude gaps interpolated, and return every point's validation status."""
    return cleaning.clean_trackpoints(
        read_table(spark, folder, "trackpoints"), Store.temporary(spark)
    )


def export_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tracks as GeoJSON features and read them back."""
    export_path = new_scratch_path(spark, "geojson")
    geojson.write_features(
        trips.build_map_tracks(
            *read_tables(spark, folder, "activities", "trackpoints")
        ),
        export_path,
    )
    return geojson.read_features(spark, export_path)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the default user from a copy of the tables and return the deleted and remaining row counts."""
    store = _copy_tables_to_store(spark, folder, *CORE_TABLES)
    erasure.erase_users(store, [DEFAULT_USER])
    return erasure.erasure_account(ParquetFolder(spark, folder), store)


def reclaim_store_space(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and storage usage after vacuuming a store, first following a reload and then a drop."""
    store = _copy_tables_to_store(spark, folder, *CORE_TABLES)

    def reclaim_and_collect_stats(stage: str) -> list[tuple]:
        store.reclaim()
        row_counts = {
            name: store.read(name).count() for name in CORE_TABLES if store.exists(name)
        }
        return [
            (stage, name, row_counts.get(name), *store.space(name))
            for name in CORE_TABLES
        ]

    store.replace(**{name: store.read(name) for name in CORE_TABLES})
    reload_stats = reclaim_and_collect_stats("reloaded")
    store.drop()
    schema = "stage STRING, table_name STRING, row_count LONG, stored_bytes LONG, unused_bytes LONG"
    return spark.createDataFrame(
        reload_stats + reclaim_and_collect_stats("dropped"), schema
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate or null keys in the core tables, the staged points, and the users table after a plain append."""
    tables = ParquetFolder(spark, folder)
    keys_by_table = {name: tables.read(name).select("id") for name in CORE_TABLES}
    keys_by_table["staged_points"] = tables.read("staged_points").select(*LINE_KEY)
    keys_by_table["users_after_append"] = keys_by_table["users"].union(
        tables.read("user_folders")
    )
    return audits.check_primary_keys(keys_by_table)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each of the three foreign keys."""
    return audits.check_foreign_keys(*read_tables(spark, folder, *CORE_TABLES))


def user_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's trackpoints with missing values, invalid values or incorrect activity tags."""
    return audits.user_data_quality(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def _copy_tables_to_store(spark: SparkSession, folder: str, *table_names: str) -> Store:
    store = Store.temporary(spark)
    store.append(**{name: read_table(spark, folder, name) for name in table_names})
    return store
