"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIME = DoubleType(), TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GPS_READING_COLUMNS = {
    "lat": DOUBLE,
    "lon": DOUBLE,
    "altitude": INT,
    "date_days": DOUBLE,
    "date_time": TIME,
}

SCHEMAS = {
    # Store tables.
    "users": build_schema(id=TEXT, has_labels=FLAG),
    "activities": build_schema(
        id=LONG,
        user_id=TEXT,
        transportation_mode=TEXT,
        start_date_time=TIME,
        end_date_time=TIME,
    ),
    "trackpoints": build_schema(
        id=LONG, activity_id=LONG, user_id=TEXT, **_GPS_READING_COLUMNS
    ),
    "rejected_points": build_schema(
        id=LONG, activity_id=LONG, user_id=TEXT, **_GPS_READING_COLUMNS, verdict=TEXT
    ),
    # Ingestion metadata.
    "logs": build_schema(log_no=LONG, user_id=TEXT, file_name=TEXT),
    "finished_logs": build_schema(log_no=LONG),
    "quarantine": build_schema(
        user_id=TEXT, file_kind=TEXT, file_name=TEXT, line_no=LONG, bad_line=TEXT
    ),
    "malformed_lines": build_schema(
        user_id=TEXT, file_kind=TEXT, file_name=TEXT, line_no=LONG, bad_line=TEXT
    ),
    # Raw delivery contents in tabular form.
    "user_folders": build_schema(user_id=TEXT),
    "labeled_ids": build_schema(line_text=TEXT),
    "label_files": build_schema(user_id=TEXT, file_text=TEXT),
    "trajectory_files": build_schema(
        user_id=TEXT, file_name=TEXT, file_text=TEXT, uploaded_at=TIME
    ),
    # Points not yet assigned an ID or tagged with an activity.
    "parsed_points": build_schema(
        user_id=TEXT, source_file=TEXT, line_no=LONG, **_GPS_READING_COLUMNS
    ),
    "staged_points": build_schema(
        user_id=TEXT,
        source_file=TEXT,
        line_no=LONG,
        **_GPS_READING_COLUMNS,
        uploaded_at=TIME
    ),
    # Lookup inputs.
    "time_probes": build_schema(probe_id=LONG, user_id=TEXT, probe_time=TIME),
    "places": build_schema(
        place_id=LONG,
        place_name=TEXT,
        category=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        tolerance_deg=DOUBLE,
    ),
}

# Foreign key dependency order: parent tables first.
CORE_TABLES = ("users", "activities", "trackpoints")
ACTIVITY_COUNT_VIEW = "user_activity_count"

# Natural keys for a log and for a point that has no ID yet.
LOG_KEY = ("user_id", "source_file")
LINE_KEY = (*LOG_KEY, "line_no")
