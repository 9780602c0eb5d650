"""Parse GPS logs and label files into typed rows.

Lines end in LF or CRLF. Data lines are those after the header that are non-empty after trimming spaces, tabs and CRs
from both ends. Extra fields are ignored. Loading is all-or-nothing per file: a single malformed data line quarantines
the whole file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.readings import is_finite
from waymark.runtime import broadcast_if_small, materialize
from waymark.sources.tables import conform_to_schema

LOG_KIND, LABELS_KIND = "trajectory", "labels"
LABELS_FILE = "labels.txt"
FILE_KEY = ["user_id", "file_kind", "file_name"]

LOG_HEADER_LINES = 6
LABEL_HEADER_LINES = 1
# Logs with more newlines than the header plus 2,500 points require are skipped entirely.
MAX_LOG_NEWLINES = LOG_HEADER_LINES + 2500
MAX_MODE_LENGTH = 30

# Casts are more lenient than the file formats (spaces, "NaN", hexadecimal, short dates), so also validate by regex.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_LOG_LINE_PATTERN = rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN},[^,]*+,{_NUMBER_PATTERN},{_NUMBER_PATTERN},{_YEAR_PATTERN}-\d\d-\d\d,{_TIME_PATTERN}(?:,|\z)"
_LABEL_LINE_PATTERN = rf"\A(?:{_YEAR_PATTERN}/\d\d/\d\d {_TIME_PATTERN}\t){{2}}"


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed data lines, with the source file's columns, ``line_no``, the typed fields and ``bad_line``.

    ``line_no`` is the 1-based physical line number. ``bad_line`` is the text of a malformed line, and null otherwise.
    """

    lines: DataFrame
    _quarantine: DataFrame | None = None

    def materialized(self) -> "ParsedFiles":
        """Materialize the parsed lines and the quarantine, so the files are read and validated only once."""
        lines_df = materialize(self.lines)
        return ParsedFiles(lines_df, materialize(ParsedFiles(lines_df).quarantine()))

    def malformed_lines(self) -> DataFrame:
        """Return every malformed line with its file and line number."""
        return conform_to_schema(
            self.lines.where(F.col("bad_line").isNotNull()), "malformed_lines"
        )

    def quarantine(self) -> DataFrame:
        """Return one row per malformed file, with its first malformed line."""
        if self._quarantine is not None:
            return self._quarantine
        first_bad_line = F.min(F.struct("line_no", "bad_line")).alias("first")
        return (
            self.malformed_lines()
            .groupBy(FILE_KEY)
            .agg(first_bad_line)
            .select(*FILE_KEY, "first.*")
        )

    def rows(self) -> DataFrame:
        """Return the parsed rows from files that are not quarantined."""
        malformed_files_df = broadcast_if_small(self.quarantine().select(FILE_KEY))
        valid_df = self.lines.join(malformed_files_df, FILE_KEY, "left_anti")
        return valid_df.drop("file_kind", "bad_line").withColumnRenamed(
            "file_name", "source_file"
        )


def parse_labeled_user_ids(labeled_ids_df: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in the labeled IDs list. Only a single trailing CR is stripped."""
    lines_df = labeled_ids_df.where(F.col("line_text").rlike(r"(?U)\S"))
    return lines_df.select(
        F.regexp_replace("line_text", r"\r\z", "").alias("user_id")
    ).distinct()


def is_oversize() -> Column:
    """Return whether a log exceeds the line limit. The directory reader sets ``file_text`` to null for such logs."""
    newline_count = F.octet_length("file_text") - F.octet_length(
        F.replace("file_text", F.lit("\n"))
    )
    return F.col("file_text").isNull() | (newline_count > MAX_LOG_NEWLINES)


def parse_logs(files_df: DataFrame) -> ParsedFiles:
    """Parse logs (``user_id``, ``file_name``, ``file_text``), skipping oversize files.

    The line format is ``lat,lon,ignored,altitude,date_days,yyyy-MM-dd,H:mm:ss``. Altitude is truncated toward zero.
    """
    lines_df = _split_data_lines(
        files_df.where(~is_oversize()).withColumn("file_kind", F.lit(LOG_KIND)),
        LOG_HEADER_LINES,
        ",",
    )
    fields = {
        "lat": _get_field(0).try_cast("double"),
        "lon": _get_field(1).try_cast("double"),
        "altitude": _get_field(3).try_cast("double").try_cast("int"),
        "date_days": _get_field(4).try_cast("double"),
        "date_time": F.concat_ws(" ", _get_field(5), _get_field(6)).try_cast(
            "timestamp_ntz"
        ),
    }
    numbers_are_finite = (
        is_finite("lat")
        & is_finite("lon")
        & F.isnotnull("altitude")
        & is_finite("date_days")
    )
    return _build_parsed_files(
        lines_df,
        fields,
        F.col("line").rlike(_LOG_LINE_PATTERN)
        & numbers_are_finite
        & F.isnotnull("date_time"),
    )


def parse_labels(files_df: DataFrame) -> ParsedFiles:
    """Parse label files (``user_id``, ``file_text``).

    Each line has a tab-separated start time, end time and transportation mode, with times as ``yyyy/MM/dd H:mm:ss``.
    The mode is not normalized, and the end time is not validated against the start time.
    """
    label_files_df = files_df.withColumns(
        {"file_kind": F.lit(LABELS_KIND), "file_name": F.lit(LABELS_FILE)}
    )
    start, end = (
        F.translate(_get_field(index), "/", "-").try_cast("timestamp_ntz")
        for index in (0, 1)
    )
    fields = {
        "transportation_mode": _get_field(2),
        "start_date_time": start,
        "end_date_time": end,
    }
    is_well_formed = (
        F.col("line").rlike(_LABEL_LINE_PATTERN)
        & F.isnotnull("start_date_time")
        & F.isnotnull("end_date_time")
        & (F.length("transportation_mode") <= MAX_MODE_LENGTH)
    )
    return _build_parsed_files(
        _split_data_lines(label_files_df, LABEL_HEADER_LINES, "\t"),
        fields,
        is_well_formed,
    )


def _split_data_lines(
    files_df: DataFrame, header_lines: int, separator: str
) -> DataFrame:
    file_cols = [name for name in files_df.columns if name != "file_text"]
    raw_lines_df = files_df.select(
        *file_cols, F.posexplode(F.split("file_text", "\n")).alias("index", "raw_line")
    )
    line_no = (F.col("index") + 1).cast("long")
    return (
        raw_lines_df.where(line_no > header_lines)
        .select(
            *file_cols,
            line_no.alias("line_no"),
            F.btrim("raw_line", F.lit(" \t\r")).alias("line"),
        )
        .where(F.col("line") != "")
        .withColumn("fields", F.split("line", separator))
    )


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _build_parsed_files(
    lines_df: DataFrame, fields: dict[str, Column], is_well_formed: Column
) -> ParsedFiles:
    bad_line = F.when(is_well_formed, None).otherwise(F.col("line"))
    return ParsedFiles(
        lines_df.withColumns(fields)
        .withColumn("bad_line", bad_line)
        .drop("line", "fields")
    )
