from datetime import datetime

from tests.awkward import (
    MALFORMED_LABEL_LINES,
    MALFORMED_LOG_LINES,
    EDGE_CASE_LOG_LINES,
)
from tests.support import assert_rows_equal, table
from tests.tiny_tree import FILLER_LINE
from waymark.sources.parsing import parse_labeled_user_ids, parse_labels, parse_logs

HEADER = "\n" * 6


def parse_log_texts(spark, texts_by_file):
    files = [
        {"user_id": "u", "file_name": name, "file_text": text}
        for name, text in texts_by_file.items()
    ]
    return parse_logs(table(spark, "trajectory_files", files).drop("uploaded_at"))


def test_parses_edge_case_log_lines_into_typed_columns(spark):
    points_df = parse_log_texts(
        spark, {"f": HEADER + "\r\n\r\n".join(EDGE_CASE_LOG_LINES)}
    ).rows()
    assert_rows_equal(
        points_df,
        [
            ("u", "f", 7, 1.5, -0.2, 2**31 - 1, 400.0, datetime(2008, 2, 29)),
            ("u", "f", 9, 1.0, 2.0, -(2**31), 4.0, datetime(2008, 3, 9, 2, 30)),
            ("u", "f", 11, 240.0, 516.0, 0, 4.0, datetime(1969, 12, 31, 23, 59, 59)),
        ],
    )


def test_malformed_log_line_quarantines_entire_file(spark):
    parsed = parse_log_texts(
        spark,
        {line: f"{HEADER}{FILLER_LINE}\n{line}\n" for line in MALFORMED_LOG_LINES},
    )
    assert parsed.rows().isEmpty()
    assert_rows_equal(
        parsed.quarantine().select("line_no", "bad_line"),
        [(8, line) for line in MALFORMED_LOG_LINES],
    )


def test_file_size_limit_counts_newlines_not_points(spark):
    max_size_text = HEADER + f"{FILLER_LINE}\n" * 2500
    parsed = parse_log_texts(
        spark,
        {
            "full": max_size_text,
            "one blank more": f"{max_size_text}\n",
            "unended": max_size_text + FILLER_LINE,
        },
    )
    assert_rows_equal(
        parsed.rows().groupBy("source_file").count(),
        [("full", 2500), ("unended", 2501)],
    )


def test_label_modes_are_preserved_verbatim(spark):
    modes = ["", " Bus", "步" * 30]
    text = "header\n" + "".join(
        f"2008/06/01 9:00:00\t2008/06/01 08:00:00\t{mode}\tnote\r\n" for mode in modes
    )
    labels_df = parse_labels(table(spark, "label_files", [("u", text)])).rows()
    timestamps = (datetime(2008, 6, 1, 9), datetime(2008, 6, 1, 8))
    assert_rows_equal(
        labels_df.drop("source_file"),
        [("u", line_no, mode, *timestamps) for line_no, mode in enumerate(modes, 2)],
    )


def test_malformed_label_lines_are_quarantined(spark):
    parsed = parse_labels(
        table(
            spark,
            "label_files",
            [(line, f"header\n{line}") for line in MALFORMED_LABEL_LINES],
        )
    )
    assert_rows_equal(
        parsed.quarantine().select("bad_line"),
        [(line.strip(),) for line in MALFORMED_LABEL_LINES],
    )


def test_labeled_user_ids_strip_only_one_trailing_carriage_return(spark):
    lines_df = table(
        spark,
        "labeled_ids",
        [(line,) for line in ["1", "1\r", "2 ", "3\r\r", "", " \t", "\r"]],
    )
    assert_rows_equal(parse_labeled_user_ids(lines_df), [("1",), ("2 ",), ("3\r",)])
