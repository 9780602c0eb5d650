"""A synthetic raw dataset for tests, small enough to compute every expected result by hand."""

from pathlib import Path

LABELS = {
    "000": ["2008/06/01 10:00:00\t2008/06/01 11:00:00\tcar"],
    "010": [
        "2007/12/31 22:00:00\t2008/01/01 03:30:00\tbus",
        "2008/03/01 08:00:00\t2008/03/01 08:59:59\ttaxi",
        "2008/03/02 09:00:00\t2008/03/02 09:30:00\twalk",
    ],
    "112": [
        "2008/06/01 10:00:00\t2008/06/01 10:10:00\twalk",
        "2008/06/01 10:07:00\t2008/06/01 11:30:00\tbus",
        "2009/01/05 12:00:00\t2009/01/05 12:10:00\twalk",
    ],
}

# Fields: user, file, time, lat, lon, altitude, and the expected activity ID under interval and cursor matching.
# Activity IDs follow the order of LABELS, skipping user 000, who is not in labeled_ids.txt.
POINTS = [
    ("000", "a.plt", "2008-06-01,10:03:00", 39.9165, 116.3975, 50, None, None),
    ("010", "a.plt", "2008-03-02,09:00:00", 39.900, 116.3, 10, 3, 2),
    ("010", "a.plt", "2008-03-02,09:04:59", 39.901, 116.3, 20.9, 3, 3),
    ("010", "a.plt", "2008-03-02,09:09:58", 39.902, 116.3, -5.7, 3, 3),
    ("010", "a.plt", "2008-03-02,09:10:00", 39.903, 116.3, 5, 3, 3),
    ("112", "a.plt", "2008-06-01,09:59:59", 39.915, 116.397, 90, None, None),
    ("112", "a.plt", "2008-06-01,10:00:00", 39.916, 116.397, 100, 4, 4),
    ("112", "a.plt", "2008-06-01,10:01:00", 39.917, 116.397, -777, 4, 4),
    ("112", "a.plt", "2008-06-01,10:06:00", 39.918, 116.397, 130, 4, 4),
    ("112", "a.plt", "2008-06-01,10:08:00", 39.919, 116.397, 120, 4, 4),
    ("112", "a.plt", "2008-06-01,10:10:00", 39.920, 116.397, 500, 5, 5),
    ("112", "a.plt", "2008-06-01,11:30:00", 39.921, 116.397, 500, None, None),
    ("112", "b.plt", "2009-01-05,12:00:00", 40.000, 116.0, 0, 6, 5),
    ("112", "b.plt", "2009-01-05,12:01:00", 40.001, 116.0, 7, 6, 6),
]
FILLER_LINE = "10.0,10.0,0,0,0,2010-01-01,00:00:00"
LOADED_POINT_COUNT = len(POINTS) + 2500


def write_sample_dataset(root: Path, newline: str = "\n") -> str:
    (root / "Data" / "020" / "Trajectory").mkdir(parents=True)
    _write(root / "labeled_ids.txt", ["010", "", "112", "999"], newline)
    for user, lines in LABELS.items():
        _write(root / "Data" / user / "labels.txt", ["header", *lines], newline)
    logs = {
        ("000", "max.plt"): [FILLER_LINE] * 2500,
        ("000", "over.plt"): [FILLER_LINE] * 2501,
    }
    for user, file_name, time, lat, lon, altitude, *_ in POINTS:
        logs.setdefault((user, file_name), []).append(
            f"{lat},{lon},0,{altitude},0,{time}"
        )
    for (user, file_name), lines in logs.items():
        write_log(root, user, file_name, lines, newline)
    return str(root)


def write_log(
    root: Path | str, user: str, file_name: str, lines: list[str], newline: str = "\n"
) -> None:
    _write(
        Path(root, "Data", user, "Trajectory", file_name),
        ["header"] * 6 + lines,
        newline,
    )


def _write(path: Path, lines: list[str], newline: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + newline for line in lines).encode())
