"""Small synthetic test tables with edge-case rows and skewed keys that account for a third of all rows."""

import math
import random
from datetime import datetime, timedelta

BUSY_USER, BUSY_ACTIVITY = "112", 7
USERS = [BUSY_USER, "010", "10", "Zoë", "_x", "a b", "𠮷", "ｚ"]

# Random walks start at the default position, the equator, the antimeridian or the North Pole.
_START_COORDINATES = [
    (39.916, 116.397),
    (39.916, 116.397),
    (-0.0004, 0.0003),
    (-16.5, 179.9995),
    (89.9994, 20.0),
]
# Start times cover a DST gap, a DST overlap, a year boundary and the hour before the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2008, 3, 9, 1, 30),
    datetime(2008, 11, 2, 0, 50),
    datetime(2007, 12, 31, 23),
    datetime(1969, 12, 31, 23),
]
_TIME_GAPS_S = [0, 1, 1, 5, 20, 30, 59, 60, 60, 61, 120, 299] * 3 + [
    300,
    301,
    3599,
    3600,
]
_MODES = ["walk"] * 5 + [
    "Walk",
    "WALK",
    "taxi",
    "Taxi",
    "bus",
    "bike",
    "walk ",
    "táxi",
    "步行",
    "",
    None,
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, 240.5, -1e300]
_ID_LINES = [*USERS[:2], "10 ", "Zoë\r", "_x\r\r", "", " \t", "112", *USERS[5:], "999"]
_FILE_NAMES = [
    "a.plt",
    "_hidden.plt",
    ".dot",
    "b c.PLT",
    "log.gz",
    "12:30 [1]*%20#?",
    "é",
    "labels.txt",
]

# Deliberately corrupted or unusual log lines.
MALFORMED_LOG_LINES = [
    "n/a,2,0,3,4,2008-06-01,10:00:00",
    "NaN,2,0,3,4,2008-06-01,10:00:00",
    "1e999,2,0,3,4,2008-06-01,10:00:00",
    "0x1p3,2,0,3,4,2008-06-01,10:00:00",
    "1d,2,0,3,4,2008-06-01,10:00:00",
    "١,2,0,3,4,2008-06-01,10:00:00",
    "1, 2,0,3,4,2008-06-01,10:00:00",
    "1,2,0,,4,2008-06-01,10:00:00",
    "1,2,0,2147483648,4,2008-06-01,10:00:00",
    "1,2,0,-2147483649,4,2008-06-01,10:00:00",
    "1,2,0,3,4,2008-06-01",
    "1,2,0,3,4,2009-02-29,10:00:00",
    "1,2,0,3,4,2008-6-01,10:00:00",
    "1,2,0,3,4,2008-06-01,24:00:00",
    "1,2,0,3,4,2008-06-01,10:00:60",
    "1,2,0,3,4,2008-06-01,10:00",
    "1,2,0,3,4,2008-06-01,10:00:00.5",
    "1,2,0,3,4,2008-06-01,10:00:00 ,extra",
]
EDGE_CASE_LOG_LINES = [
    " \t+1.5,-2e-1,any thing,2147483647.9,4E+2,2008-02-29,0:00:00,extra,\t ",
    "1,2,,-2147483648.9,4,2008-03-09,2:30:00",
    "240,516,0,-0.9,4,1969-12-31,23:59:59",
]
# Deliberately corrupted label lines.
MALFORMED_LABEL_LINES = [
    "2008/06/01 10:00:00\t2008/06/01 11:00:00\t",
    "2008/06/01 10:00:00 2008/06/01 11:00:00 walk",
    "2008-06-01 10:00:00\t2008/06/01 11:00:00\twalk",
    "2008/06/01 10:00:00\t2008/06/31 11:00:00\twalk",
    "2008/06/01 10:00:00\t2008/06/01 11:00:00\t" + "x" * 31,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    activities = _generate_activities(rng)
    logs = [
        (user, file_name, _generate_random_walk(rng, rng.randrange(25)))
        for user in USERS
        for file_name in rng.sample(_FILE_NAMES, 3)
    ]
    return {
        "users": [
            (user, rng.choice([True, True, False, None]))
            for user in [*USERS[:-1], "idle"]
        ],
        "activities": activities,
        "trackpoints": _generate_trackpoints(rng, activities),
        "staged_points": _generate_staged_points(
            rng, [*logs, (BUSY_USER, "long.plt", _generate_clock_anomaly_log(rng))]
        ),
        "time_probes": _generate_probes(rng, activities),
        "places": _generate_places(rng),
        "user_folders": [(user,) for user in [*USERS[2:], "no files"]],
        "labeled_ids": [(line,) for line in _ID_LINES],
        "label_files": _generate_label_files(rng, activities),
        "trajectory_files": _generate_log_files(rng, logs),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(minutes=rng.randrange(90))


def _generate_activities(rng: random.Random) -> list[tuple]:
    rows = [
        (
            BUSY_ACTIVITY,
            BUSY_USER,
            "walk",
            _BASE_TIMESTAMPS[0],
            _BASE_TIMESTAMPS[0] + timedelta(minutes=20),
        )
    ]
    for activity_id in rng.sample([-3, 0, 2**40, *range(10, 150)], 143):
        start = _random_timestamp(rng)
        end = start + timedelta(
            seconds=rng.choice(
                [0, 1, 60, 300, 600, 600, 1200, 3599, 3600, -4000, 700_000]
            )
        )
        label = (rng.choice([BUSY_USER] * 4 + USERS), rng.choice(_MODES), start, end)
        edge_cases = [
            (*label[:2], None, end),
            (*label[:3], None),
            rng.choice(rows)[1:],
            rows[0][1:],
        ]
        rows.append(
            (activity_id, *(rng.choice(edge_cases) if rng.random() < 0.25 else label))
        )
    return [
        *rows,
        (500, "010", "boat", datetime(2007, 1, 1), datetime(2011, 5, 5, 5, 5, 5)),
    ]


def _generate_random_walk(rng: random.Random, length: int) -> list[tuple]:
    """Generate GPS readings (lat, lon, altitude, day number, time) with movement, stops and occasional position jumps."""
    (lat, lon), time, step_stddev = (
        rng.choice(_START_COORDINATES),
        _random_timestamp(rng),
        0.0004,
    )
    readings = []
    for _ in range(length):
        step_stddev = (
            rng.choice([0.0, 0.0001, 0.0004, 0.003])
            if rng.random() < 0.1
            else step_stddev
        )
        lat = min(lat + rng.gauss(0, step_stddev), 90.0)
        lon = (lon + rng.gauss(0, step_stddev) + 180) % 360 - 180
        time += timedelta(
            seconds=rng.choice(_TIME_GAPS_S) if rng.random() < 0.97 else -900
        )
        days = (time - datetime(1899, 12, 30)) / timedelta(days=1) + rng.choice(
            [0] * 9 + [0.3]
        )
        altitude = rng.choice(
            [rng.randrange(-50, 200)] * 8 + [-777, 2**31 - 1, -(2**31)]
        )
        readings.append((lat - rng.choice([0] * 30 + [0.4]), lon, altitude, days, time))
    return readings


def _generate_clock_anomaly_log(rng: random.Random) -> list[tuple]:
    """Generate a long log whose timestamps advance, jump back by months, and finally repeat a single value."""
    walks = sorted(
        (_generate_random_walk(rng, 50) for _ in range(5)), key=lambda walk: walk[0][-1]
    )
    return [*walks[0], *walks[2], *walks[1], *walks[3], *walks[4], *[walks[4][-1]] * 40]


def _corrupt_reading(rng: random.Random, reading: tuple) -> tuple:
    if rng.random() > 0.08:
        return reading
    field_index = rng.randrange(len(reading))
    value = (
        rng.choice(_EDGE_CASE_NUMBERS)
        if isinstance(reading[field_index], float)
        else None
    )
    return (*reading[:field_index], value, *reading[field_index + 1 :])


def _generate_trackpoints(rng: random.Random, activities: list[tuple]) -> list[tuple]:
    rows = [
        (BUSY_ACTIVITY, BUSY_USER, *_corrupt_reading(rng, reading))
        for reading in _generate_clock_anomaly_log(rng)
        + _generate_clock_anomaly_log(rng)
    ]
    for user in [*USERS, "stranger"] * 5:
        activity_ids = [
            None,
            9999,
            *(row[0] for row in activities if row[1] == user),
            *(row[0] for row in activities[:3]),
        ]
        activity_id = rng.choice(activity_ids)
        for reading in _generate_random_walk(rng, rng.randrange(1, 40)):
            activity_id = (
                rng.choice(activity_ids) if rng.random() < 0.05 else activity_id
            )
            rows.append((activity_id, user, *_corrupt_reading(rng, reading)))
    rows += rng.sample(rows, 40)
    rows += [
        (None, f"edge {n}", lat, 116.397, 0, 0.0, _BASE_TIMESTAMPS[0])
        for n, lat in enumerate([39.915, 39.917, 39.917])
    ]
    return [
        (point_id, *row)
        for point_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_staged_points(rng: random.Random, logs: list[tuple]) -> list[tuple]:
    rows = []
    for user, file_name, readings in logs:
        line_no = 6
        for reading in readings:
            line_no += rng.choice([1] * 9 + [2, 700])
            sent_at = reading[-1] + timedelta(
                seconds=rng.choice([5] * 8 + [-60, 4000, 86400, 86401, 30_000_000])
            )
            rows.append(
                (user, file_name, line_no, *_corrupt_reading(rng, reading), sent_at)
            )
    return rows + rng.sample(rows, 40) + [rows[-1]] * 30


def _generate_probes(rng: random.Random, activities: list[tuple]) -> list[tuple]:
    boundaries = [
        (row[1], boundary) for row in activities for boundary in row[3:] if boundary
    ]
    probes = [
        (user, boundary + timedelta(seconds=rng.choice([-1, 0, 1])))
        for user, boundary in rng.sample(boundaries, 120)
    ]
    probes += [
        (None, _BASE_TIMESTAMPS[0]),
        (BUSY_USER, None),
        ("stranger", _BASE_TIMESTAMPS[1]),
        *[probes[0]] * 60,
    ]
    return [(probe_id, *probe) for probe_id, probe in enumerate(probes)]


def _generate_places(rng: random.Random) -> list[tuple]:
    boxes = [
        (
            min(lat + rng.gauss(0, 0.002), 90.0),
            lon - abs(rng.gauss(0, 0.002)),
            rng.choice([0.0005, 0.002, 0.05]),
        )
        for lat, lon in _START_COORDINATES[:4] * 4
    ]
    boxes += [
        (39.916, 116.397, tolerance)
        for tolerance in (0.001, 0.0, -1.0, math.nan, 3.0, 5000.0)
    ]
    boxes += [(240.5, 116.397, 0.5), (-16.5, -179.9999, 0.001), (math.nan, 0.0, 1.0)]
    return [
        (place_id, "place", None, *box)
        for place_id, box in zip(rng.sample(range(99), len(boxes)), boxes)
    ]


def _build_file_content(rng: random.Random, header: list[str], lines: list[str]) -> str:
    newline = rng.choice(["\n", "\r\n"])
    lines_with_blanks = [
        text
        for line in lines
        for text in ([line, " "] if rng.random() < 0.1 else [line])
    ]
    return newline.join(header + lines_with_blanks) + rng.choice(["", newline])


def _generate_label_files(rng: random.Random, activities: list[tuple]) -> list[tuple]:
    files = []
    for user in USERS:
        intervals = [
            row[3:]
            for row in activities + _generate_activities(rng)
            if row[1] == user and all(row[3:])
        ]
        lines = [
            f"{start:%Y/%m/%d} {start.hour}:{start:%M:%S}\t{end:%Y/%m/%d %H:%M:%S}\t{rng.choice(_MODES[:-1])}\tnote"
            for start, end in rng.choices(intervals, k=len(intervals))
        ]
        files.append(
            (
                user,
                _build_file_content(
                    rng,
                    ["header"],
                    lines + [rng.choice(MALFORMED_LABEL_LINES)] * (user == "a b"),
                ),
            )
        )
    return [*files, ("999", "")]


def _generate_log_files(rng: random.Random, logs: list[tuple]) -> list[tuple]:
    header = ["", EDGE_CASE_LOG_LINES[1], "", "x", "y", "z"]
    contents = {
        (user, file_name): _build_file_content(
            rng,
            header,
            ["{},{},0,{},{},{:%Y-%m-%d,%H:%M:%S}".format(*row) for row in readings],
        )
        for user, file_name, readings in logs
    }
    for i, line in enumerate(MALFORMED_LOG_LINES):
        contents[BUSY_USER, f"bad {i}"] = _build_file_content(
            rng, header, [EDGE_CASE_LOG_LINES[0], line, line]
        )
    max_length_log = "\n" * 2506 + EDGE_CASE_LOG_LINES[1]
    edge_case_files = {
        "empty": "",
        "short": "a\nb",
        "longest": max_length_log,
        "too long": f"{max_length_log}\n",
        "copy": max_length_log,
    }
    edge_case_files["unusual"] = _build_file_content(rng, header, EDGE_CASE_LOG_LINES)
    contents.update(
        {("010", file_name): text for file_name, text in edge_case_files.items()}
    )
    return [
        (user, file_name, text, _random_timestamp(rng))
        for (user, file_name), text in contents.items()
    ]
