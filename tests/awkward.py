"""Generate a small, dense synthetic dataset for all tables, with deliberately corrupted values.

Low-cardinality airports, dates and times make ties and boundary values common. The data is skewed: one flight key
accounts for about a third of the flights and corrections. Any column may contain null or invalid values.
"""

import datetime
import random

from gateclock.schema import CAUSES, FLIGHT_KEY, FLIGHTS, MEASURES
from tests.builders import airport, make_timestamp, day, make_file_lines, make_flight

CODES = ["QHB", "QHB", "XLM", "XLM", "AAA", "BBB", "CCC"]
EDGE_CASE_CODES = [
    "qhb",
    "QHB ",
    "",
    "ÄÖÜ",
    "SS",
    "\U0001f6eb",
    "ｚ",
    "DDD",
    "EEE",
    "FFF",
]
EDGE_CASE_NUMBERS = [
    float("nan"),
    float("inf"),
    -3e10,
    2147483648.0,
    0.9,
    -0.9,
    1.5,
    2.0,
    -1.0,
    14.99,
    4000.0,
    -2000.0,
]
EDGE_CASE_FIELDS = [
    "",
    '""',
    "NA",
    "NaN",
    "1d",
    "0x1p3",
    " 7 ",
    '"1,250.00"',
    "3e10",
    "-3.90",
    "0012",
    "+.5",
    "1e2",
    " ",
]
DAYS = [0, 1, 1, 1, 2, 3, 4, *range(24, 66), 69, 95, 307, 330, 340, 365, 366]


def _random_flight(rng: random.Random) -> dict:
    delay = rng.choice([-20, -5, 0, 0, 5, 14, 15, 30, 31, 60, 200])
    row = make_flight(
        rng.choice(CODES),
        rng.choice(CODES),
        on=rng.choice(DAYS),
        airline=rng.choice(["ZQ", "ZQ", "XA", "XB"]),
        number=rng.choice([1125, 1125, 12, -7]),
        tail_number=rng.choice(["T1", "T1", "T2", "T3", "t1", " ", ""]),
        origincityname=rng.choice(['Port "Nowhere", QR', "Zürich, QS"]),
        crsdeptime=rng.randrange(24) * 100 + rng.choice([0, 15, 30, 45, 59]),
        depdelay=delay,
        arrdelay=delay + rng.choice([-15, 0, 0, 15]),
        taxiout=rng.randrange(5, 40),
        airtime=rng.randrange(30, 200),
        cancelled=int(rng.random() < 0.12),
        cancellationcode=rng.choice(["A", "B", "C", "D", "b", ""]),
        diverted=int(rng.random() < 0.05),
        crselapsedtime=rng.choice([45, 60, 60, 90, 135, 1500, 0, -25]),
        distance=rng.choice([0, -5, 60, 249, 250, 885, 2750]),
        **{column: rng.choice([None, 0, 0, 15, 30, -15]) for column in CAUSES.values()},
    )
    if rng.random() < 0.3:
        row |= dict(zip(FLIGHT_KEY, (day(1), "ZQ", 1125, "QHB", "XLM")))
    edge_cases = dict.fromkeys(MEASURES, EDGE_CASE_NUMBERS) | dict.fromkeys(
        ("origin", "dest", "reporting_airline"), EDGE_CASE_CODES
    )
    for name, choices in (edge_cases | {"crsdeptime": [2400, 1275, -1]}).items():
        if rng.random() < 0.03:
            row[name] = rng.choice(choices)
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _random_flights(rng: random.Random) -> list[dict]:
    rows = [_random_flight(rng) for _ in range(4000)]
    rows += rng.choices(rows, k=200) + [make_flight(None, None, arrdelay=None)] * 120
    int32_max = 2**31 - 1
    rows.append(
        make_flight(
            depdelay=int32_max + 0.5,
            arrdelay=-int32_max - 1.5,
            distance=int32_max,
            tail_number="T2",
        )
    )
    rows.append(
        make_flight(
            crsdeptime=None,
            crselapsedtime=int32_max,
            **dict.fromkeys(MEASURES, int32_max),
        )
    )
    rng.shuffle(rows)
    return rows


def _random_corrections(rng: random.Random) -> list[dict]:
    rows = []
    for correction_id in rng.sample(range(-50, 5000), 700):
        issued_at = make_timestamp(
            rng.choice([0, 1, 2, 2, 30, 31, 32, 60, 70, 400]), rng.choice([0, 0, 23])
        )
        lag = datetime.timedelta(
            days=rng.choice([0, 1, 1, 40, 90]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        rows.append(
            _random_flight(rng)
            | {
                "correction_id": correction_id,
                "issued_at": None if rng.random() < 0.03 else issued_at,
                "received_at": issued_at + lag,
                "change_kind": rng.choice(
                    ["upsert"] * 8 + ["delete"] * 3 + ["UPSERT", None]
                ),
                "remark": rng.choice([None, "made-up remark"]),
            }
        )
    return rows + rng.choices(rows, k=80)


def _random_requests(rng: random.Random) -> list[dict]:
    def random_form_value(*choices):
        return rng.choice([None, "", "", *choices])

    return [
        {
            "request_id": request_id,
            "submitted_at": make_timestamp(370, rng.randrange(24)),
            "search_date": rng.choice([None, day(1), day(30), day(200)]),
            "search_origin": random_form_value("qhb", "QHB", "qhb ", "ß", " "),
            "search_dest": random_form_value("xlm", "Aaa", "äöü"),
            "search_airline": random_form_value("zq", "XA"),
            "search_flight_num": random_form_value("1125", "12", "012", "-7"),
        }
        for request_id in range(400)
    ]


def _random_csv_record(rng: random.Random, header: list[str]) -> str:
    row = _random_flight(rng) | {
        "flightdate": rng.choice(
            [day(1), day(1), day(40), "2013-02-30", "3/7/2013", "2013-1-5"]
        )
    }

    def format_field(value) -> str:
        if rng.random() < 0.02:
            return rng.choice(EDGE_CASE_FIELDS)
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else "" if value is None else str(value)
        )

    fields = [format_field(row.get(name.lower())) for name in header] + ["surplus"]
    return ",".join(fields[: rng.choice([len(header)] * 20 + [3, len(header) + 1])])


def _random_csv_lines(
    rng: random.Random, header: list[str], num_records: int
) -> list[str]:
    return [
        ",".join(f'"{name}"' for name in header),
        *(_random_csv_record(rng, header) for _ in range(num_records)),
    ]


def _random_flight_lines(rng: random.Random) -> list[dict]:
    header = [name.title() for name in FLIGHTS.names]
    base_lines = _random_csv_lines(rng, header, 400)
    rows = make_file_lines(
        {
            "ontime_2013_01.csv": [
                "",
                "",
                *base_lines,
                "",
                "   ",
                base_lines[0],
                base_lines[1],
            ],
            "ontime_2013_02.csv": base_lines[:40],
            "ontime_2013_02 (copy).csv": base_lines[:40],
            "ontime_2013_08_resent.csv": base_lines[:40],
            "ontime_2013_08_reordered.csv": [
                base_lines[0],
                *reversed(base_lines[1:40]),
            ],
            "ontime_2013_09.csv": _random_csv_lines(
                rng, [name.upper() for name in reversed(header)], 60
            ),
            "ontime_2013_10.csv": _random_csv_lines(
                rng, [*header[:-2], "Gate.No", ""], 60
            ),
            "ontime_2013_11.csv": _random_csv_lines(rng, [*header, ""], 0),
            "ontime_2013_12.csv": ["", ""],
            "_hidden 50%+é:[x].csv": _random_csv_lines(rng, header, 5),
            "../escaping.csv": _random_csv_lines(rng, header, 5),
            "ontime_2013_03.CSV": base_lines[:5],
            "ontime_2013_03.csv.gz": ["not packed at all"],
            "readme.html": ["<html>"],
        }
    )
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    lookup_lines = [
        "",
        'longitude,"Iata_Code",LATITUDE',
        "1.5,AAA,2",
        "1.5,AAA,2",
        ' 3e1 ," b",NA,x',
        ",,",
        "7",
        " ",
    ]
    return {
        "flights": _random_flights(rng),
        "flight_corrections": _random_corrections(rng),
        "search_requests": _random_requests(rng),
        "flight_lines": _random_flight_lines(rng),
        "airport_lines": make_file_lines({"airports.csv": lookup_lines}),
        "airports": [
            airport("QHB", 40.0, -83.5),
            airport("QHB", 40.0, -83.5),
            airport("QHB", -100.0, 40.0),
            airport("XLM", 40.5, -84.0),
            airport("XLM", 40.5, -84.5),
            airport("AAA", 10.0, 179.9),
            airport("BBB", 10.0, -180.0),
            airport("DDD", 90.0, 0.0),
            airport("EEE", 89.5, 135.0),
            airport("FFF", float("nan"), 1.0),
            airport("SS", None, 1.0),
            airport("ZZZ", 40.1, -83.6),
            airport("", -0.5, 0.0),
            airport(None, 40.0, -83.0),
        ],
    }
