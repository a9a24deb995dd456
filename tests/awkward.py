"""Synthetic tables dense in edge cases that are rare in real data.

Values are sampled from short lists, so ties, rounding midpoints and boundary values are common.
The malformed datetimes and CSV lines are intentional.
"""

import random
from datetime import datetime, timedelta

from tests.builders import CSV_HEADER, NAN, csv_line, trip, parse_utc
from tripmill.schema import TRIP_COLUMNS

BOROUGH_VALUES = ["Midharbor"] * 6 + [
    "Southbeck",
    "Southbeck ",
    "midharbor",
    "Eastmère",
    "",
    None,
]
PICKUP_DATES = [
    "2002-12-31",
    "2022-12-28",
    "2022-12-31",
    "2023-01-01",
    "2023-01-04",
    "2023-02-22",
]
PICKUP_DATES += [
    "2023-02-28",
    "2023-03-01",
    "2023-03-02",
    "2023-03-12",
    "2023-03-18",
    "2031-07-19",
]
PICKUP_DATES += [f"2023-03-{day}" for day in range(22, 32)] + ["2023-04-01"]
PICKUP_TIMES = [
    "00:00:00",
    "01:59:59",
    "02:30:00",
    "05:59:59",
    "06:00:00",
    "09:59:59",
    "10:00:00",
]
PICKUP_TIMES += ["10:01:00", "16:00:00", "19:59:59", "20:00:00", "22:00:00", "23:59:00"]

FAULT_OVERRIDES = [
    *({name: None} for name in TRIP_COLUMNS[2:11]),
    *({name: NAN} for name in TRIP_COLUMNS[5:11]),
    *(
        {name: value}
        for name in ("fare_amount", "trip_distance")
        for value in (0.0, -0.0, -1.0)
    ),
    {"passenger_count": 0},
    {"pickup_latitude": 40.399999},
    {"dropoff_longitude": -73.599999},
    {"pickup_latitude": -73.9, "pickup_longitude": 40.7},
    {"dropoff_latitude": -74.3, "dropoff_longitude": 41.0},
    {"dropoff_datetime": "2001-01-01 00:00:00"},
    {
        "dropoff_datetime": "2032-01-01T00:00:00",
        "pickup_latitude": -74.0,
        "pickup_longitude": 40.5,
    },
    *(
        {"pickup_datetime": text}
        for text in (
            "",
            "   ",
            "soon",
            "2002-02-30 10:00:00",
            "2002-02-03 10:00",
            "2002-02-03 10:00:00.5",
            "2002-2-3 10:00:00",
            " 2002-02-03 10:00:00",
            "2002-02-03T10:00:00",
            "02/03/2002 10:00:00",
            "13/03/2002 10:00:00",
        )
    ),
]


def _random_valid_trip(rng: random.Random) -> dict:
    pick = rng.choice
    latitudes = [40.4, 40.7, 40.702, 40.705, 40.75, 41.0]
    longitudes = [-74.3, -73.95, -73.952, -73.6]
    return trip(
        at=f"{pick(PICKUP_DATES)} {pick(PICKUP_TIMES)}",
        minutes=pick([1 / 60, 59 / 60, 1, 2.25, 8, 16, 16, 33.35, 240, 240.05, 3000]),
        trip_id=pick([None, "", "UNSET", *[f"t{rng.randrange(900)}"] * 9]),
        vendor_id=pick(
            [None, "", "01", "é", "Z", "1", "1", "1", str(rng.randrange(30))]
        ),
        passenger_count=pick([1, 1, 2, 208]),
        pickup_latitude=pick(latitudes + [40.7, 40.702] * 3),
        pickup_longitude=pick(longitudes + [-73.95] * 2),
        dropoff_latitude=pick(latitudes + [40.9]),
        dropoff_longitude=pick(longitudes),
        trip_distance=pick([0.01, 1.0, 1.999, 2.0, 2.005, 2.5, 10.0, 29.99, 30.0]),
        fare_amount=pick(
            [0.01, 9.7, 10.0, 10.0, 10.005, 10.05, 10.05, 10.1, 10.1, 10.4, 175.0]
        ),
        tip_amount=pick([None, 0.0, -0.0, 0.1, 1.005, -2.0]),
        tolls_amount=pick([None, 0.0, 0.2]),
        total_amount=pick([None, 0.0, -10.35, 10.3, 10.35, 11.005, 200.0]),
        payment_type=pick(
            [None, "", "1", " 1", "2", "CRD", "crd ", "Csh", "dıs", "\t1", "9"]
        ),
        pickup_borough=pick(BOROUGH_VALUES),
        dropoff_borough=pick(BOROUGH_VALUES),
        rate_code=pick([None, "1", "1", "1 ", "2", "3", "99", "🚕" * 500]),
        ingested_at=parse_utc(
            pick(
                [
                    "2023-01-02 02:00",
                    "2023-03-24 23:59:59.999999",
                    "2023-03-25",
                    "2023-04-01",
                ]
            )
        ),
        source_file=f"f{rng.randrange(40)}.csv",
    )


def generate_trips(count: int = 1500, seed: int = 5) -> list[dict]:
    """Generate bronze rows with each fault injected twice, plus some exact duplicates.

    The share of invalid rows stays just within the allowed limit.
    """
    rng = random.Random(seed)
    rows = [_random_valid_trip(rng) for _ in range(count)]
    rows += [_random_valid_trip(rng) | fault for fault in FAULT_OVERRIDES * 2]
    rows += rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows


def generate_csv_files() -> dict[str, list[str]]:
    valid_line = csv_line(trip())
    malformed_lines = [
        valid_line + ",extra",
        valid_line.rsplit(",", 3)[0],
        "noise without commas",
        CSV_HEADER,
        "   ",
        ",".join(f'"{field}"' for field in valid_line.split(",")),
        *(
            csv_line(trip(passenger_count=text))
            for text in ("1.5", "two", "+2", "2147483648")
        ),
        *(
            csv_line(trip(fare_amount=text))
            for text in ("$5", '"12,50"', "1e1", ".5", "--", '""')
        ),
        csv_line(trip(dropoff_borough='"Eastmère, Old Pier"')),
    ]
    swapped_header = CSV_HEADER.replace(
        "fare_amount,tip_amount", "tip_amount,fare_amount"
    )
    trip_lines = [
        csv_line(row).replace("nan", "NaN") for row in generate_trips(400, seed=6)[:200]
    ]
    return {
        "plain.csv": [CSV_HEADER, *trip_lines],
        "damaged 100%+.csv": ["", "  ", CSV_HEADER.upper(), *malformed_lines, ""],
        "swapped.csv": [swapped_header, valid_line],
        "wide.csv": [CSV_HEADER + ",surcharge", valid_line + ",1.25"],
        "_headless=é.csv": trip_lines[:3],
        "header-only.csv": [CSV_HEADER],
        "blank.csv": ["", " "],
        "plain-again.csv": [CSV_HEADER, *trip_lines],
        "plain-backwards.csv": [CSV_HEADER, *reversed(trip_lines)],
        "header-only-again.csv": [CSV_HEADER],
    }


def generate_rain_readings() -> list[dict]:
    rng = random.Random(7)
    timestamps = [
        datetime.fromisoformat(f"{day} {time}")
        for day in PICKUP_DATES
        for time in PICKUP_TIMES
    ]
    return [
        {
            "reading_id": rng.randrange(50),
            "borough": rng.choice(BOROUGH_VALUES + ["Nowhere"]),
            "observed_at": parse_utc(
                str(timestamp - timedelta(minutes=rng.choice([0, 15, 15, 16])))
            ),
            "rain_mm": rng.choice([0.0, 0.0, -0.0, 0.4, -99.0, NAN, None]),
        }
        for timestamp in timestamps * 3
    ]
