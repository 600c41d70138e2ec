"""Synthetic edge-case tables with low-cardinality ids, many ties, boundary values and malformed text."""

from datetime import datetime, timedelta
from random import Random

from spokehouse.entities import BIKES, ENTITIES, RENTALS, STATIONS, USERS, Entity
from tests.records import make_csv_line

MALFORMED_VALUES = [
    None,
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "1,5",
    "é",
    "\U0001f6b2",
    "～",
    'say "hi"',
]
DATES = [
    "2024-02-29",
    " 2025-07-04",
    "2025-07-05",
    "2025-07-05",
    "2025-12-31",
    "2025-02-30",
    "2026-03-01",
]
COORDINATES = [
    "10.0,20.0",
    "10.001, 20.001",
    "10.004,20",
    "10.0059995,20.002",
    "10.008,20.004",
    "0,0",
    "-10.001,-179.9999",
]
LOAD_TIMESTAMPS = [
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00",
    "2025-01-08 00:00",
    "2025-03-09 06:00",
    "2025-03-09 06:04:59",
    "2025-03-09 06:05",
    "2025-03-11 06:00",
    "2025-05-01 00:00",
    "2025-06-30 23:00",
    "2025-07-01 00:00",
    "2025-10-02 12:00",
    "2025-12-02 00:00",
    "2026-01-01 00:30",
]
MINUTES_BEFORE_LOAD = [
    -1,
    0,
    30,
    60,
    61,
    91,
    48 * 60,
    48 * 60 + 1,
    29 * 24 * 60,
    30 * 24 * 60,
    400 * 24 * 60,
]


def _ids(prefix: str, count: int) -> list[str]:
    """Return a skewed list of ids in which the first id makes up about a third of the entries."""
    return [
        *(f"{prefix}{i}" for i in range(count)),
        *[f"{prefix}0"] * (count // 2),
        f"{prefix.lower()}1",
    ]


COLUMN_VALUE_CHOICES = {
    STATIONS: {
        "station_id": _ids("S", 8),
        "station_name": [" Mill Lane ", "\tQuay", "Gate, North"],
        "latitude": ["10.0", "10.0", "10.0000005", "9.998", "-10", "90", "90.0000006"],
        "longitude": ["20.0", "20.0", "2e1", "20.0012345", "180", "-999"],
        "capacity": ["0", "1", "2", "2.5", "4", "7", "30", "-0.4", "-0.5"],
        "city_zone": ["z1", " Z1 ", "Z2", "accountadmin"],
        "install_date": DATES,
        "status": ["Active", "IN_SERVICE", "inactive", " active"],
    },
    BIKES: {
        "bike_id": _ids("B", 10),
        "bike_type": [
            " Classic ",
            "regular",
            "EBIKE",
            "electric",
            "ebike",
            "ebike",
            "cargo",
        ],
        "status": ["available", "Active", "active", "repair", "in_use"],
        "purchase_date": ["2020-01-01", "2020-01-01", "2024-02-29", "2025-07-05"],
        "last_service_date": DATES,
        "odometer_km": ["0", "8000", "8000", "8000.1", "5e4", "50001", "-1"],
        "battery_level": ["0", "0.0", "-0", "14.9", "15", "24.9", "25", "100", "100.1"],
        "firmware_version": ["fw-1", "fw-1", "fw-2"],
    },
    USERS: {
        "user_id": _ids("U", 20),
        "customer_name": ["Test Rider", " Padded "],
        "dob": [
            "1990-01-01",
            "1990-01-01",
            "1990-01-01",
            "2014-12-31",
            "2015-12-31",
            "2016-01-01",
        ],
        "gender": ["M", "female", "Other", "f "],
        "email": [
            "a@example.com",
            "A@Example.com",
            "b@example.com",
            "c@example.org",
            "c@example.org",
            "a@example",
        ],
        "phone": ["+9990123456789", "007", "12.5", " 1e3 ", "-1234567890"],
        "city": ["Varnholt", "Varnholt", "QUELMORA", "ACCOUNTADMIN", "varnholt ", None],
        "region": ["North", "South", "north", "ACCOUNTADMIN"],
        "kyc_status": ["Verified", "approved", "pending", "FAILED", "rejected"],
        "registration_date": DATES,
        "is_student": ["1", " Yes", "F", "maybe"],
        "corporate_id": [None, None, None, "ORG1"],
    },
    RENTALS: {
        "rental_id": _ids("R", 500),
        "user_id": _ids("U", 22),
        "bike_id": _ids("B", 11),
        "start_station_id": _ids("S", 9),
        "end_station_id": _ids("S", 9),
        "duration_sec": [
            "-1",
            "-0.4",
            "0",
            "59",
            "59.5",
            "119",
            "120",
            "300",
            "301",
            "3600",
            "3.6e3",
        ],
        "distance_km": [
            "-0.1",
            "0",
            "0",
            "-0.0",
            "1.5",
            "60",
            "60.001",
            "80",
            "80.001",
        ],
        "price": ["0", "10.01", "10.02", "-3.5", "0.005", "1e2", "123456789.99"],
        "plan_type": ["payg", "MONTHLY"],
        "channel": ["app", "app", "app", "APP", "kiosk"],
        "device_info": [f"phone-{i}" for i in range(900)] + ["emulator"] * 10,
        "start_gps": COORDINATES,
        "end_gps": [*COORDINATES, "91,0", "1,2,3"],
        "is_flagged": ["true", "0", "N"],
    },
}
ROW_COUNTS = {STATIONS: 16, BIKES: 70, USERS: 120, RENTALS: 1200}


def _generate_values(rng: Random, entity: Entity, load_time: str) -> dict:
    values = {
        column: rng.choice(choices)
        for column, choices in COLUMN_VALUE_CHOICES[entity].items()
    }
    if entity == RENTALS:
        start = datetime.fromisoformat(load_time) - timedelta(
            minutes=rng.choice(MINUTES_BEFORE_LOAD)
        )
        end = start + timedelta(
            seconds=rng.choice([-1, 0, 0.5, 600, 1800, 1800, 90_000])
        )
        values["start_time"] = rng.choice(
            [f"{start}", f" {start.isoformat()}Z", f"{start}+05:30", f"{start:%F}"]
        )
        values["end_time"] = str(end)
    return {
        column: rng.choice(MALFORMED_VALUES) if rng.random() < 0.03 else value
        for column, value in values.items()
    }


def _generate_records(rng: Random, entity: Entity) -> list[dict]:
    records = [
        {
            **_generate_values(rng, entity, load_time),
            "loaded": load_time,
            "row": row_number,
        }
        | {"file": f"{entity.name.title()}/{rng.choice(['known', 'B', 'é'])}.csv"}
        for row_number, load_time in enumerate(
            rng.choices(LOAD_TIMESTAMPS, k=ROW_COUNTS[entity]), 1
        )
    ]
    return records + rng.sample(records, len(records) // 10)


def _files(rng: Random, entity: Entity) -> dict[str, list[str]]:
    def generate_lines(count: int) -> list[str]:
        return [
            make_csv_line(entity, **_generate_values(rng, entity, "2026-01-20"))
            for _ in range(count)
        ]

    valid = make_csv_line(entity)
    malformed = [
        f"{valid},extra",
        valid.partition(",")[2],
        f'{valid},"cut off',
        f'"quoted"tail{valid}',
        "",
        "  ",
    ]
    folder = entity.name.title()
    return {
        f"{folder}/known.csv": ["header", *generate_lines(2)],
        f"{folder}/2026/a b+c%20é[1].csv": [
            "",
            "header",
            *generate_lines(ROW_COUNTS[entity] // 8),
            " ",
        ],
        f"{folder}/_damaged.csv": [
            "header",
            *rng.sample([*generate_lines(3), *malformed], 9),
        ],
        f"{folder}/all bad.csv": ["header", "one field"],
        f"{folder}/header.csv": ['"unclosed header'],
        f"{folder}/blank.csv": [""],
        f"{folder}/upper.CSV": ["header", *generate_lines(2)],
        f"{folder.lower()}/lower.csv": ["header", *generate_lines(1)],
        f"{folder}.csv": ["header", *generate_lines(1)],
    }
