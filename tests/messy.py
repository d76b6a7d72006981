"""Synthetic portfolio data, much dirtier than real data, to cover every tie-break and null rule.

Values have low cardinality, so collisions are common. Any column other than a table's primary
key may be null, any double may be NaN, and any row without a primary key may be duplicated.
"""

import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq

from nightfare.sources.schemas import DOUBLE, SCHEMAS
from tests.support import make_arrow_table

# (hotel ID, company ID, priced room type ID). Hotels 1 to 3 share a company, 6 references a deleted
# room type, 7 references another hotel's room type, 8 is not priced and 9 has no company.
HOTELS = [
    (1, 100, 10),
    (2, 100, 21),
    (3, 100, 30),
    (4, 400, 40),
    (5, 500, 50),
    (6, 600, 999),
    (7, 700, 10),
    (8, 800, None),
    (9, None, 90),
]
HOTEL_IDS = [hotel_id for hotel_id, _, _ in HOTELS] + [77]
ROOM_TYPE_IDS = [
    10 * hotel_id + offset for hotel_id, _, _ in HOTELS for offset in range(4)
]
COMPANY_IDS = [100, 100, 100, 400, 500, 600, 700, 800, 7700]

_KEY_COLUMNS = {"id", "line_no"}


def _date_range(start: str, days: int) -> list[date]:
    return [
        date.fromisoformat(start) + timedelta(days=offset) for offset in range(days)
    ]


# Stay dates around the business date, the same period in the prior year, and each New Year.
NIGHTS = [
    *_date_range("2022-12-29", 8),
    *_date_range("2023-05-28", 46),
    *_date_range("2023-12-27", 9),
    *_date_range("2024-05-26", 46),
    *_date_range("2024-12-26", 9),
]
RECENT_NIGHTS = [night for night in NIGHTS if night >= date(2024, 6, 20)]


def _moment(rng: random.Random, night: date) -> datetime:
    day = min(night + timedelta(days=1), date(2024, 7, 3))
    day -= timedelta(days=rng.choice([0, 0, 0, 0, 2, 2, 9, 10, 10, 35, 70, 200]))
    time_of_day = rng.choice(
        [time(0), time(6), time(9), time(14), time(23, 59, 59, 999999)]
    )
    return datetime.combine(day, time_of_day)


def _random_snapshot(rng: random.Random) -> dict:
    night = rng.choice(NIGHTS)
    created_at = _moment(rng, night)
    rooms = rng.choice([0, 8, 20, 20, 20, 20, 21, -1, rng.randrange(25)])
    rate = rng.choice(
        [100.0, 100.0, 100.0, 100.0, 62.5, -10.0, 0.0, rng.randrange(5000) / 4]
    )
    return {
        "company_id": rng.choice(COMPANY_IDS),
        "considered_date": night,
        "created_date": created_at,
        "hotel_booking_room_type_id": rng.choice([None] * 30 + [10, 11, 12, 40, 999]),
        "net_room_revenue": rooms * rate + 0.0,
        "no_rooms": rooms,
        "inventory_rooms": rng.choice([20] * 8 + [0, 30, 100]),
        "cf_occ": rng.choice([rooms * 5.0, rooms * 5.0, 85.0]),
        "cf_adr_by_room": rate,
        "loaded_date": created_at.date() + timedelta(days=rng.choice([0, 0, 1, 2, 40])),
    }


def _random_price_band(rng: random.Random) -> dict:
    return {
        "room_type_id": rng.choice([*ROOM_TYPE_IDS, 999]),
        "base_date": rng.choice(NIGHTS),
        "base_price": rng.choice([100.0] * 6 + [105.0, 0.0, 260.0]),
        "min_price": rng.choice([80.0] * 6 + [120.5, 250.0]),
        "max_price": rng.choice([200.0] * 8 + [132.5, 0.0]),
    }


def _random_event(rng: random.Random) -> dict:
    start = rng.choice(NIGHTS)
    end = start + timedelta(days=rng.choice([0, 0, 1, 2, 4, -1]))
    is_open_ended = start > date(2024, 7, 4) and rng.random() < 0.2
    return {
        "hotel_id": rng.choice(HOTEL_IDS),
        "start_date": start,
        "end_date": date(2099, 12, 31) if is_open_ended else end,
        "power": rng.randrange(6),
        "is_imported": rng.random() < 0.8,
        "event_name": rng.choice(["Regatta", "Fête"]),
    }


def _random_booking(rng: random.Random, booking_id: int) -> dict:
    arrival = rng.choice(NIGHTS + RECENT_NIGHTS * 3)
    offers = [
        "Standard",
        "Standard",
        "Non-refundable",
        "Complimentary",
        "complimentary",
        "",
        None,
    ]
    return {
        "id": booking_id,
        "hotel_id": rng.choice(HOTEL_IDS + [1] * 6),
        "arrival_date": arrival,
        "departure_date": arrival + timedelta(days=rng.choice([0, 1, 1, 2, 3, 7, -1])),
        "room_count": rng.choice([1, 1, 1, 2, 5, 0, -1]),
        "status": rng.choice(["CONFIRMED"] * 4 + ["CANCELED", "canceled", "CANCELED "]),
        "guest_nights": rng.choices(
            [1, 2, 3, 0, -1, None], k=rng.choice([0, 1, 1, 2, 4])
        ),
        "special_offers": rng.choices(offers, k=rng.choice([0, 1, 1, 2, 3])),
        "created_date": _moment(rng, arrival),
    }


def _random_price_record(rng: random.Random) -> dict:
    hotel_id, _, room_type_id = rng.choice(HOTELS + HOTELS[:1] * 8)
    night = rng.choice(RECENT_NIGHTS)
    return {
        "hotel_id": hotel_id,
        "room_type_id": rng.choice([room_type_id] * 9 + [11]),
        "date_day": night,
        "created_date": _moment(rng, night)
        - timedelta(days=rng.choice([0] + [10] * 20)),
        "version": rng.randrange(1, 9),
        "price_index": rng.choice([0.5, 0.57, 0.625, 0.7, 1.0, 1.0, 1.13, 1.14, 3.0]),
        "adr": rng.choice([90.0, 110.0]),
        "current_occupancy": 0.5,
        "previous_week_occupancy": 0.4,
        "status": "CALCULATED",
    }


def _random_served_row(rng: random.Random) -> dict:
    row = dict.fromkeys(SCHEMAS["pricing_state"].names, -1)
    row["hotel_id"] = rng.choice([1, 2, 4, 8, 77])
    row["considered_date"] = rng.choice(RECENT_NIGHTS)
    row["dynamic_price"] = rng.choice([0.0, 80.0, 148.0, 200.0])
    return row


def _random_sheet_line(rng: random.Random, hotel_id: int, line_no: int) -> dict:
    # The invalid values are synthetic and mimic manual data entry errors.
    bad_dates = [
        "2024-02-30",
        "1.7.2024",
        "2024-7-1",
        "2100-01-01",
        "considered_date",
        " ",
        None,
    ]
    bad_numbers = [
        "1,5",
        "80%",
        "-3",
        "NaN",
        "1e3",
        "7.",
        "٣",
        "5\n",
        "\t5",
        "1234567890",
    ]
    notes = ['see "notes",\r\nnext line', "back\\slash\\", "", None]

    def random_cell(valid_value: str, bad_values: list) -> str | None:
        return rng.choice(
            [valid_value] * 10 + [f" {valid_value} ", rng.choice(bad_values)]
        )

    cells = {
        "considered_date": random_cell(str(rng.choice(RECENT_NIGHTS)), bad_dates),
        "cf_occ_previous_year": random_cell(
            str(rng.randrange(100) / 100), bad_numbers + notes
        ),
        "no_rooms_previous_year": random_cell(
            str(rng.randrange(30)), [*bad_numbers, "2.0", None]
        ),
        "adr_previous_year": random_cell(
            str(rng.randrange(60, 200)), bad_numbers + notes
        ),
    }
    return {
        "hotel_id": hotel_id,
        "line_no": line_no,
        **({} if line_no % 40 == 0 else cells),
    }


def _inject_dirty_data(
    rng: random.Random, table_name: str, records: list[dict]
) -> list[dict]:
    for record in records:
        for column in sorted(record.keys() - _KEY_COLUMNS):
            if rng.random() < 0.03:
                is_double = SCHEMAS[table_name][column].dataType == DOUBLE
                record[column] = rng.choice([None, math.nan]) if is_double else None
    if not _KEY_COLUMNS & records[0].keys():
        records += rng.choices(records, k=len(records) // 5)
    rng.shuffle(records)
    return records


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    categories = ["master_room", "standard", "standard", "no_show", "Master_Room", None]
    tables = {
        "room_types": [
            {
                "id": room_type_id,
                "hotel_id": room_type_id // 10,
                "category": (
                    rng.choice(categories) if room_type_id % 10 else "master_room"
                ),
                "capacity": rng.choice([0, 2, 3, 10, -1]),
            }
            for room_type_id in ROOM_TYPE_IDS
        ],
        "snapshots": [_random_snapshot(rng) for _ in range(9000)],
        "price_bands": [_random_price_band(rng) for _ in range(7000)],
        "special_events": [_random_event(rng) for _ in range(160)],
        "bookings": [_random_booking(rng, booking_id) for booking_id in range(2500)],
        "booking_prices": [
            {
                "hotel_booking_id": rng.randrange(2600),
                "total_price": rng.randrange(-200, 3000) / 4,
            }
            for _ in range(3500)
        ],
        "booking_room_types": [
            {
                "hotel_booking_id": rng.randrange(2600),
                "hotel_booking_room_type_id": rng.choice(
                    ROOM_TYPE_IDS + [10] * 20 + [999]
                ),
            }
            for _ in range(3500)
        ],
        "price_history": [_random_price_record(rng) for _ in range(2000)],
        "pricing_state": [_random_served_row(rng) for _ in range(150)],
    }
    tables = {
        name: _inject_dirty_data(rng, name, records) for name, records in tables.items()
    }
    tables["hotels"] = [dict(zip(SCHEMAS["hotels"].names, hotel)) for hotel in HOTELS]
    coefficients = [
        (0, None),
        (1, 1.05),
        (2, 1.1),
        (2, 1.25),
        (3, math.nan),
        (4, 1.5),
        (4, 1.5),
    ]
    tables["event_coefficients"] = [
        {"power": power, "coefficient": value}
        for power, value in [*coefficients, (None, 9.0)]
    ]
    tables["prior_year"] = [
        _random_sheet_line(rng, hotel_id, line_no)
        for hotel_id in (1, 4, 8, 77)
        for line_no in range(1, 121)
    ]
    return tables


def write_messy_tables(folder, seed: int = 7) -> None:
    """Write the generated tables to a folder as Parquet, in the layout the jobs expect."""
    for name, records in generate_messy_tables(seed).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), f"{folder}/{name}.parquet"
        )
