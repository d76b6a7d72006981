"""Test data builders and assertion helpers. Rows default to hotel 1 of company 7."""

from datetime import date, datetime

from tests.support import assert_same_rows, rows

HOTEL = {"id": 1, "company_id": 7, "room_type_id": 10}
MASTER_ROOM = {"id": 10, "hotel_id": 1, "category": "master_room", "capacity": 10}


def make_snapshot(
    night, rooms=5, revenue=500, inventory=10, made="2024-06-01", **overrides
):
    return {
        "company_id": 7,
        "considered_date": night,
        "created_date": made,
        "no_rooms": rooms,
        "net_room_revenue": revenue,
        "inventory_rooms": inventory,
        **overrides,
    }


def band(night, base_price=100, min_price=100, max_price=300, room_type_id=10):
    """Build a price band row. The defaults give an anchor price of 200."""
    prices = {"base_price": base_price, "min_price": min_price, "max_price": max_price}
    return {"room_type_id": room_type_id, "base_date": night, **prices}


def record(night, made, index, version=1, **overrides):
    key = {"hotel_id": 1, "room_type_id": 10, "date_day": night}
    return {
        **key,
        "created_date": made,
        "price_index": index,
        "version": version,
        **overrides,
    }


def make_event(start, end, power, **overrides):
    dates = {"start_date": start, "end_date": end}
    return {"hotel_id": 1, **dates, "power": power, "is_imported": True, **overrides}


def make_booking(booking_id, arrival, departure, rooms=1, **overrides):
    dates = {"arrival_date": arrival, "departure_date": departure}
    paid_defaults = {"special_offers": ["Standard"], "guest_nights": [1]}
    return {
        "id": booking_id,
        "hotel_id": 1,
        **dates,
        "room_count": rooms,
        **paid_defaults,
        **overrides,
    }


def booked(*bookings, price=100):
    """Build the three booking tables, with one charge and the master room type per booking."""
    booking_keys = [{"hotel_booking_id": booking["id"]} for booking in bookings]
    return {
        "bookings": bookings,
        "booking_prices": [{**key, "total_price": price} for key in booking_keys],
        "booking_room_types": [
            {**key, "hotel_booking_room_type_id": 10} for key in booking_keys
        ],
    }


def assert_rows(result, columns, expected):
    """Assert that the columns match ``expected``, comparing dates as strings and ints as floats."""

    def normalize(value):
        if isinstance(value, (date, datetime)):
            return str(value).removesuffix(" 00:00:00")
        return float(value) if type(value) is int else value

    actual = rows(result, *columns.split())
    assert_same_rows(
        *(
            [tuple(map(normalize, row)) for row in dataset]
            for dataset in (actual, expected)
        )
    )
