"""The declared schema of every source table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """A source table is missing, lacks a declared column or stores it as an incompatible type."""


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    # room_type_id is the room type that is priced; if it is null, the hotel is not priced.
    "hotels": _columns(id=BIGINT, company_id=BIGINT, room_type_id=BIGINT),
    "room_types": _columns(
        id=BIGINT, hotel_id=BIGINT, category=STRING, capacity=BIGINT
    ),
    # A company's on-the-books metrics for the night considered_date, as of created_date. A null
    # room type means the whole hotel. Here cf_occ is a percentage; elsewhere it is a fraction.
    "snapshots": _columns(
        company_id=BIGINT,
        considered_date=DATE,
        created_date=TIMESTAMP,
        hotel_booking_room_type_id=BIGINT,
        net_room_revenue=DOUBLE,
        no_rooms=BIGINT,
        inventory_rooms=BIGINT,
        cf_occ=DOUBLE,
        cf_adr_by_room=DOUBLE,
        loaded_date=DATE,
    ),
    "price_bands": _columns(
        room_type_id=BIGINT,
        base_date=DATE,
        base_price=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
    ),
    "special_events": _columns(
        hotel_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
        power=INT,
        is_imported=BOOLEAN,
        event_name=STRING,
    ),
    "event_coefficients": _columns(power=INT, coefficient=DOUBLE),
    # guest_nights has one element per guest, special_offers one per booked facility.
    "bookings": _columns(
        id=BIGINT,
        hotel_id=BIGINT,
        arrival_date=DATE,
        departure_date=DATE,
        room_count=BIGINT,
        status=STRING,
        guest_nights=ArrayType(BIGINT),
        special_offers=ArrayType(STRING),
        created_date=TIMESTAMP,
        remark=STRING,
    ),
    "booking_prices": _columns(hotel_booking_id=BIGINT, total_price=DOUBLE),
    "booking_room_types": _columns(
        hotel_booking_id=BIGINT, hotel_booking_room_type_id=BIGINT
    ),
    # Append-only log: every run adds its price indexes under a new version.
    "price_history": _columns(
        created_by=STRING,
        created_date=TIMESTAMP,
        last_modified_by=STRING,
        last_modified_date=TIMESTAMP,
        adr=DOUBLE,
        current_occupancy=DOUBLE,
        current_price=DOUBLE,
        date_day=DATE,
        dynamic_price=DOUBLE,
        source=STRING,
        status=STRING,
        previous_week_occupancy=DOUBLE,
        version=BIGINT,
        building_id=BIGINT,
        hotel_id=BIGINT,
        room_type_id=BIGINT,
        hse=INT,
        price_index=DOUBLE,
    ),
    # The serving table. Newly priced rows and the price report share this schema.
    "pricing_state": _columns(
        hotel_id=BIGINT,
        considered_date=DATE,
        net_room_revenue=DOUBLE,
        no_rooms=BIGINT,
        inventory_rooms=BIGINT,
        cf_occ=DOUBLE,
        cf_adr_by_room=DOUBLE,
        revpar=DOUBLE,
        days_prior=INT,
        base_price=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
        holiday_power=INT,
        month=INT,
        year=INT,
        day=INT,
        day_of_week=INT,
        week_number=INT,
        no_rooms_previous_year=BIGINT,
        cf_occ_previous_year=DOUBLE,
        adr_previous_year=DOUBLE,
        cf_occ_previous_week=DOUBLE,
        daily_cagr=DOUBLE,
        new_cluster=INT,
        price_index=DOUBLE,
        dynamic_price=DOUBLE,
    ),
    # Lines of manually maintained spreadsheets, with each cell as a raw string.
    "prior_year": _columns(
        hotel_id=BIGINT,
        line_no=BIGINT,
        considered_date=STRING,
        cf_occ_previous_year=STRING,
        no_rooms_previous_year=STRING,
        adr_previous_year=STRING,
    ),
}

PRICED_COLUMNS = tuple(SCHEMAS["pricing_state"].names)

# For each declared type, the stored types that are converted to it on read.
_CONVERTIBLE_TYPES = {
    BIGINT: (IntegerType, ShortType),
    INT: (ShortType,),
    DOUBLE: (FloatType, DecimalType, IntegerType, ShortType),
    TIMESTAMP: (TimestampType,),
}


def _is_compatible_type(stored: DataType, declared: DataType) -> bool:
    if isinstance(stored, ArrayType) and isinstance(declared, ArrayType):
        return _is_compatible_type(stored.elementType, declared.elementType)
    return stored == declared or isinstance(
        stored, _CONVERTIBLE_TYPES.get(declared, ())
    )


def check_schema(table: str, stored_schema: StructType) -> None:
    """Raise a `SchemaError` listing any missing or incompatible columns; extra ones are allowed."""
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in stored_schema.names:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(
            actual := stored_schema[field.name].dataType, field.dataType
        ):
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
