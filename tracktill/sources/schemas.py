"""Schemas for all input tables and feeds. The first column of each is its primary key."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
PRICE = DecimalType(10, 2)
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INVOICE_VALUES = {
    "customer_id": BIGINT,
    "invoice_date": TIME,
    "billing_country": TEXT,
    "billing_state": TEXT,
    "billing_city": TEXT,
    "total": PRICE,
}
INVOICE_COLUMNS = ("invoice_id", *_INVOICE_VALUES)

TABLES = {
    "store_customer": _table(
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        state=TEXT,
        city=TEXT,
    ),
    "invoice": _table(invoice_id=BIGINT, **_INVOICE_VALUES, booked_at=TIME),
    "invoice_line": _table(
        invoice_line_id=BIGINT,
        invoice_id=BIGINT,
        track_id=BIGINT,
        unit_price=PRICE,
        quantity=IntegerType(),
    ),
    "track": _table(
        track_id=BIGINT,
        name=TEXT,
        album_id=BIGINT,
        media_type_id=BIGINT,
        genre_id=BIGINT,
        composer=TEXT,
        milliseconds=BIGINT,
        bytes=BIGINT,
        unit_price=PRICE,
    ),
    "album": _table(album_id=BIGINT, title=TEXT, artist_id=BIGINT),
    "artist": _table(artist_id=BIGINT, name=TEXT),
    "genre": _table(genre_id=BIGINT, name=TEXT),
}

FEEDS = {
    "invoice_change": _table(
        change_id=BIGINT,
        change_kind=TEXT,
        changed_at=TIME,
        invoice_id=BIGINT,
        **_INVOICE_VALUES,
    ),
    "invoice_dump": _table(dump_line_id=BIGINT, file_name=TEXT, raw_line=TEXT),
    "album_release": _table(
        notice_id=BIGINT, album_id=BIGINT, release_year=TEXT, noted_at=TIME
    ),
}

SCHEMAS = TABLES | FEEDS

# Exports of these tables overlap, so a row may appear several times, always as an exact duplicate.
TABLES_WITH_DUPLICATES = frozenset(
    {"store_customer", "invoice", "invoice_line", "invoice_change", "album_release"}
)

# (child table, parent table); the foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("invoice", "store_customer"),
    ("invoice_line", "invoice"),
    ("invoice_line", "track"),
    ("track", "album"),
    ("track", "genre"),
    ("album", "artist"),
)


class SchemaError(ValueError):
    """Raised when an input does not match its declared columns, types or primary key."""


def get_primary_key(table: str) -> str:
    return SCHEMAS[table].names[0]


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    return mismatches
