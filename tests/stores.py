"""Small store datasets for tests. All people, locations and malformed records are synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tracktill.sources.schemas import PRICE, SCHEMAS, TIME

STRING_PARSERS = {PRICE: Decimal, TIME: datetime.fromisoformat}


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples to a single Parquet file.

    Prices and timestamps may be strings. Missing trailing fields are written as null.
    """
    schema = SCHEMAS[table]

    def parse_value(value, data_type):
        return (
            STRING_PARSERS.get(data_type, str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: parse_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_store(folder: Path, **tables) -> str:
    """Write all tables and feeds, leaving unspecified ones empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def invoice(
    invoice_id, customer=1, when="2020-01-01", country="USA", total="1.00", booked=None
):
    return (
        invoice_id,
        customer,
        when,
        country,
        None,
        None,
        total,
        booked or when or "2020-01-01",
    )


def make_invoice_line(line_id, invoice_id, track=1, price="1.00", quantity=1):
    return (line_id, invoice_id, track, price, quantity)


def make_artist_catalogue(num_artists: int) -> dict:
    """Build a single-genre catalogue in which artist n has album n containing track n."""
    return {
        "genre": [(1,)],
        "artist": [(n,) for n in range(num_artists)],
        "album": [(n, "A", n) for n in range(num_artists)],
        "track": [(n, "T", n, 1, 1) for n in range(num_artists)],
    }


def corner_shop() -> dict:
    """Build a store small enough to verify by hand, with ties and sales on every date boundary."""
    # track_id: (album_id, genre_id, list price)
    tracks = {
        1: (10, 1, "0.99"),
        2: (10, 1, "0.99"),
        3: (20, 2, "1.99"),
        4: (30, 3, "0.99"),
        5: (11, 1, "0.99"),
        6: (11, 2, "0.99"),
        7: (20, 2, "1.99"),
        8: (31, 4, "0.99"),
        9: (None, 1, "0.99"),
        10: (30, 3, "0.99"),
        11: (10, 3, "0.49"),
    }
    fresno = ("USA", "CA", "Fresno")
    albany = ("USA", "NY", "Albany")
    lyon = ("France", None, "Lyon")
    ottawa = ("Canada", "ON", "Ottawa")
    # invoice_id: (customer_id, invoice_date, location, total, [(track_id, quantity) per line])
    sales = {
        101: (1, "2017-03-01", fresno, "4.96", [(1, 1), (2, 1), (3, 1), (4, 1)]),
        102: (1, "2020-12-30", fresno, "1.98", [(1, 2)]),
        103: (2, "2017-12-31", fresno, "2.98", [(1, 1), (3, 1)]),
        104: (2, "2020-06-30", fresno, "3.96", [(4, 1), (4, 1), (9, 2)]),
        105: (3, "2018-05-05", albany, "1.99", [(3, 1)]),
        106: (4, "2017-06-01", lyon, "0.99", [(1, 1)]),
        107: (4, "2019-06-01", lyon, "1.99", [(3, 1)]),
        108: (5, "2020-09-30", ottawa, "0.99", [(2, 1)]),
        109: (6, "2019-01-01", ottawa, "0.99", [(4, 1)]),
        110: (6, "2020-12-30 10:00", ottawa, "1.98", [(1, 1), (4, 1)]),
    }
    line_ids = itertools.count(1)
    return {
        "genre": list(enumerate(["Rock", "Jazz", "Metal", "Folk"], 1)),
        "artist": list(enumerate(["Ash", "Birch", "Cedar"], 1)),
        "album": [
            (album, f"Album {album}", album // 10) for album in (10, 11, 20, 30, 31)
        ],
        "track": [
            (
                track,
                f"Track {track}",
                album,
                1,
                genre,
                None if track == 2 else "X",
                1,
                1,
                price,
            )
            for track, (album, genre, price) in tracks.items()
        ],
        "store_customer": [
            (1, "Ann", "Lee", *fresno),
            (2, "Bo", "Ray", *fresno),
            (3, "Cy", "Fox", *albany),
            (4, "Di", "Orr", *lyon),
            (5, "Ed", None, "France", None, "Paris"),
            (6, "Flo", "Kay", *ottawa),
            (7, "Gus", "Poe", *ottawa),
        ],
        "invoice": [
            (invoice_id, customer, invoice_date, *location, total, invoice_date)
            for invoice_id, (
                customer,
                invoice_date,
                location,
                total,
                _,
            ) in sales.items()
        ],
        "invoice_line": [
            make_invoice_line(
                next(line_ids), invoice_id, track, tracks[track][2], quantity
            )
            for invoice_id, (*_, lines) in sales.items()
            for track, quantity in lines
        ],
    }


BOUNDARY_DATES = (
    """2017-12-31 2019-12-30 2020-01-01 2020-06-01 2020-06-30 2020-07-01 2020-07-03
    2020-09-30 2020-12-01 2020-12-30 2018-11-04""".split()
)


def messy(seed: int = 1) -> dict:
    """Generate a random store with data quality issues.

    Includes nulls, duplicates, ties, refunds, edge-case IDs and dangling foreign keys.
    """
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def make_ids(count):
        return [-(2**63), 2**63 - 1, *range(-2, count - 4)]

    def random_fk(parent_ids):
        return choice_or_null(*parent_ids, *parent_ids[:3], 987_654)

    def random_timestamp():
        if rng.random() < 0.3:
            offset = timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
            return datetime.fromisoformat(rng.choice(BOUNDARY_DATES)) + offset
        return datetime(2016, 11, 1) + timedelta(hours=rng.randrange(37_000))

    def random_name():
        return choice_or_null(
            "Zoë", "ZOE", " zoë", "Al", "al ", "", "  ", 'A "B", C', "Ми"
        )

    def random_location():
        country = choice_or_null(
            "USA", "USA", "USA", "usa", "USA ", "Ärland", "Zet", "\U0001f30d", "Ａ"
        )
        return (
            country,
            choice_or_null("", "Not Available", "North"),
            choice_or_null("Alm", "ALM"),
        )

    def random_amount():
        return choice_or_null(
            "0.99", "0.99", "1.99", "0.00", "0.01", "12.50", "-0.99", "99999999.99"
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def random_invoice_values():
        return (
            random_fk(customers),
            choice_or_null(random_timestamp()),
            *random_location(),
            random_amount(),
        )

    def random_csv_line():
        fields = [
            rng.choice(
                ["1", "01", '"2"', "3", "4", "5", "", "x", "9" * 19, "invoice_id"]
            ),
            rng.choice(["7", "7", "7", r"\N", '""', "-7"]),
            rng.choice(["2020-02-29", '"2020-01-01 23:59:59"', "", "2019-02-29"]),
            rng.choice(["USA", '"A, ""B"""', " C ", r'"\N"']),
            "",
            rng.choice(["Alm", "Alm", "Alm", "Alm", '"open', "one,more"]),
            rng.choice(["1.5", "-0.99", "12", "", "1.234"]),
        ]
        return choice_or_null(",".join(fields))

    genres = make_ids(7)
    artists = make_ids(9)
    albums = make_ids(16)
    tracks = make_ids(70)
    customers, invoices = make_ids(45), make_ids(260)
    quantities = (1, 1, 1, 2, 0, -1, 25)
    years = ("1999", " 2020 ", "1900", "1899", "2021", "c. 1998", "", "1999\n", "١٩٩٩")
    return {
        "genre": list(
            zip(genres, ["Rock", "Jazz", "Rock", None, "rock", None, "Folk"])
        ),
        "artist": [(artist, random_name()) for artist in artists],
        "album": [(album, random_name(), random_fk(artists)) for album in albums],
        "track": [
            (
                track,
                random_name(),
                random_fk(albums),
                choice_or_null(1, 2, 3),
                random_fk(genres),
                random_name(),
            )
            + (
                choice_or_null(300, 180_000, 360_000),
                choice_or_null(0, 2**40),
                random_amount(),
            )
            for track in tracks
        ],
        "store_customer": with_duplicates(
            [
                (customer, random_name(), random_name(), *random_location())
                for customer in customers
            ]
        ),
        "invoice": with_duplicates(
            [
                (invoice_id, *random_invoice_values(), random_timestamp())
                for invoice_id in invoices
            ]
        ),
        "invoice_line": with_duplicates(
            [
                (
                    line_id,
                    random_fk(invoices[:230]),
                    random_fk(tracks[:40]),
                    random_amount(),
                    choice_or_null(*quantities),
                )
                for line_id in make_ids(1100)
            ]
        ),
        "invoice_change": with_duplicates(
            [
                (
                    change_id,
                    choice_or_null("upsert", "upsert", "delete", "UPSERT"),
                    choice_or_null(*BOUNDARY_DATES[:4]),
                )
                + (random_fk(invoices[:25]), *random_invoice_values())
                for change_id in make_ids(90)
            ]
        ),
        "invoice_dump": [
            (line_id, rng.choice(["a.csv", "b.csv"]), random_csv_line())
            for line_id in make_ids(150)
        ],
        "album_release": with_duplicates(
            [
                (
                    release_id,
                    random_fk(albums),
                    choice_or_null(*years),
                    choice_or_null(*BOUNDARY_DATES[:2]),
                )
                for release_id in make_ids(70)
            ]
        ),
    }
