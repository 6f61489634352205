"""DuckDB SQL fragments shared by the report queries."""


def quotient(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for exact division, rounded half away from zero. DuckDB's ``/`` uses floats."""
    n = f"CAST(CAST({numerator} AS DECIMAL(30, 6)) * 1000000 AS HUGEINT)"
    d = f"NULLIF(CAST(CAST({denominator} AS DECIMAL(30, 6)) * 1000000 AS HUGEINT), 0)"
    unscaled = f"SIGN({n}) * SIGN({d}) * ((2 * {10**scale} * ABS({n}) + ABS({d})) // (2 * ABS({d})))"
    scale_factor = f"0.{'0' * (scale - 1)}1"
    return f"CAST(CAST({unscaled} AS DECIMAL(28, 0)) * {scale_factor} AS DECIMAL({18 + scale}, {scale}))"


def money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(20, 2))"


def sum_or_zero(amount: str, condition: str = "TRUE") -> str:
    return money(f"COALESCE(SUM({amount}) FILTER (WHERE {condition}), 0)")


CUSTOMERS = "(SELECT DISTINCT *, first_name || ' ' || last_name AS full_name FROM store_customer)"

INVOICES = """(
    SELECT DISTINCT *, CAST(DATE_TRUNC('month', invoice_date) AS DATE) AS invoice_month
    FROM invoice)"""

LINES = """(
    SELECT DISTINCT invoice_line_id, invoice_id, track_id, quantity, unit_price AS price_paid,
           CAST(unit_price AS DECIMAL(20, 2)) * quantity AS revenue
    FROM invoice_line)"""

GENRE_TRACKS = """(
    SELECT track_id, genre_id, genre.name AS genre_name FROM track JOIN genre USING (genre_id))"""

ALBUM_TRACKS = "(SELECT track_id, album_id FROM track SEMI JOIN album USING (album_id))"

ARTIST_TRACKS = """(
    SELECT track_id, track.name AS track_name, artist_id, artist.name AS artist_name
    FROM track JOIN album USING (album_id) JOIN artist USING (artist_id))"""

SALES = f"(FROM {LINES} JOIN {INVOICES} USING (invoice_id))"
GENRE_SALES = f"(FROM {SALES} JOIN {GENRE_TRACKS} USING (track_id))"
ARTIST_GENRE_SALES = f"(FROM {GENRE_SALES} JOIN {ARTIST_TRACKS} USING (track_id))"

DOMESTIC_REVENUE = (
    f"(SELECT SUM(total) AS invoiced FROM {INVOICES} WHERE billing_country = 'USA')"
)

EARLIER_PERIOD_FILTER = "invoice_date < TIMESTAMP '2020-06-30'"
RECENT_PERIOD_FILTER = (
    "invoice_date BETWEEN TIMESTAMP '2020-06-30' AND TIMESTAMP '2020-12-30'"
)
DAYS_SINCE_LAST = "DATE '2020-12-30' - CAST(MAX(invoice_date) AS DATE)"

BASKET_COUNT = "(SELECT COUNT(DISTINCT invoice_id) AS all_baskets FROM invoice_line)"


def basket_items_sql(tracks: str, item_column: str) -> str:
    """Return SQL for the distinct (``basket``, ``item``) pairs across all invoice lines."""
    return f"""(
        SELECT DISTINCT invoice_id AS basket, {item_column} AS item
        FROM invoice_line JOIN {tracks} USING (track_id)
        WHERE invoice_id IS NOT NULL)"""


def partners(basket_items: str) -> str:
    """Return SQL counting co-occurrences of each ordered pair of distinct items via a self-join."""
    return f"""(
        SELECT one.item, other.item AS partner, COUNT(*) AS together
        FROM {basket_items} one JOIN {basket_items} other USING (basket)
        WHERE one.item <> other.item
        GROUP BY ALL)"""


GENRE_BASKET_ITEMS = basket_items_sql(GENRE_TRACKS, "genre_id")
ARTIST_BASKET_ITEMS = basket_items_sql(ARTIST_TRACKS, "artist_id")
