"""Sales and customer analytics for a music store, on Spark."""

from tracktill.session import build_session, tune_joins
from tracktill.sources.editions import Editions
from tracktill.sources.schemas import SchemaError
from tracktill.sources.store import Store
from tracktill.sources.stored_table import StoredTable

__all__ = [
    "Editions",
    "SchemaError",
    "Store",
    "StoredTable",
    "build_session",
    "tune_joins",
]
