"""DuckDB SQL for the row counts of a database load."""

from tracktill.sources.schemas import TABLES

STORE_DATABASE_LOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT whole) AS rows_written,
           rows_read - rows_written AS repeats_dropped
    FROM {table} AS whole""" for table in TABLES)
