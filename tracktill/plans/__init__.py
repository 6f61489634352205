"""The store's reports.

Each report takes ``(spark, source)`` and returns a DataFrame; ``source`` is a directory of exports
or a :class:`tracktill.Store`. Each module has a matching ``_sql`` module with a reference
implementation in plain DuckDB SQL, and the tests compare the two.
"""
