"""Simple, common queries on the store, each built around one relational operation.

They take ``(spark, source)`` like the reports, and also serve as examples for analysts coming from
SQL: how to write a join, an aggregation or a window function in this project while handling
duplicates, nulls and skewed keys.
"""
