"""Generic DataFrame operators that return exact results under heavy key skew.

They take DataFrames and column names and are independent of the store schema.
"""
