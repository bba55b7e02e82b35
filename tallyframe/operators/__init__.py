"""Reusable lazy DataFrame operators. Each takes DataFrames and column names and returns a
DataFrame; none collects rows to the driver."""
