"""Table operators: plain functions that take DataFrames and return a DataFrame.

All operators follow these conventions:

- NaN is treated as a missing value, like null.
- Rows with a missing group key are excluded from grouping, unless `keep_missing_keys` is set.
- Missing values sort last in both ascending and descending order.
- Rows are unordered, so "first" always requires explicit sort keys.
- No operator requires a whole group to fit in one task, regardless of group size.
- Expressions reference columns by name, as in `F.col("x")`; `df.x` would bypass NaN handling.
- Column names that start with an underscore are reserved for temporary columns.
"""
