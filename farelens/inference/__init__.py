"""Regression, experiment analysis and policy evaluation implemented as Spark aggregations.

Every fit scans the full table. Spark aggregates the rows to a few sums per coefficient, and only
those sums are collected and solved on the driver. Absorbed fixed effects stay distributed, as do
the factor's coefficients in `level_ols`, `level_glm` and `level_lines`.
"""
