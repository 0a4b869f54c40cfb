"""Shared test helpers: table assertions, synthetic data and reference estimators."""
