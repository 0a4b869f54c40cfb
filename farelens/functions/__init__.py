"""Column helpers for cases where Spark's built-in functions have different semantics.

All helpers are composed of built-in expressions and run inside the JVM.
"""
