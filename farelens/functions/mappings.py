"""Python dict semantics for map columns.

A duplicate key keeps the position of its first entry and the value of its last. Spark's built-in
map functions fail on duplicate keys unless a session-wide setting is changed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from farelens.names import ColumnOrName, as_column


def deduplicate_entries(keys: Column, values: Column) -> Column:
    """Return one `struct<key, value, entries>` per distinct non-null key of two parallel arrays.

    `value` is the key's last value and `entries` is its occurrence count. Keys are ordered by
    first appearance. Deduplication is sort-based, so it scales to long arrays.
    """
    pairs = zip_with(
        keys, values, lambda k, v: struct(k.alias("key"), v.alias("value"))
    )
    indexed_pairs = transform(
        pairs,
        lambda p, i: struct(p.key.alias("key"), i.alias("at"), p.value.alias("value")),
    )
    by_key = sort_array(F.filter(indexed_pairs, lambda pair: pair.key.isNotNull()))
    return transform(
        sort_array(_bind(by_key, _collapse_key_runs)),
        lambda entry: entry.dropFields("at"),
    )


def build_map(keys: Column, values: Column) -> Column:
    """Return `dict(zip(keys, values))`, skipping null keys. Null arrays yield an empty map."""
    entries = transform(
        deduplicate_entries(keys, values), lambda entry: entry.dropFields("entries")
    )
    return map_from_entries(coalesce(entries, array()))


def map_from_keys(keys: ColumnOrName, function: Callable[[Column], Column]) -> Column:
    """Return `{key: function(key) for key in keys}`, skipping null keys."""
    distinct_keys = array_compact(array_distinct(as_column(keys)))
    return map_from_entries(
        transform(distinct_keys, lambda key: struct(key, function(key)))
    )


def invert_map(mapping: ColumnOrName) -> Column:
    """Swap keys and values. If several keys share a value, the last key is kept."""
    return _bind(as_column(mapping), lambda m: build_map(map_values(m), map_keys(m)))


def inverted_entries(mapping: ColumnOrName) -> Column:
    """Return the entries of `invert_map` in `deduplicate_entries` format, exposing collisions."""
    return _bind(
        as_column(mapping), lambda m: deduplicate_entries(map_values(m), map_keys(m))
    )


def lookup(mapping: ColumnOrName, key: Any, default: Any = None) -> Column:
    """Return `mapping.get(key, default)`. A key that is present with a null value yields null."""
    mapping = as_column(mapping)
    value = try_element_at(mapping, lit(key))
    return when(map_contains_key(mapping, key), value).otherwise(default)


def _collapse_key_runs(by_key: Column) -> Column:
    """Reduce each run of equal keys to one entry. The input must be sorted by key and position."""
    run_start_markers = transform(
        by_key, lambda pair, i: when(~pair.key.eqNullSafe(get(by_key, i - 1).key), i)
    )

    def summarise_runs(starts: Column) -> Column:
        def build_entry(start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1), array_size(by_key))
            first = get(by_key, start)
            last = get(by_key, end - 1)
            return struct(
                first.at.alias("at"),
                first.key.alias("key"),
                last.value.alias("value"),
                (end - start).alias("entries"),
            )

        return transform(starts, build_entry)

    return _bind(array_compact(run_start_markers), summarise_runs)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row instead of once per use in a lambda."""
    return get(transform(array(value), body), 0)
