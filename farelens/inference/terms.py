"""Model specification: an outcome with numeric, categorical and interaction terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelens.names import quote, require_columns
from farelens.operators.missing import drop_missing, nan_to_null


@dataclass(frozen=True)
class Factor:
    """A categorical column, dummy-encoded in sorted level order with the baseline omitted.

    The baseline defaults to the first level.
    """

    name: str
    baseline: Any = None


# A numeric column name, a factor, or a tuple of these representing their product.
Term = str | Factor | tuple[str | Factor, ...]


def interaction(*terms: Term) -> Term:
    """Return the product of the terms, without their main effects."""
    return tuple(
        part
        for term in terms
        for part in (term if isinstance(term, tuple) else (term,))
    )


def crossed(first: Term, second: Term) -> list[Term]:
    """Return both main effects and their interaction."""
    return [first, second, interaction(first, second)]


@dataclass(frozen=True)
class Model:
    """A regression specification: an outcome and an ordered sequence of explanatory terms.

    Attributes:
        computed: Derived columns, such as a square or the hour of a timestamp. The same
            expressions are applied when scoring new rows.
    """

    outcome: str
    terms: Sequence[Term]
    intercept: bool = True
    computed: Mapping[str, Column] = field(default_factory=dict)

    def adding(self, *terms: Term) -> Model:
        """Return a copy of the model with the given terms appended."""
        return replace(self, terms=[*self.terms, *terms])

    def without(self, *terms: Term) -> Model:
        """Return a copy of the model with the given terms removed."""
        return replace(self, terms=[term for term in self.terms if term not in terms])

    @property
    def products(self) -> list[tuple[str | Factor, ...]]:
        """Each term as a tuple of its parts; the intercept is the empty product."""
        return [()] * self.intercept + [interaction(term) for term in self.terms]

    @property
    def factors(self) -> list[str]:
        """The names of the categorical columns."""
        names = (
            p.name
            for product in self.products
            for p in product
            if isinstance(p, Factor)
        )
        return list(dict.fromkeys(names))

    @property
    def variables(self) -> list[tuple[str, ...]]:
        """The distinct numeric parts of the terms, each a product of columns."""
        return list(dict.fromkeys(filter(None, map(numeric_part, self.products))))

    @property
    def factor_columns(self) -> list[str]:
        """The column names that `encode` assigns to the factors."""
        return [f"_f{index}" for index in range(len(self.factors))]

    @property
    def variable_columns(self) -> list[str]:
        """The column names that `encode` assigns to the variables. The outcome is named `_y`."""
        return [f"_x{index}" for index in range(len(self.variables))]

    @property
    def input_columns(self) -> list[str]:
        """All input columns added by `encode`. A row is complete if none of them is null."""
        return [*self.factor_columns, *self.variable_columns, "_y"]

    def encode(
        self, df: DataFrame, *, with_outcome: bool = True, prefix: str = ""
    ) -> DataFrame:
        """Add the model's inputs under standard names, replacing non-finite values with null."""
        input_df = df.withColumns(dict(self.computed)) if self.computed else df
        numeric_sources = dict(zip(self.variable_columns, self.variables))
        if with_outcome:
            numeric_sources["_y"] = (self.outcome,)
        require_columns(
            input_df,
            [*self.factors, *(n for names in numeric_sources.values() for n in names)],
        )

        exprs = {
            prefix + c: quote(name)
            for c, name in zip(self.factor_columns, self.factors)
        }
        for column, names in numeric_sources.items():
            product_sql = " * ".join(f"double({quote(name)})" for name in names)
            exprs[prefix + column] = (
                f"if(abs({product_sql}) < double('inf'), {product_sql}, NULL)"
            )
        input_df = input_df.withColumns(
            {column: expr(sql) for column, sql in exprs.items()}
        )
        return nan_to_null(
            input_df, [prefix + column for column in self.factor_columns]
        )

    def complete_rows(self, df: DataFrame, **keys: str) -> DataFrame:
        """Select the encoded inputs and aliased `keys`, dropping rows with missing values."""
        key_exprs = [f"{quote(name)} AS {alias}" for alias, name in keys.items()]
        return drop_missing(self.encode(df).selectExpr(*key_exprs, *self.input_columns))


def numeric_part(product: tuple[str | Factor, ...]) -> tuple[str, ...]:
    """Return the sorted numeric column names of a term."""
    return tuple(sorted(part for part in product if isinstance(part, str)))
