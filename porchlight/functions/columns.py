"""Small helpers for naming, combining and ranking columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, row_number, struct


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots (e.g. `city.1`)."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` and `struct`."""
    return [expr.alias(name) for name, expr in columns.items()]


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return F.expr(
        f"CAST(array({', '.join(map(_string_literal, values))}) AS array<string>)"
    )


def each_column(
    names: Iterable[str], template: str = "{}", name_col: str = "column_name"
) -> Column:
    """Unpivot columns into one row each, with the name in `name_col` and a SQL expression's result in `value`.

    `template` is the expression, with `{}` as the column placeholder (e.g. `{} IS NULL`). The entries are
    built in a single JVM call regardless of the number of columns.
    """
    entries = [
        f"({_string_literal(name)} AS {name_col}, {template.replace('{}', quoted(name))} AS value)"
        for name in names
    ]
    empty_array_sql = f"slice(array(('' AS {name_col}, {template.replace('{}', 'NULL')} AS value)), 1, 0)"
    return inline(
        F.expr(f"array({', '.join(entries)})" if entries else empty_array_sql)
    )


def explode_entries(
    entries: Mapping[str, Column], key_col: str, value_col: str = "value"
) -> Column:
    """Explode a mapping into one row per entry, with the key in `key_col` and the expression in `value_col`."""
    return inline(
        array(
            *(
                struct(lit(key).alias(key_col), expr.alias(value_col))
                for key, expr in entries.items()
            )
        )
    )


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(flag_cols: Iterable[str]) -> Column:
    """Combine the named boolean columns with OR, or return false if none are given."""
    return reduce(operator.or_, map(col, flag_cols), lit(False))


def rank_by(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number over a window partitioned by `within`.

    Use on aggregated results, or follow with a top-N filter on the rank. Spark then applies the limit
    per group before the shuffle, so a skewed group is never sent to a single task in full.
    """
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def _string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
