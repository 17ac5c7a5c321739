"""Column expressions for parsing and serializing CSV records.

Spark's CSV reader requires one schema for all files and cannot distinguish an empty trailing field from a
missing one. Extracts with schema drift hit both limits, so records are split with string functions instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

# Values treated as null: the empty string and the default pandas NA markers.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote opens a quoted field only at the start of a field; anywhere else it is a literal character.
# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_COMMA_AND_FIELD = f"(?s),({_FIELD}|.*)"
_COMPLETE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_FIELD))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def join_fields(values: Iterable[Column]) -> Column:
    """Serialize values as a CSV record, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return array_join(
        transform(array(*(value.cast("string") for value in values)), quote_if_needed),
        ",",
        "",
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(_COMPLETE_RECORD)


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~field.isin(_missing_markers()), field)


def number_repeats(names: Column) -> Column:
    """Add numeric suffixes to duplicate header names: `a, b, a, a` becomes `a, b, a.1, a.2`."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(names, 1, index), name))
        return when(prior_count == 0, name).otherwise(concat_ws(".", name, prior_count))

    return transform(names, add_suffix)


@cache
def _missing_markers() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    inner_text = substr(field, lit(2), length(field) - 2)
    has_only_outer_quotes = field.endswith('"') & ~inner_text.contains('"')
    return (
        when(~field.startswith('"'), field)
        .when(has_only_outer_quotes, inner_text)
        .otherwise(unescaped)
    )
