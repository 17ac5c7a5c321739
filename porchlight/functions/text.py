"""Normalization of manually entered names and addresses for matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

# Matches word boundaries in a CamelCase name.
WORD_BOUNDARY = "(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def tidy(text: Column) -> Column:
    """Trim and collapse spaces and uppercase ASCII letters, leaving other characters unchanged."""
    single_spaced = regexp_replace(trim(text), "  +", " ")
    return translate(single_spaced, string.ascii_lowercase, string.ascii_uppercase)


def postal_area(postal_code: Column) -> Column:
    """Return the five-digit ZIP code, dropping any ZIP+4 suffix."""
    return substring(postal_code, 1, 5)


def property_key(address: Column, postal_code: Column) -> Column:
    """`ADDRESS|postal area`. Placeholders such as 'Address withheld' lack a house number and give null."""
    return when(
        address.rlike("^ *[0-9]"),
        concat(tidy(address), lit("|"), postal_area(postal_code)),
    )


def snake_case(name: Column) -> Column:
    """Convert a CamelCase field name to snake_case: `MLSAreaMajor` becomes `mls_area_major`."""
    return lower(regexp_replace(name, WORD_BOUNDARY, "_"))
