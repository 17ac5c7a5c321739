"""Street address normalization and parsing for fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from porchlight.functions.columns import string_array_literal

# Standard postal abbreviations for street types and directions.
_STREET_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
}
_DIRECTIONS = {"NORTH": "N", "EAST": "E", "SOUTH": "S", "WEST": "W"}

_UNIT_MARKER = r"\s*(?:\b(?:APARTMENT|APT|SPACE|SPC|STE|SUITE|UNIT)\b\s*#?|#)\s*"
# A single trailing letter is a unit letter if it follows `#`, a digit, or the street type suffix.
_UNIT_LETTER_PREFIX = (
    rf" #|(?<=\d)[ -]?|(?<=[A-Z] (?:{'|'.join(_STREET_TYPES.values())})) "
)
_ADDRESS_PATTERN = (
    rf"^(\d\S*) ([^#]+?)(?: #(?![A-Z]$)([^#]+?))?(?:(?:{_UNIT_LETTER_PREFIX})([A-Z]))?$"
)

# Below this length, a one-letter difference indicates a different street rather than a typo.
_MIN_LENGTH_FOR_TYPOS = 8


def standard_address(address: Column) -> Column:
    """Normalize an address: uppercase, strip periods and commas, abbreviate, and format the unit as `#12`."""
    abbreviations = _STREET_TYPES | _DIRECTIONS
    abbreviation_map = map_from_arrays(
        string_array_literal(abbreviations),
        string_array_literal(abbreviations.values()),
    )
    cleaned = regexp_replace(
        regexp_replace(upper(address), "[.,]", " "), _UNIT_MARKER, " #"
    )
    words = transform(
        split(trim(cleaned), r"\s+"),
        lambda word: coalesce(try_element_at(abbreviation_map, word), word),
    )
    return array_join(words, " ")


def parse_address(normalized_address: Column) -> dict[str, Column]:
    """Parse a normalized address into `number`, `street`, `unit` and unit `letter`.

    `unit` and `letter` may be empty strings. `street` is null if there is no house number.
    """
    parts = split(
        regexp_replace(normalized_address, _ADDRESS_PATTERN, "$1,$2,$3,$4"), ","
    )
    return {
        name: get(parts, index)
        for index, name in enumerate(("number", "street", "unit", "letter"))
    }


def spelling_variants(street: Column) -> Column:
    """Return the street name and its single-letter deletion variants.

    Names that differ by one deletion, insertion, substitution or transposition share a variant. Digits and
    words of up to four letters are left intact, so `12TH` does not match `13TH`, nor `OAK CT` match `OAK ST`.
    """

    def delete_letter_at(position: Column) -> Column:
        prefix = left(street, position - 1)
        suffix = substr(street, position + 1)
        word = concat(
            substring_index(prefix, " ", -1),
            substring_index(substr(street, position), " ", 1),
        )
        can_delete = (substr(street, position, lit(1)) != " ") & word.rlike(
            r"^\p{L}{5,}$"
        )
        return when(can_delete, concat(prefix, suffix)).otherwise(street)

    variants = array_prepend(
        transform(sequence(lit(1), length(street)), delete_letter_at), street
    )
    return when(
        length(street) >= _MIN_LENGTH_FOR_TYPOS, array_distinct(variants)
    ).otherwise(array(street))
