"""Regex-based generation of candidate PII spans, and the features used to classify them.

The look-behinds and possessive quantifiers keep every pattern linear in the text length and constant in
stack depth; they do not change what is matched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    forall,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    nvl,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from porchlight.functions.columns import holds, alias_columns

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
_START = r"(?<![0-9A-Za-z])"
_END = r"(?![0-9A-Za-z])"
_KEY_CHARACTER = "[0-9A-Za-z_+/-]"
_CLASS_CHANGE = "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"

# Cap on count features; larger values give the classifier no extra signal.
_MANY_MATCHES_THRESHOLD = 64


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_sum(value: Column) -> Column:
    """Return the Luhn sum of the digits, with every second one from the right doubled and reduced to one digit."""
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return aggregate(
        weighted, lit(0), lambda acc, x: acc + x - when(x > 9, 9).otherwise(0)
    )


def iban_remainder(value: Column) -> Column:
    """Return the IBAN modulo 97, after moving the first four characters to the end and mapping letters to 10-35."""
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(12, 19) & (luhn_sum(value) % 10 == 0)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda octet: holds(octet.try_cast("int") <= 255)
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    Only texts that match the prefilter regex `needs` are scanned. Candidates are validated by `rule` if
    it is set, and scored by the classifier otherwise.
    """

    name: str
    kind: str
    needs: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    CandidateGenerator("card", "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone", "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        r"[\[({<]| dot | DOT ",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| at |@)[a-z0-9-]{1,63}+"
        r"(?:(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |\.)[a-z0-9-]{1,63}+){1,4}",
    ),
    CandidateGenerator(
        "colon_groups",
        "ip",
        "[=:]",
        rf"{_START}[0-9A-Fa-f]{{1,4}}+(?:::?[0-9A-Fa-f]{{1,4}}+){{2,7}}{_END}",
    ),
    CandidateGenerator(
        "card_layout",
        "card",
        "[0-9]",
        rf"(?<![0-9A-Za-z-])[0-9]{{4}}(?:[0-9]{{9,15}}|([ .-])[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}){_END}",
    ),
    CandidateGenerator(
        "phone_layout",
        "phone",
        "[0-9]",
        rf"{_START}(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\) ?|[0-9]{{2,4}}[ .-]?)"
        rf"[0-9]{{3,4}}[ .-]?[0-9]{{4}}{_END}",
    ),
    CandidateGenerator(
        "digit_groups",
        "phone",
        "[0-9]",
        rf"{_START}[+(]?[0-9](?:[ ()./-]{{0,3}}+[0-9]){{7,14}}+{_END}",
    ),
    CandidateGenerator(
        "numbered_document",
        "national_id",
        "[0-9]",
        rf"{_START}(?:[A-Z]{{1,2}} ?)?[0-9](?:[ .-]?[0-9]){{5,14}}+(?:[ -]?[A-Z])?{_END}",
    ),
    CandidateGenerator(
        "nine_digits",
        "national_id",
        "[0-9]",
        rf"{_START}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_END}",
    ),
    CandidateGenerator(
        "iban_layout",
        "iban",
        "[0-9]",
        rf"{_START}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[0-9]{{1,3}})?{_END}",
    ),
    CandidateGenerator(
        "key_like",
        "secret",
        "",
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{16}})(?={_KEY_CHARACTER}*?(?:{_CLASS_CHANGE}))"
        rf"{_KEY_CHARACTER}++(?:\.{_KEY_CHARACTER}{{16,}}+)*+={{0,2}}",
    ),
    CandidateGenerator(
        "assigned_value",
        "secret",
        "[=:]",
        r"""(?<=[=:] ?["']?)(?!//)[^\s"',;=:]{8,}+""",
    ),
)


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per generator match, given rows of `key` and `text`. Rows sharing a key must have the same text.

    The output has `key`, `generator`, `kind`, `value`, `start` and `end` in code points, the context `before` and
    `after` the match up to the same generator's adjacent matches, and `by_rule` (null if the generator has no rule).
    """
    prefilter_columns = {
        pattern: f"has_{index}"
        for index, pattern in enumerate(dict.fromkeys(g.needs for g in GENERATORS))
    }
    text = col("text")
    # Emit the prefilter flags through `inline` so each is evaluated once per row, however often it is referenced.
    flagged = texts.select(
        "*",
        inline(
            array(
                struct(
                    *(
                        text.rlike(p).alias(name)
                        for p, name in prefilter_columns.items()
                    )
                )
            )
        ),
    )
    scans = array(
        *(
            when(col(prefilter_columns[generator.needs]), _scan(generator, text))
            for generator in GENERATORS
        )
    )
    scanned = flagged.select("key", inline(scans))
    matches_with_gaps = arrays_zip(
        *alias_columns(
            value=col("values"),
            gap=col("gaps"),
            rest=F.slice("gaps", 2, size("values")),
        )
    )
    matches = scanned.select(
        "key",
        "generator",
        "kind",
        posexplode(matches_with_gaps).alias("number", "piece"),
    )
    before = right("piece.gap", lit(_CONTEXT_CHARS))
    after = left("piece.rest", lit(_CONTEXT_CHARS))
    offset_delta = length("piece.gap") + length("piece.value")
    matches = matches.filter(col("piece.value").isNotNull()).select(
        "key",
        "generator",
        "kind",
        "number",
        "piece.value",
        *alias_columns(before=before, after=after, advance=offset_delta),
    )
    end = F.sum("advance").over(
        Window.partitionBy("key", "generator").orderBy("number")
    )
    rule_results = (
        when(col("generator") == g.name, g.rule(col("value")))
        for g in GENERATORS
        if g.rule
    )
    with_offsets = matches.repartition("key").distinct().withColumn("end", end)
    return with_offsets.withColumns(
        {"start": col("end") - length("value"), "by_rule": coalesce(*rule_results)}
    )


def candidate_features() -> dict[str, Column]:
    """Return small-integer feature columns for the output of `generate_candidates`."""
    value = col("value")
    before = lower("before")
    after = lower("after")
    passes_checksum = when(col("kind") == "card", luhn_sum(value) % 10 == 0)
    passes_checksum = passes_checksum.when(
        col("kind") == "iban", iban_remainder(value) == 1
    ).otherwise(False)

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def bin_match_ratio(pattern: str) -> Column:
        return ceil(10 * count_matches(pattern) / length(value))

    features = {
        **{f"is_{kind}": col("kind") == kind for kind in KINDS},
        "char_count": least(length(value), lit(_MANY_MATCHES_THRESHOLD)),
        "digit_count": least(count_matches("[0-9]"), lit(_MANY_MATCHES_THRESHOLD)),
        "group_count": least(
            count_matches("[0-9A-Za-z]++"), lit(_MANY_MATCHES_THRESHOLD)
        ),
        "digit_tenths": bin_match_ratio("[0-9]"),
        "capital_tenths": bin_match_ratio("[A-Z]"),
        "vowel_tenths": bin_match_ratio("[aeiouAEIOU]"),
        "class_change_tenths": bin_match_ratio(_CLASS_CHANGE),
        "entropy_half_bits": 2 * _entropy(value),
        "is_hexadecimal": value.rlike(r"^(?:[0-9a-f-]++|[0-9A-F-]++)\z"),
        "has_date": value.rlike(
            r"(?<![0-9])(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
        ),
        "is_decimal": value.rlike(r"^[0-9]++\.[0-9]++\z"),
        "has_trunk_prefix": value.rlike(r"^\(?0[0-9]"),
        "has_dialling_signs": value.rlike(r"[+(]"),
        "has_brackets": value.rlike(r"[\[({<]"),
        "has_spaces": value.contains(" "),
        "has_hyphens": value.contains("-"),
        "has_letters": value.rlike("[A-Za-z]"),
        "has_elision": value.contains("::"),
        "has_issuer_prefix": value.rlike("^[2-6]"),
        "has_common_domain": value.rlike(r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk)$"),
        "passes_checksum": passes_checksum,
        "is_assigned": before.rlike("""[=:] ?["']?$"""),
        "is_an_amount": before.rlike("[$€£] ?$")
        | after.rlike(r"^ ?(?:[$€£%]|(?:usd|eur|km|kg|ms|bytes)\b)"),
        "inside_a_number": before.rlike("[0-9][.,/-]$") | after.rlike("^[.,/-][0-9]"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _scan(generator: CandidateGenerator, text: Column) -> Column:
    """Return the matches and the gaps around them, so offsets can be computed without rescanning the text."""

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, generator.pattern))
        return struct(
            *alias_columns(
                generator=lit(generator.name),
                kind=lit(generator.kind),
                values=matches,
                gaps=gaps,
            )
        )

    return transform(
        array(regexp_extract_all(text, lit(generator.pattern), 0)), with_gaps
    )[0]


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of a string, in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return nvl(
        aggregate(array_distinct(split(value, "")), lit(0.0), add_term), lit(0.0)
    )
