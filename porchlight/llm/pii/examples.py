"""Synthetic labelled training data built from templates. All values are randomly generated, not real PII."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from porchlight.functions.columns import alias_columns, rank_by, string_array_literal
from porchlight.llm.pii.candidates import GENERATORS, iban_remainder, luhn_sum
from porchlight.llm.tables import bounded_sample, store, uniform
from porchlight.operators.frames import constant_table, with_columns_once

CONTEXT_DOCUMENTS = 4000

_CONTEXT_CHARS = 60
_PARTS = 8

# The alphabet for each layout placeholder. In addition, ! and ¡¡ mark card and IBAN check digits.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": "0123456789abcdef",
    "~": ascii_lowercase,
    "§": ascii_uppercase,
    "%": ascii_uppercase + digits,
    "*": ascii_letters + digits,
    "?": ascii_letters + digits + "+/",
    "&": [consonant + vowel for consonant in "bcdfglmnprst" for vowel in "aeiou"],
}

# Cue words that precede each kind of PII, followed by those that precede non-PII numbers and codes.
_CUE_WORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "national id",
        "passport",
        "identity",
        "insurance",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "api_key",
        "password",
        "passwd",
        "bearer",
        "auth",
        "credential",
    ),
}
_IMPERSONAL_WORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "part",
    "build",
    "timestamp",
    "total",
)
_DIGEST_WORDS = (
    "commit",
    "checksum",
    "hash",
    "digest",
    "etag",
    "uuid",
    "revision",
    "request",
)

_ALWAYS_PERSONAL = {
    "email": (
        *(
            "&&& [at] && [dot] com",
            "~~~.~~~~(at)~~~~~(dot)~~",
            "&&## at &&& dot org",
            "&&&{at}&&.~~~",
        ),
        *("~~~~~~ at ~~~~~~~ dot com", "§§§§ (AT) §§§§§§ (DOT) ORG"),
    ),
    "ip": (
        "2001:db8:^^^^:^^^^:^^^:^^^^:^^:^^^^",
        "2001:db8::^^^^:^^^",
        "fe80::^^^^:^^:^^^^:^^^^",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37############!",
        "2##############!",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ## #### ####",
        ),
        *("0# ## ## ## ##", "(0###) ######", "0###/#######"),
    ),
    "national_id": ("###-##-####", "§§ ## ## ## §"),
    "iban": (
        "DE¡¡ #### #### #### #### ##",
        "ES¡¡####################",
        "FR¡¡ #### #### #### #### #### ###",
    ),
    "secret": (
        "*" * 22,
        "~~~_" + "*" * 36,
        "~~-" + "*" * 48,
        "§§§§" + "%" * 16,
        "?" * 43 + "=",
    ),
}
_PERSONAL_AFTER_A_CUE = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": (
        "##########",
        "### ### ####",
        "0## #### ####",
        "0### #######",
        "### ## ## ##",
        "####-####",
    ),
    "national_id": (
        "#########",
        "### ## ####",
        "########§",
        "## ### ### ###",
        "§#######",
        "######-#######",
    ),
    "secret": ("^" * 32, "^" * 64, "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^"),
}
_PASSWORDS = ("§&&&##", "*" * 12, "&&&$#&")
_NEVER_PERSONAL = (
    *(
        "##:##:##",
        "#:##:##:##",
        "1############",
        "9###############",
        "####-####-####",
        "0.##########",
    ),
    *(
        "#.###############",
        "##-###-###-####-#",
        "20##-###-##-####",
        "RR################",
        "look at the dot ~~~~~",
    ),
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "20##/0#/2# 1#",
        "19## - 20##",
        "#.# #.# #.# #.# #.#",
        "# ## # ## ### #",
    ),
    *(
        "&&§&&&§&&&#",
        "&§&&§&&&§&&~",
        "&&&/&&/&&_&&v#",
        "&&-&&&-&-&&~#-&&",
        "§§§§_§§§§§_V#_§§§§§",
    ),
    *(
        "&&: &&&&&",
        "&& = &&&_&&",
        "&&=#########",
        "see: §&&&&~.",
        "look at &&&.com (&&)",
    ),
)
_LOOK_ALIKES = (
    *(
        "###-###-####",
        "###-##-####",
        "################",
        "##########",
        "#########",
        "#### #### #### ####",
    ),
    *("§§########", "###-#-##-######-#", "0#######"),
)
_DIGESTS = (
    "^" * 32,
    "^" * 40,
    "^" * 64,
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "?" * 43 + "=",
)
_AMOUNTS = ("#########", "##########", "#############")
_NEUTRAL_PREFIXES = ("", "and then ", "it was ", "see ", "(", "page 12 ")
_NEUTRAL_SUFFIXES = ("", " and so on", ".", ", which", ")", " 7 times")


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 120
) -> DataFrame:
    """Generate rows of `doc_id`, `text` and ground-truth `spans`, with PII and hard negatives in varied contexts."""
    schema = "template long, kind string, layout string, leads array<string>"
    templates = constant_table(
        spark,
        [(template_id, *row) for template_id, row in enumerate(_templates())],
        schema,
    )
    first_doc_id = col("template") * per_template
    examples = templates.withColumn(
        "doc_id", explode(sequence(first_doc_id, first_doc_id + per_template - 1))
    )
    value = array_join(transform(split("layout", ""), _random_character), "")
    prefix = _choose_by_hash(col("leads"), lit(-1))
    suffix = _choose_by_hash(string_array_literal(_NEUTRAL_SUFFIXES), lit(-2))
    examples = with_columns_once(
        examples, {"value": value, "lead": prefix, "tail": suffix}
    )
    start = length("lead").cast("long")
    span = struct("kind", *alias_columns(start=start, end=start + length("value")))
    text = concat("lead", _with_check_digits(col("value")), "tail")
    return examples.select(
        "doc_id",
        *alias_columns(
            text=text, spans=F.filter(array(span), lambda s: s.kind.isNotNull())
        ),
    )


def add_corpus_context(
    docs: DataFrame, examples: DataFrame, context_documents: int = CONTEXT_DOCUMENTS
) -> DataFrame:
    """Insert each example into a corpus excerpt at a word boundary, to give it realistic context.

    Excerpts come from a sample of at most `context_documents` documents. The corpus is unlabelled, so excerpts
    that match any candidate generator are discarded. If none remain, the examples are returned unchanged.
    """
    sample = bounded_sample(
        docs.select("doc_id", "text"), uniform("doc_id"), context_documents
    )
    start = 1 + pmod(
        xxhash64("text"), greatest(length("text") - 2 * _CONTEXT_CHARS, lit(1))
    )
    excerpt = substring("text", start.cast("int"), 2 * _CONTEXT_CHARS)
    split_pattern = rf"(?s)^(.{{0,{_CONTEXT_CHARS}}}\s)(.*)"
    prefix, suffix = (regexp_extract(excerpt, split_pattern, group) for group in (1, 2))
    clean_excerpts = sample.filter(~excerpt.rlike("[0-9=:]")).select(
        *alias_columns(ahead=prefix, behind=concat(lit(" "), suffix))
    )
    for generator in GENERATORS:
        clean_excerpts = clean_excerpts.filter(
            ~concat("ahead", "behind").rlike(generator.pattern)
        )
    contexts = store(clean_excerpts.withColumn("context", rank_by("ahead", "behind")))
    with_context_id = examples.withColumn(
        "context", 1 + pmod(xxhash64("doc_id"), lit(max(contexts.count(), 1)))
    )
    offset = coalesce(length("ahead"), lit(0))

    def shift_span(span: Column) -> Column:
        return span.withField("start", span["start"] + offset).withField(
            "end", span["end"] + offset
        )

    augmented_columns = alias_columns(
        text=concat_ws("", "ahead", "text", "behind"),
        spans=transform("spans", shift_span),
    )
    return store(
        with_context_id.join(broadcast(contexts), "context", "left")
        .select("doc_id", *augmented_columns)
        .repartition(_PARTS)
    )


def _templates() -> list[tuple[str | None, str, Sequence[str]]]:
    """Return `(kind, layout, prefixes)` for each template, where `kind` is None for non-PII."""
    templates = [(None, layout, _NEUTRAL_PREFIXES) for layout in _NEVER_PERSONAL]
    templates += [
        (None, layout, _cue_prefixes(_IMPERSONAL_WORDS)) for layout in _LOOK_ALIKES
    ]
    templates += [(None, layout, _cue_prefixes(_DIGEST_WORDS)) for layout in _DIGESTS]
    templates += [
        (None, layout, ("$", "€ ", "card fees of just $", "phone sales of over €"))
        for layout in _AMOUNTS
    ]
    templates += [
        ("secret", layout, _assignment_prefixes(_CUE_WORDS["secret"]))
        for layout in _PASSWORDS
    ]
    for kind, words in _CUE_WORDS.items():
        for layout in _ALWAYS_PERSONAL[kind]:
            templates += [
                (kind, layout, _cue_prefixes(words)),
                (kind, layout, _NEUTRAL_PREFIXES),
            ]
        for layout in _PERSONAL_AFTER_A_CUE.get(kind, ()):
            templates += [
                (kind, layout, _cue_prefixes(words)),
                (None, layout, _NEUTRAL_PREFIXES),
            ]
    return templates


def _cue_prefixes(words: Sequence[str]) -> list[str]:
    return [
        prefix for word in words for prefix in (f"{word} ", f"the {word} number is ")
    ] + _assignment_prefixes(words)


def _assignment_prefixes(words: Sequence[str]) -> list[str]:
    return [
        prefix
        for word in words
        for prefix in (f"{word.capitalize()}: ", f"{word.upper()}='")
    ]


def _choose_by_hash(choices: Column, salt: Column) -> Column:
    return get(choices, pmod(xxhash64("doc_id", salt), size(choices)).cast("int"))


def _random_character(sign: Column, place: Column) -> Column:
    replacements = (
        when(
            sign == placeholder, _choose_by_hash(string_array_literal(alphabet), place)
        )
        for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
    )
    return coalesce(*replacements, sign)


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "!¡", "00")
    with_luhn_digit = replace(
        value, lit("!"), pmod(-luhn_sum(zeroed), lit(10)).cast("string")
    )
    return replace(
        with_luhn_digit,
        lit("¡¡"),
        lpad((98 - iban_remainder(zeroed)).cast("string"), 2, "0"),
    )
