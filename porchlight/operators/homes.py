"""Entity resolution for homes, which receive a new listing key each time they are relisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    explode,
    length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from porchlight.functions import prices
from porchlight.functions.addresses import (
    parse_address,
    spelling_variants,
    standard_address,
)
from porchlight.functions.columns import explode_entries, alias_columns
from porchlight.functions.text import property_key, postal_area
from porchlight.operators.cleaning import filter_positive, select_typed
from porchlight.operators.components import group_by_shared_tags
from porchlight.operators.frames import union_by_name, with_columns_once
from porchlight.operators.keyed import max_per_key, pair_consecutive_rows
from porchlight.schema import COORDINATE_COLUMNS
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.sizing import repartition_for_parallelism, hint_join_if_large
from porchlight.sources.scratch import materialize

ADDRESS_COLUMNS = ("listing_key", "unparsed_address", "postal_code")
MATCH_COLUMNS = (
    *ADDRESS_COLUMNS,
    *COORDINATE_COLUMNS,
    "living_area",
    "bedrooms_total",
    "year_built",
)

# Coordinates that match when rounded to this many decimals (about 100 m) are treated as the same site.
_SITE_DECIMALS = 3

_STREET_NUMBER_FIELDS = ("number", "unit", "letter")


def group_by_address(df: DataFrame) -> DataFrame:
    """Group listing keys that share an address and postal area, directly or transitively."""
    keyed_df = df.filter(col("listing_key").isNotNull())
    return group_by_shared_tags(_with_home_key(keyed_df), "listing_key", "home")


def match_addresses(df: DataFrame, bounds: BoundingBox = CALIFORNIA) -> DataFrame:
    """Group listing keys by home using exact and fuzzy address matching.

    Two records match if they share a postal area and standardised address. They also match if house
    number and unit are equal, the street names differ by one typo, and either the site or the property
    attributes match. A missing unit letter is inferred if the attributes match and there is only one
    candidate. Each rule emits a match key (`tag`) shared by matching records, avoiding pairwise comparison.

    Returns one row per listing key with `home_id` (the home's smallest key), `listing_count`, the key's
    `standard_address` and its number of distinct `spellings`.
    """
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    area = postal_area(col("postal_code"))
    site_hash = xxhash64(
        F.round(latitude, _SITE_DECIMALS), F.round(longitude, _SITE_DECIMALS)
    )
    has_attributes = (
        area.isNotNull() & (col("living_area") > 0) & (col("year_built") > 0)
    )
    records_df = (
        select_typed(df.filter(col("listing_key").isNotNull()), *MATCH_COLUMNS)
        .select(
            "listing_key",
            "unparsed_address",
            area.alias("area"),
            when(bounds.contains(latitude, longitude), site_hash).alias("site"),
            when(
                has_attributes,
                xxhash64(area, "living_area", "bedrooms_total", "year_built"),
            ).alias("facts"),
        )
        .distinct()
    )
    records_df = repartition_for_parallelism(records_df).withColumn(
        "address", standard_address(col("unparsed_address"))
    )
    records_df = materialize(records_df.withColumns(parse_address(col("address"))))

    has_address = col("street").isNotNull()
    tags_df = _address_tags(_with_inferred_unit_letters(records_df.filter(has_address)))
    groups_df = group_by_shared_tags(
        union_by_name([tags_df, records_df.select("listing_key")]), "listing_key", "tag"
    )
    valid_address = when(has_address, col("address"))
    canonical_addresses_df = records_df.groupBy("listing_key").agg(
        # Prefer the longest spelling, since a dropped letter is the most common typo.
        F.max(struct(length(valid_address), valid_address.alias("text")))["text"].alias(
            "standard_address"
        ),
        count_distinct("unparsed_address").alias("spellings"),
    )
    homes_df = groups_df.withColumnsRenamed(
        {"group_id": "home_id", "group_size": "listing_count"}
    )
    return homes_df.join(canonical_addresses_df, "listing_key")


def repeat_sale_pairs(sold_df: DataFrame) -> DataFrame:
    """Pair consecutive sales of each home, with the holding period in days and the price ratio."""
    records_df = _with_home_key(
        select_typed(
            sold_df, *ADDRESS_COLUMNS, "extract_month", "close_date", "close_price"
        )
    )
    records_df = filter_positive(records_df, "close_price").dropna(
        subset=["listing_key", "close_date", "home"]
    )
    sales_df = max_per_key(
        records_df,
        ["listing_key"],
        ["extract_month", "close_date", "close_price", "home"],
    )

    # The finest block holds at most 2^20 keys, even if many sales share an address and timestamp.
    blocks = [
        col("close_date").cast("date"),
        struct("close_date", shiftright("listing_key", 20)),
    ]
    pairs_df = pair_consecutive_rows(
        sales_df, "home", ["close_date", "listing_key", "close_price"], blocks
    )
    return pairs_df.select(
        *alias_columns(
            second_key=col("later.listing_key"),
            first_key=col("earlier.listing_key"),
            home=col("home"),
            first_day=col("earlier.close_date").cast("date"),
            second_day=col("later.close_date").cast("date"),
            days_held=datediff("later.close_date", "earlier.close_date"),
            price_factor=prices.positive_ratio(
                "later.close_price", "earlier.close_price"
            ),
        )
    )


def _with_home_key(df: DataFrame) -> DataFrame:
    return with_columns_once(
        df, {"home": property_key(col("unparsed_address"), col("postal_code"))}
    )


def _address_tags(addresses_df: DataFrame) -> DataFrame:
    """Generate the exact and fuzzy match keys (`tag`) used to link listings."""
    location = coalesce("area", col("site").cast("string"))
    exact_df = addresses_df.filter(location.isNotNull()).withColumn(
        "tag", concat_ws("|", location, *_STREET_NUMBER_FIELDS, "street")
    )

    # Listings with the same exact tag are already linked, so one representative is enough. Fuzzy matching
    # is only needed where a blocking key (street number plus site or attributes) has multiple exact tags.
    blocking_cols = ["kind", "evidence", *_STREET_NUMBER_FIELDS]
    evidence = explode_entries(
        {kind: col(kind) for kind in ("site", "facts")}, "kind", "evidence"
    )
    candidates_df = (
        exact_df.select("*", evidence)
        .dropna(subset="evidence")
        .groupBy(*blocking_cols, "area", "street")
        .agg(F.min("listing_key").alias("listing_key"))
        .withColumn("spellings", count("*").over(Window.partitionBy(*blocking_cols)))
        .filter(col("spellings") > 1)
    )
    variants_df = candidates_df.withColumn(
        "street", explode(spelling_variants(col("street")))
    )
    fuzzy_df = variants_df.select(
        "listing_key", concat_ws("|", *blocking_cols, "street")
    )
    return exact_df.select("listing_key", "tag").union(fuzzy_df)


def _with_inferred_unit_letters(addresses_df: DataFrame) -> DataFrame:
    """Append copies of records with a missing unit letter filled in, if address and attributes imply only one."""
    join_keys = ["facts", "number", "street", "unit"]
    has_letter = col("letter") != ""
    letters_df = (
        addresses_df.filter(has_letter)
        .groupBy(*join_keys)
        .agg(*alias_columns(letter=F.min("letter"), last=F.max("letter")))
    )
    unambiguous_df = letters_df.filter(col("letter") == col("last")).drop("last")
    return addresses_df.unionByName(
        addresses_df.filter(~has_letter)
        .drop("letter")
        .join(hint_join_if_large(unambiguous_df), join_keys)
    )
