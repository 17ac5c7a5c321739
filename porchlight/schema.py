"""Known columns and categorical values of the sold and listings tables.

The schema is open: columns not listed here pass through every stage unchanged.
"""

SOLD = "sold"
LISTINGS = "listings"
DATASETS = (SOLD, LISTINGS)

COUNTY = "county_or_parish"

RESIDENTIAL = "Residential"
UNIFIED = "Unified"

# Statuses of a listing that left the market without a sale.
REMOVED_STATUSES = ("Expired", "Withdrawn", "Canceled")

# Lifecycle dates in expected chronological order.
TIMELINE_COLUMNS = ("listing_contract_date", "purchase_contract_date", "close_date")
DATE_COLUMNS = (*TIMELINE_COLUMNS, "contract_status_change_date")

MEASURE_COLUMNS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
)
COORDINATE_COLUMNS = ("latitude", "longitude")
HOME_FACT_COLUMNS = (
    "year_built",
    "lot_size_acres",
    "lot_size_square_feet",
    "association_fee",
    "parking_total",
    "garage_spaces",
)
# Numeric columns that are audited because the feeds deliver them as free text.
NUMBER_TEXT_COLUMNS = (*MEASURE_COLUMNS, *COORDINATE_COLUMNS)
NUMBER_COLUMNS = (*NUMBER_TEXT_COLUMNS, *HOME_FACT_COLUMNS)

# Columns required to filter an extract and run consistency checks.
REQUIRED_COLUMNS = ("property_type", *TIMELINE_COLUMNS, *COORDINATE_COLUMNS)

_SHARED_COLUMNS = (
    "listing_key",
    "listing_key_numeric",
    "listing_id",
    "property_type",
    *NUMBER_TEXT_COLUMNS,
    *DATE_COLUMNS,
    *HOME_FACT_COLUMNS,
    COUNTY,
    "city",
    "postal_code",
    "mls_area_major",
    "subdivision_name",
    "state_or_province",
    "street_number_numeric",
    "unparsed_address",
    "list_agent_full_name",
    "list_agent_first_name",
    "list_agent_last_name",
    "fireplaces_total",
    "fireplace_yn",
    "lot_size_area",
    "lot_size_dimensions",
    "building_area_total",
    "above_grade_finished_area",
    "below_grade_finished_area",
    "covered_spaces",
    "attached_garage_yn",
    "stories",
    "levels",
    "buyer_agency_compensation",
    "buyer_agency_compensation_type",
)

# Expected columns in each dataset's monthly extracts.
DECLARED_COLUMNS = {
    SOLD: (*_SHARED_COLUMNS, "originating_system_name", "originating_system_sub_name"),
    LISTINGS: (*_SHARED_COLUMNS, "mls_status", "public_remarks"),
}

# Groups of columns that contain largely redundant information.
OVERLAP_GROUPS = {
    "identifier": ("listing_key", "listing_key_numeric", "listing_id"),
    "agent name": (
        "list_agent_full_name",
        "list_agent_first_name",
        "list_agent_last_name",
    ),
    "fireplace": ("fireplaces_total", "fireplace_yn"),
    "lot size": (
        "lot_size_acres",
        "lot_size_square_feet",
        "lot_size_area",
        "lot_size_dimensions",
    ),
    "floor area": (
        "living_area",
        "building_area_total",
        "above_grade_finished_area",
        "below_grade_finished_area",
    ),
    "parking": (
        "parking_total",
        "garage_spaces",
        "covered_spaces",
        "attached_garage_yn",
    ),
    "floors": ("stories", "levels"),
    "geography": (
        "city",
        "postal_code",
        COUNTY,
        "mls_area_major",
        "subdivision_name",
        "state_or_province",
    ),
    "address": ("street_number_numeric", "unparsed_address"),
    "compensation": ("buyer_agency_compensation", "buyer_agency_compensation_type"),
    "feed metadata": ("originating_system_name", "originating_system_sub_name"),
    "rate join": ("year_month", "rate_30yr_fixed"),
}
