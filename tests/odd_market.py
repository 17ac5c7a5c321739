"""A small housing market dataset covering a wide range of edge cases and data quality issues.

All names, addresses and corrupted values are synthetic. The data is deliberately skewed: county,
listing key, address and coordinates each have one value shared by about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta

from porchlight.schema import DECLARED_COLUMNS, LISTINGS, SOLD
from tests.support import district, file_records, record, square, weekly_rates

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-5",
    " 12 ",
    "1e3",
    ".5",
    "12.",
    "1,200",
    "$5",
    ".",
    "12d",
    "NAN",
    "1e999",
    "１２",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2/30/2025",
    "13/1/2025",
    "1/5/24",
    "1/1/9999",
    "2025-06",
    "1677-09-22",
    "2262-04-11 23:59:59",
    "7/4/1985",
    "2031-01-01",
    "3/9/2025 2:30",
    " 2024-11-03T01:30:00.5 ",
]
EDGE_CASE_HOME_FACTS = [None, math.nan, 0.0, -1.0, 9999.0, 1950.5]
EDGE_CASE_POINTS = [
    (None, None),
    (None, "118"),
    ("0", "-0"),
    ("34.05", "118.2"),
    ("-118.2", "34.05"),
    ("34", "-118.25"),
    ("34.125", "-118.125"),
    ("32.5", "-124"),
    ("1e15", "-1e15"),
    ("34.5005", "-118.1"),
]
STATUSES = [
    "Active",
    "Active",
    "Pending",
    "Closed",
    "Closed",
    "Expired",
    "Withdrawn",
    "Canceled",
    "active",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict[str, object]]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        SOLD: _generate_records(rng, 260),
        LISTINGS: _generate_records(rng, 340),
        "extract_records": _generate_extract_records(rng),
        "mortgage_rates": _generate_rates(rng),
        "school_districts": _build_districts(),
    }


def _generate_records(rng: random.Random, count: int) -> list[dict[str, object]]:
    rows = [_generate_record(rng) for _ in range(count)]
    return rows + rng.choices(rows[:3], k=count // 10)


def _generate_record(rng: random.Random) -> dict[str, object]:
    def maybe_replace(
        value: object, replacements: list, probability: float = 0.1
    ) -> object:
        return rng.choice(replacements) if rng.random() < probability else value

    def generate_raw_date(timestamp: datetime) -> object:
        date_strings = [
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp.month}/{timestamp.day}/{timestamp.year}",
            f"{timestamp:%Y-%m-%d} 9:30:00",
        ]
        return maybe_replace(rng.choice(date_strings), EDGE_CASE_DATES)

    listing_date = datetime(2023, 11, 1) + timedelta(days=rng.randrange(940))
    contract_date = listing_date + timedelta(days=rng.randrange(-2, 50))
    close_date = contract_date + timedelta(days=rng.randrange(-2, 40))
    original_price = rng.randrange(300, 900) * 1000
    valid_point = (
        f"{rng.uniform(34.07, 34.13):.6f}",
        f"{rng.uniform(-118.27, -118.2):.6f}",
    )
    latitude, longitude = maybe_replace(
        maybe_replace(valid_point, [("34.1", "-118.23")], 1 / 3), EDGE_CASE_POINTS, 0.15
    )
    address = maybe_replace(
        f"{rng.randrange(1, 70)} Quillon Rd", [" 7  quillon rd", "7 Quillon Rd"], 1 / 3
    )
    return record(
        key=maybe_replace(
            maybe_replace(rng.randrange(2, 150), [1], 1 / 3),
            [None, -(2**63), 2**63 - 1],
            0.06,
        ),
        month=f"{min(max(close_date, datetime(2024, 1, 1)), datetime(2026, 6, 1)):%Y-%m}",
        property_type=maybe_replace(
            "Residential", ["Land", "residential", "Residential ", None]
        ),
        mls_status=rng.choice(STATUSES),
        county_or_parish=rng.choice(
            ["Alder", "Alder", "Alder", "Birch", "Birch", "Cañada", "ALDER", "", None]
        ),
        city=maybe_replace("Quillon", [None, "Tarn"]),
        postal_code=maybe_replace("90001", [None, "90001-1234", "90002", "9"], 0.2),
        unparsed_address=maybe_replace(
            address, [None, " ", "Address withheld", "7 Straße"]
        ),
        list_agent_full_name=rng.choice(
            ["Ana Vel", " ana  vel", "Öz Tarn", "öz tarn", "", None, *"BCDEFGHIJKL"]
        ),
        public_remarks=maybe_replace(
            None,
            [
                'say "hi", then\nleave\\',
                "NA",
                "",
                "  padded ",
                '"',
                "\n",
                "a\r\nb",
                "竹" * 9000,
            ],
            0.3,
        ),
        original_list_price=maybe_replace(original_price, EDGE_CASE_NUMBERS),
        list_price=maybe_replace(
            original_price - rng.choice([0, 0, 1000, 20_000, -20_000]),
            EDGE_CASE_NUMBERS,
        ),
        close_price=maybe_replace(
            original_price + rng.randrange(-3, 4) * 10_000, EDGE_CASE_NUMBERS
        ),
        living_area=maybe_replace(rng.randrange(700, 3000), EDGE_CASE_NUMBERS),
        bedrooms_total=maybe_replace(rng.randrange(6), EDGE_CASE_NUMBERS),
        bathrooms_total_integer=maybe_replace(rng.randrange(4), EDGE_CASE_NUMBERS),
        days_on_market=maybe_replace(
            (contract_date - listing_date).days, EDGE_CASE_NUMBERS
        ),
        latitude=latitude,
        longitude=longitude,
        listing_contract_date=generate_raw_date(listing_date),
        purchase_contract_date=maybe_replace(
            generate_raw_date(contract_date), [None], 0.2
        ),
        close_date=generate_raw_date(close_date),
        contract_status_change_date=generate_raw_date(close_date),
        year_built=maybe_replace(
            float(rng.randrange(1890, 2028)), EDGE_CASE_HOME_FACTS
        ),
        lot_size_acres=maybe_replace(0.25, EDGE_CASE_HOME_FACTS),
        lot_size_square_feet=5000.0,
        garage_spaces=maybe_replace(None, [math.nan]),
        fireplace_yn=rng.choice(["True", "False", None]),
        stories=rng.choice(["1", " 2 ", "1234e-1", "    -1e-5"]),
        levels=rng.choice(["1/2/2020", " 2020-1-2"]),
    )


def _generate_extract_records(rng: random.Random) -> list[dict[str, object]]:
    def format_csv_record(fields: list[object], quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def generate_extract(
        dataset: str,
        count: int,
        extra_columns: tuple[str, ...] = (),
        omit_column: str = "",
        quoting: int = csv.QUOTE_MINIMAL,
    ) -> list[str]:
        columns = [name for name in DECLARED_COLUMNS[dataset] if name != omit_column]
        rng.shuffle(columns)
        csv_records = [format_csv_record([*columns, *extra_columns], quoting)]
        for row in _generate_records(rng, count) if count else ():
            fields = [row.get(name) for name in columns] + [
                rng.choice(["Quillon", "N/A", ""]) for _ in extra_columns
            ]
            csv_records.append(
                format_csv_record(
                    rng.choice(
                        [fields] * 10 + [fields[:-9], [*fields, ""], [*fields, "x"]]
                    ),
                    quoting,
                )
            )
        return csv_records

    quoted_records = generate_extract(SOLD, 30, quoting=csv.QUOTE_ALL)
    return file_records(
        {
            "north/Sold202401.csv": generate_extract(SOLD, 120),
            "north/Sold202402.csv": [
                "\N{BYTE ORDER MARK}" + quoted_records[0],
                "",
                *quoted_records[1:],
                "",
            ],
            "north/Sold202403.csv": generate_extract(SOLD, 0),
            "north/Sold202404.csv": generate_extract(
                SOLD, 5, omit_column="property_type"
            ),
            "north/Sold202404_old.csv": generate_extract(SOLD, 5),
            "north/Sold202413.csv": generate_extract(SOLD, 5),
            "north/Sold202607.csv": generate_extract(SOLD, 5),
            "feed 2+b%20/deep/Sold202401.csv": [
                "",
                *generate_extract(
                    SOLD, 20, ("solar_panels_yn", "City", ""), "latitude"
                ),
            ],
            "Listing202401.csv": generate_extract(
                LISTINGS, 60, ("city", "levels", "city", "note.1", "file_path")
            ),
            "north/Listing202312.csv": generate_extract(LISTINGS, 10, ("city",)),
            "north/Listing202402.csv": generate_extract(LISTINGS, 0, ("city",)),
            "north/Listing202606.csv": generate_extract(
                LISTINGS, 40, quoting=csv.QUOTE_ALL
            ),
            "north/Listing202606.csv.bak": generate_extract(LISTINGS, 5, ("city",)),
        }
    )


def _generate_rates(rng: random.Random) -> list[dict[str, object]]:
    days = (
        datetime(2023, 9, 7) + timedelta(weeks=week)
        for week in range(150)
        if not 60 <= week < 70
    )
    series = [(f"{day:%Y-%m-%d}", f"{rng.randrange(96, 128) / 16}") for day in days]
    edge_cases = [
        (None, "5.5"),
        ("2/30/2024", "9"),
        ("2024-11-07", "."),
        ("2024-11-14", None),
        (None, None),
        ("1/4/2024", " 7 "),
    ]
    return weekly_rates(*series, *edge_cases, series[20])


def _build_districts() -> list[dict[str, object]]:
    def to_web_mercator(ring: list[list[float]]) -> list[list[float]]:
        return [
            [6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y)))]
            for x, y in ring
        ]

    enclosing_polygon = [square(-119, 33, 2)]
    return [
        district(9, [square(-118.25, 34, 0.5), square(-118.22, 34.08, 0.01)]),
        district(
            4,
            [square(-118.24, 34.11, 0.03)[::-1]],
            [square(-118.23, 34.12, 0.03)],
            crs="OGC:CRS84",
        ),
        district(2, [square(-118.215, 34.1, 0.01)], district_name=None),
        district(
            5,
            [to_web_mercator(square(-118.2601, 34.0701, 0.02))],
            crs="EPSG:3857",
            layer_file='a/b "c".geojson',
        ),
        district(6, [to_web_mercator(square(-119, 33, 2))]),
        district(7, enclosing_polygon, district_type="High", crs="EPSG:4326"),
        district(
            8,
            [[[-118.3, 34.0], [-118.1, 34.1], [-118.3, 34.11], [-118.3, 34.0]]],
            district_type="Elementary",
        ),
        district(1, enclosing_polygon, district_type="unified"),
        district(0, enclosing_polygon, crs="EPSG:2229"),
        district(10, geometry_json=None),
        district(11, geometry_json='{"type": "Polygon", "coordinates": [[[1, 2'),
        district(12, geometry_json='{"type": "Point", "coordinates": [-118.23, 34.1]}'),
        district(
            13,
            geometry_json='{"type": "Polygon", "coordinates": []}',
            district_type=None,
        ),
    ]
