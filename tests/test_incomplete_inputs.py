"""Tests for built-in queries on synthetic inputs with unusual directory layouts or missing tables or columns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from porchlight.errors import MissingInputError
from porchlight.queries import files, streams
from porchlight.sources.extracts import ExtractLayout, read_extracts
from tests.support import file_records, collect_sorted_rows, square

HIDDEN_FILES = (
    "_late/Sold202401.csv",
    ".x/Listing202401.csv",
    "a/_b/.c/Listing202402.csv",
    "Sold202402.csv",
)


def drop_stored_columns(data_dir, dataset, *columns):
    path = f"{data_dir}/{dataset}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


def test_loads_extracts_from_hidden_directories(spark, tables):
    records = ["property_type,city,city", "Residential,Tarn,Tarn"]
    data_dir = tables.data_dir(
        extract_records=file_records(dict.fromkeys(HIDDEN_FILES, records))
    )
    for query in (files.ingest_monthly_extracts, streams.stream_extract_files):
        assert collect_sorted_rows(query(spark, data_dir), "file_path") == sorted(
            zip(HIDDEN_FILES)
        )
    assert collect_sorted_rows(
        files.drop_repeated_columns(spark, data_dir), "file_path"
    ) == sorted(zip(HIDDEN_FILES[1:3]))
    assert (
        files.extract_manifest(spark, data_dir)
        .filter("NOT skipped AND residential_rows = 1")
        .count()
        == 4
    )


def test_unreadable_extract_raises_missing_input_error(spark, tmp_path):
    (tmp_path / "_Sold202401.csv").write_text("city\nTarn\n")
    with pytest.raises(MissingInputError, match="_Sold202401.csv"):
        read_extracts(spark, str(tmp_path), layout=ExtractLayout(sold_prefix="_Sold"))
