"""Tests for reading and writing CSV and GeoJSON files. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from porchlight.errors import ConfigurationError, MissingInputError, SchemaError
from porchlight.functions.csv_text import split_fields
from porchlight.operators.cleaning import clean_values, drop_repeated_columns
from porchlight.scope import Period
from porchlight.session import temporary_settings
from porchlight.sources.extracts import ExtractLayout, read_extracts
from porchlight.sources.layers import read_layers, write_layers
from porchlight.sources.rate_file import read_rate_series
from porchlight.sources.records import (
    as_csv_records,
    assemble_records,
    read_lines,
    write_record_files,
)
from porchlight.sources.tables import CSV, read_table, write_table
from tests.support import district, record, recorded_stages, collect_sorted_rows, square


def test_assembles_records_across_arbitrary_input_splits(spark, tmp_path):
    rng = random.Random(11)
    content = (
        "".join(rng.choices(["a", "bc", ",", '"', '""', ',"', '",', "\n", "é"], k=4000))
        + 'x",\nend\n'
    )
    (tmp_path / "noise.csv").write_text(content, encoding="utf-8")
    expected = [
        fields or [""] for fields in csv.reader(io.StringIO(content, newline=""))
    ]

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.select("block").distinct().count() > 40
        actual = collect_sorted_rows(
            assemble_records(lines_df).select(
                "record_no", split_fields(col("record_text"))
            )
        )
    assert actual == list(enumerate(expected))


def test_quoted_field_can_span_multiple_input_splits(
    spark, tmp_path, large_input_plans
):
    long_record = '1,"' + "line\r\n" * 200 + '",x'
    (tmp_path / "a.csv").write_bytes(
        f"\N{BYTE ORDER MARK}id,note,more\r\n{long_record}\r\n2,,y".encode()
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        actual = collect_sorted_rows(
            assemble_records(read_lines(spark, str(tmp_path))),
            "record_no",
            "record_text",
        )
    assert actual == [(0, "id,note,more"), (1, long_record), (2, "2,,y")]


def test_record_tables_round_trip_through_files(spark, tables, tmp_path):
    files = {
        "feed 1+%41/small.csv": ["a,b", "", '"x\ny",2'],
        "big.csv": [f'{i},"n\n{i}"' for i in range(25)],
    }
    records_df = tables.records(files)
    output_dir = tmp_path / "landed [1]"
    write_record_files(records_df.repartition(3), str(output_dir), records_per_part=10)

    assert (output_dir / "feed 1+%41" / "small.csv").read_text() == 'a,b\n\n"x\ny",2\n'
    assert len(list((output_dir / "big.csv").glob("part-*"))) == 3
    assert collect_sorted_rows(
        assemble_records(read_lines(spark, str(output_dir)))
    ) == collect_sorted_rows(records_df)


def test_writes_large_table_in_order_without_shuffle(
    spark, tmp_path, large_input_plans
):
    df = spark.range(0, 120, 1, 12).filter("id >= 10")
    with recorded_stages(spark) as stages:
        write_record_files(
            as_csv_records(df, "ids.csv"),
            str(tmp_path),
            records_per_part=7,
            in_order=True,
        )
    part_files = sorted((tmp_path / "ids.csv").glob("part-*"))
    assert "".join(part_file.read_text() for part_file in part_files).split() == [
        "id",
        *map(str, range(10, 120)),
    ]
    assert not any(stage.bytes_shuffled for stage in stages)


def test_header_precedes_rows_in_same_part_file(spark, tmp_path, large_input_plans):
    write_record_files(
        as_csv_records(spark.range(0, 4, 1, 2), "ids.csv"), str(tmp_path), in_order=True
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "ids.csv")), "id"
    ) == list(zip("0123"))


def test_write_parallelism_scales_with_record_count(spark, tmp_path, large_input_plans):
    num_parts = spark.sparkContext.defaultParallelism + 1
    records_df = as_csv_records(spark.range(1, 10 * num_parts, 1, 1), "ids.csv")
    with recorded_stages(spark) as stages:
        write_record_files(records_df, str(tmp_path), records_per_part=10)
    assert len(list((tmp_path / "ids.csv").glob("part-*"))) == num_parts
    assert max(stage.tasks for stage in stages) >= num_parts


def test_write_record_files_rejects_overwrite_and_path_traversal(tables, tmp_path):
    (tmp_path / "kept.csv").write_text("original")
    with pytest.raises(FileExistsError):
        write_record_files(tables.records({"kept.csv": ["new"]}), str(tmp_path))
    with pytest.raises(SchemaError, match="out of the folder"):
        write_record_files(
            tables.records({"../kept.csv": ["new"]}), str(tmp_path / "inner")
        )
    assert (tmp_path / "kept.csv").read_text() == "original"


def test_reads_only_extracts_within_period(spark, tmp_path):
    expected = ["Ask.202501.csv", "Done202412.csv"]
    for name in [
        *expected,
        "Done202411.csv",
        "Done202502.csv",
        "Done202413.csv",
        "Done202412.csv.bak",
        "Askx202501.csv",
    ]:
        (tmp_path / name).write_text("header\n")
    period = Period(date(2025, 2, 28), start=date(2024, 12, 1))
    layout = ExtractLayout("Done", "Ask.")
    assert collect_sorted_rows(
        read_extracts(spark, str(tmp_path), period, layout), "file_path"
    ) == list(zip(expected))


def test_reads_first_existing_path(spark, tmp_path):
    (tmp_path / "second.csv").write_text('city,note,city\n Tarn ,"a ""b""\nc\\",N/A\n')
    (tmp_path / "third.csv").write_text("other\n1\n")
    df = read_table(
        spark, [str(tmp_path / f"{name}.csv") for name in ("first", "second", "third")]
    )

    assert df.first().asDict() == {
        "city": " Tarn ",
        "note": 'a "b"\nc\\',
        "city.1": None,
    }
    assert drop_repeated_columns(df).columns == ["city", "note"]
    with pytest.raises(MissingInputError, match="first.csv"):
        read_table(spark, [str(tmp_path / "first.csv")])


def test_cleaned_table_round_trips_through_csv(spark, tables, tmp_path):
    raw_df = tables.sold(
        record(close_date="2024-02-03T10:00:00.25", close_price="1e21", living_area=0),
        record(2, "2025-02"),
    )
    cleaned_df = clean_values(raw_df)
    path = str(tmp_path / "cleaned")
    write_table(cleaned_df, path, CSV, partition_by=["extract_month"])
    assert collect_sorted_rows(
        read_table(spark, path, CSV, cleaned_df.schema)
    ) == collect_sorted_rows(cleaned_df)

    columns = ("close_date", "close_price", "invalid_living_area_flag")
    assert collect_sorted_rows(
        clean_values(read_table(spark, path, CSV)), *columns
    ) == collect_sorted_rows(cleaned_df, *columns)

    write_table(
        cleaned_df.filter("listing_key = 2"), path, CSV, partition_by=["extract_month"]
    )
    assert read_table(spark, path, CSV).count() == 1


def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ConfigurationError, match="notes.txt"):
            write_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_aligns_reordered_csv_columns_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path)), "a", "b")
        == [("1", "2")] * 2
    )

    (tmp_path / "three.csv").write_text("a,c\n1,3\n")
    with pytest.raises(SchemaError, match="header does not conform.*b, c"):
        read_table(spark, str(tmp_path))


def test_reads_rate_file_columns_by_position(spark, tmp_path):
    (tmp_path / "rates.txt").write_text("WEEK,SERIES\n2024-01-04,6.62\n2024-01-11,.\n")
    (tmp_path / "wide.csv").write_text("a,b,c\n")
    rates_df = read_rate_series(spark, str(tmp_path / "rates.txt"))
    assert collect_sorted_rows(rates_df, "observation_date", "rate_30yr_fixed") == [
        ("2024-01-04", "6.62"),
        ("2024-01-11", "."),
    ]
    with pytest.raises(SchemaError, match="two columns"):
        read_rate_series(spark, str(tmp_path / "wide.csv"))
    with pytest.raises(MissingInputError):
        read_rate_series(spark, str(tmp_path / "absent.csv"))


def test_layer_features_are_numbered_in_read_order(spark, tmp_path):
    def make_feature(name):
        properties = {"DistrictName": name, "DistrictType": "Unified", "Enrolled": 12}
        return {"type": "Feature", "id": 1, "properties": properties, "geometry": None}

    mercator_crs = {
        "type": "name",
        "properties": {"name": "urn:ogc:def:crs:EPSG::3857"},
    }
    (tmp_path / "a.geojson").write_text(
        json.dumps(
            {"crs": mercator_crs, "features": [make_feature("Z"), make_feature("Y")]},
            indent=1,
        )
    )
    (tmp_path / "b.json").write_text(json.dumps({"features": [make_feature("X")]}))
    (tmp_path / "notes.txt").write_text("not a layer")
    assert collect_sorted_rows(read_layers(spark, str(tmp_path))) == [
        (0, "a.geojson", "EPSG:3857", "Z", "Unified", None),
        (1, "a.geojson", "EPSG:3857", "Y", "Unified", None),
        (2, "b.json", "EPSG:4326", "X", "Unified", None),
    ]


def test_written_layers_are_valid_geojson(tables, tmp_path):
    rows = [
        district(3, [square(0.1, 0.2, 1)]),
        district(1, [square(0, 0, 1)], [square(5, 5, 1)], district_name='"Q"\n'),
    ]
    write_layers(tables.districts(*rows), str(tmp_path / "layers"))
    (layer,) = (
        json.loads(path.read_text()) for path in (tmp_path / "layers").glob("*.geojson")
    )

    assert layer["type"] == "FeatureCollection"
    assert "crs" not in layer
    assert [
        (feature["id"], feature["properties"]["district_name"], feature["geometry"])
        for feature in layer["features"]
    ] == [
        (row["feature_pos"], row["district_name"], json.loads(row["geometry_json"]))
        for row in reversed(rows)
    ]
