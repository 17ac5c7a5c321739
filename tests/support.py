"""Test helpers for building small tables, inspecting query execution and comparing results."""

from __future__ import annotations

import csv
import json
import math
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from porchlight.schema import DECLARED_COLUMNS, HOME_FACT_COLUMNS, LISTINGS, SOLD
from porchlight.scope import Period
from porchlight.sizing import BROADCAST_SETTING, SMALL_INPUT_SETTING
from porchlight.sources.output import OutputWriter

LARGE_INPUT_PLANS = {SMALL_INPUT_SETTING: "0", BROADCAST_SETTING: "0"}

PERIOD = Period(as_of=date(2026, 7, 31))


def _record_schema(dataset: str) -> pa.Schema:
    types = dict.fromkeys(("listing_key", "listing_key_numeric"), pa.int64())
    types |= dict.fromkeys(HOME_FACT_COLUMNS, pa.float64())
    fields = [
        (name, types.get(name, pa.string())) for name in DECLARED_COLUMNS[dataset]
    ]
    return pa.schema([*fields, ("extract_month", pa.date32())])


def _text_schema(*columns: str, **type_overrides: pa.DataType) -> pa.Schema:
    return pa.schema(
        [(name, type_overrides.get(name, pa.string())) for name in columns]
    )


SCHEMAS = {
    SOLD: _record_schema(SOLD),
    LISTINGS: _record_schema(LISTINGS),
    "mortgage_rates": _text_schema("observation_date", "rate_30yr_fixed"),
    "extract_records": _text_schema(
        "file_path", "record_no", "record_text", record_no=pa.int64()
    ),
    "school_districts": _text_schema(
        "feature_pos",
        "layer_file",
        "crs",
        "district_name",
        "district_type",
        "geometry_json",
        feature_pos=pa.int64(),
    ),
}


def record(
    key: int | None = 1, month: str = "2025-01", **fields: object
) -> dict[str, object]:
    """Build a residential sale or listing row. Numbers and dates passed for string columns are converted to strings."""
    converted_fields = {
        name: value if value is None or name in HOME_FACT_COLUMNS else str(value)
        for name, value in fields.items()
    }
    month_start = date.fromisoformat(f"{month}-01")
    return {
        "listing_key": key,
        "extract_month": month_start,
        "property_type": "Residential",
        **converted_fields,
    }


def square(west: float, south: float, side: float) -> list[list[float]]:
    """Return a square as a closed ring of coordinates."""
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def district(position: int, *polygons: list, **fields: object) -> dict[str, object]:
    """Build a unified school district row named after its feature position. Each polygon is a list of rings."""
    if len(polygons) == 1:
        geometry = {"type": "Polygon", "coordinates": polygons[0]}
    else:
        geometry = {"type": "MultiPolygon", "coordinates": polygons}
    return {
        "feature_pos": position,
        "layer_file": "layer.geojson",
        "district_name": f"District {position}",
        "district_type": "Unified",
        "geometry_json": json.dumps(geometry),
        **fields,
    }


def file_records(
    records_by_file: Mapping[str, Sequence[str]],
) -> list[dict[str, object]]:
    """Build `extract_records` rows from a mapping of file paths to raw records."""
    return [
        {"file_path": path, "record_no": record_no, "record_text": text}
        for path, raw_records in records_by_file.items()
        for record_no, text in enumerate(raw_records)
    ]


def weekly_rates(
    *observations: tuple[str | None, str | None]
) -> list[dict[str, object]]:
    return [
        dict(zip(SCHEMAS["mortgage_rates"].names, observation))
        for observation in observations
    ]


class Tables:
    """Writes small test tables as Parquet and reads them back with Spark."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self._written = 0

    def data_dir(self, **rows: Iterable[Mapping[str, object]]) -> str:
        """Write all five tables to a new directory and return its path. Omitted tables are written empty."""
        self._written += 1
        folder = self.folder / f"data{self._written}"
        folder.mkdir()
        for name, schema in SCHEMAS.items():
            pq.write_table(
                pa.Table.from_pylist(list(rows.get(name, ())), schema),
                folder / f"{name}.parquet",
            )
        return str(folder)

    def table(self, name: str, rows: Iterable[Mapping[str, object]]) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.data_dir(**{name: rows})}/{name}.parquet"
        )

    def sold(self, *rows: Mapping[str, object]) -> DataFrame:
        return self.table(SOLD, rows)

    def listings(self, *rows: Mapping[str, object]) -> DataFrame:
        return self.table(LISTINGS, rows)

    def districts(self, *rows: Mapping[str, object]) -> DataFrame:
        return self.table("school_districts", rows)

    def rates(self, *observations: tuple[str | None, str | None]) -> DataFrame:
        return self.table("mortgage_rates", weekly_rates(*observations))

    def records(self, records_by_file: Mapping[str, Sequence[str]]) -> DataFrame:
        return self.table("extract_records", file_records(records_by_file))


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the five tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def read_saved_report(writer: OutputWriter, name: str) -> list[dict[str, str]]:
    """Read a saved CSV report without Spark."""
    report_dir = Path(writer.folder.path) / "reports" / name
    assert report_dir.is_dir(), f"no report {name}"
    return [
        row
        for part_file in sorted(report_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(plans, location_pattern):
    """Count the scans in the final executed plans whose location matches the regex."""
    total = 0
    for plan in plans:
        scan_ids = re.findall(
            r"Scan \w+ +\((\d+)\)",
            plan.partition("== Initial Plan ==")[0].partition("\n\n")[0],
        )
        locations_by_id = dict(
            re.findall(r"\((\d+)\) Scan \w+ *\n(?:.+\n)*?Location: (.+)", plan)
        )
        total += sum(
            bool(re.search(location_pattern, locations_by_id[scan_id]))
            for scan_id in scan_ids
        )
    return total


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    bytes_shuffled: int


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of every query run in the block, including writes."""
    plans = []
    with _recorded_jobs(spark) as job_ids:
        yield plans
    app_store = spark.sparkContext._jsc.sc().statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    optional_ids = (app_store.jobWithAssociatedSql(job_id)._2() for job_id in job_ids)
    execution_ids = {
        optional_id.get() for optional_id in optional_ids if optional_id.isDefined()
    }
    plans += (
        sql_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in sorted(execution_ids)
    )


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list populated on exit with the metrics of every stage run in the block."""
    stages, sc = [], spark.sparkContext
    with _recorded_jobs(spark) as job_ids:
        yield stages
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        stages.append(
            StageMetrics(
                stage.numCompleteTasks(),
                stage.inputRecords(),
                stage.shuffleWriteBytes(),
            )
        )


@contextmanager
def _recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    job_ids = []
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Listener events are processed in order, so once this sentinel job is recorded, all earlier jobs are too.
    sc.setLocalProperty("spark.jobGroup.id", f"after-{group_id}")
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    while not sc.statusTracker().getJobIdsForGroup(f"after-{group_id}"):
        time.sleep(0.02)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.10g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
