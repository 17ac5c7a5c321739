"""Tests for each built-in query against its reference SQL, on sample and edge-case tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from porchlight.errors import MissingInputError
from porchlight.queries.catalog import all_queries
from porchlight.queries.statements import has_statement, build_statement
from tests.odd_market import generate_edge_case_tables
from tests.support import LARGE_INPUT_PLANS, Tables, duckdb_rows, recorded_plans

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# The edge-case runs also use a time zone with daylight saving time and the query plans for large inputs.
SETTINGS = {
    "sample": {},
    "odd": {**LARGE_INPUT_PLANS, "spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}

# These reports return one row per column, flag or metric even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 100,
    "closed_before_listed": 2,
    "column_dependencies": 174,
    "coordinate_quality": 12,
    "date_parse_audit": 8,
    "date_quality_report": 8,
    "district_coverage": 1,
    "extract_manifest": 60,
    "hedonic_price_model": 5,
    "missing_value_report": 100,
    "number_parse_audit": 18,
    "redundant_columns": 100,
    "repeat_sales_index": 30,
    "residential_conformance": 2,
    "resume_stopped_run": 9,
    "structure_profile": 100,
}
QUERIES_REQUIRING_FILES = ("ingest_monthly_extracts", "files_to_market_report")

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plans: list[str]
    stated: tuple[list[str], list[tuple]] | None


@pytest.fixture(scope="module")
def results(
    request, spark, sample_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future[Result]]]:
    """Yield futures for the selected test cases, run concurrently because small jobs leave most cores idle."""
    tables = Tables(spark, tmp_path_factory.mktemp("markets"))
    data_dirs = {
        "sample": sample_dir,
        "odd": tables.data_dir(**generate_edge_case_tables()),
        "empty": tables.data_dir(),
    }

    def run_query(dataset: str, name: str) -> Result:
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        with recorded_plans(session) as plans:
            df = QUERIES[name](session, data_dirs[dataset])
            rows = df.collect()
        expected = (
            duckdb_rows(data_dirs[dataset], build_statement(name))
            if name in QUERIES_WITH_SQL and dataset != "empty"
            else None
        )
        return Result(df.columns, rows, plans, expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(
                run_query, case["data"], case["name"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in QUERIES])
def test_query_handles_empty_tables(results, data, name):
    if name in QUERIES_REQUIRING_FILES:
        assert isinstance(results[data, name].exception(), MissingInputError)
    else:
        assert len(results[data, name].result().rows) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
