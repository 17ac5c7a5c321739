"""Tests that CSV tables load without silent data corruption. All malformed records are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from porchlight.cli import main
from porchlight.errors import MalformedRecordError
from porchlight.plans.checked_load import load_csv
from porchlight.session import temporary_settings
from porchlight.sources.csv_tables import SURPLUS_FIELDS, UNCLOSED_QUOTE
from porchlight.sources.tables import CSV, read_csv, read_table, write_table
from tests.support import recorded_plans, recorded_stages, collect_sorted_rows

HEADER = "ListingKey,UnparsedAddress,ClosePrice,Pool,CloseDate,Notes\n"
VALID_RECORDS = [
    '100000000000000001,"1 Elm St, 4",5e5,True,1/2/2024,\n',
    " 100000000000000002,NA,500000.0\n",
]
SURPLUS_FIELD_RECORDS = [
    "3,2 Oak St,7,600000,False,1/3/2024,\n",
    '4,"3 Ash\nSt",1,False,1/4/2024,,\n',
]
COLUMNS = [
    ("CloseDate", "string", 2, 2, 1, 1, None),
    ("ClosePrice", "double", 2, 2, 2, 1, None),
    ("ListingKey", "bigint", 2, 2, 2, 2, 10**17 + 2),
    ("Notes", "empty", 2, 2, 0, 0, None),
    ("Pool", "boolean", 2, 2, 1, 1, None),
    ("UnparsedAddress", "string", 2, 2, 1, 1, None),
]


@pytest.fixture(params=["file", "folder"])
def damaged(request, tmp_path):
    source = tmp_path / "sold.csv"
    if request.param == "file":
        source.write_text(
            "".join(
                [
                    "\N{BYTE ORDER MARK}",
                    HEADER,
                    VALID_RECORDS[0],
                    *SURPLUS_FIELD_RECORDS,
                    "\n",
                    VALID_RECORDS[1],
                ]
            )
        )
    else:
        (source / "_temporary").mkdir(parents=True)
        for name, records in {
            "a": [VALID_RECORDS[0], SURPLUS_FIELD_RECORDS[0]],
            "b": [SURPLUS_FIELD_RECORDS[1], VALID_RECORDS[1]],
            "_temporary/c": VALID_RECORDS,
        }.items():
            (source / f"{name}.csv").write_text("".join([HEADER, *records]))
    return str(source)


def test_surplus_fields_fail_load_without_writing_output(damaged, out):
    with pytest.raises(
        MalformedRecordError,
        match=f"2 records of .* record 3 of .*csv has {SURPLUS_FIELDS}",
    ):
        load_csv(damaged, "sold", out)
    assert not out.folder.exists()


def test_quarantine_mode_preserves_malformed_records_and_casts_valid_rows(
    spark, damaged, out
):
    assert (
        collect_sorted_rows(load_csv(damaged, "sold", out.setting_aside())) == COLUMNS
    )
    assert collect_sorted_rows(read_table(spark, f"{out.folder.path}/sold")) == [
        (10**17 + 1, "1 Elm St, 4", 500_000.0, True, "1/2/2024", None),
        (10**17 + 2, None, 500_000.0, None, None, None),
    ]
    quarantined_df = read_table(spark, f"{out.folder.path}/set_aside/sold")
    assert collect_sorted_rows(quarantined_df, "record_text", "fault") == [
        (text[:-1], SURPLUS_FIELDS) for text in SURPLUS_FIELD_RECORDS
    ]


def test_rejects_record_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "open.csv").write_text('\na,b\n1,2\n3,"4\n5,6\n')
    result = read_csv(
        spark, str(tmp_path / "open.csv"), set_aside=str(tmp_path / "aside")
    )
    assert collect_sorted_rows(result.rows) == [("1", "2")]
    assert collect_sorted_rows(result.refused) == [
        ("open.csv", 3, UNCLOSED_QUOTE, '3,"4\n5,6')
    ]


def test_large_file_in_directory_is_split_across_tasks_and_parsed_once(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (str(row_id), "x" + "".join(rng.choices('ab ,"\n\r\\é', k=rng.randrange(9))))
        for row_id in range(2000)
    ]
    for name, file_rows in (("big.csv", rows[1:]), ("small.csv", rows[:1])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([("id", "note"), *file_rows])
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    ), recorded_stages(spark) as stages:
        df = read_table(spark, str(tmp_path))
    assert min(stage.tasks for stage in stages if stage.rows_read > len(rows) + 2) > 10
    with recorded_plans(spark) as plans:
        assert collect_sorted_rows(df) == sorted(rows)
    assert not any(tmp_path.name in plan for plan in plans)


def test_read_shuffles_only_multiline_records(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (str(row_id), rng.randbytes(200).hex() if row_id % 50 else 'a\n"b",\n\nc')
        for row_id in range(3000)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    # Use small Arrow batches so that many quoted fields span a batch boundary.
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with temporary_settings(spark, small_batch_settings), recorded_stages(
        spark
    ) as stages:
        df = read_table(spark, str(tmp_path / "notes.csv"))
    assert collect_sorted_rows(df) == sorted(rows)
    assert (
        sum(stage.bytes_shuffled for stage in stages)
        < (tmp_path / "notes.csv").stat().st_size / 20
    )


def test_partition_values_round_trip(spark, tmp_path):
    df = spark.sql("VALUES ('1', 'a/b=c+d 100%'), ('2', NULL) AS (id, place)")
    write_table(df, str(tmp_path / "by=place"), CSV, partition_by=["place"])
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "by=place"))
    ) == collect_sorted_rows(df)


def test_write_partitioned_by_month_avoids_shuffle_and_sort(spark, tmp_path):
    df = spark.range(0, 90, 1, 2).selectExpr(
        "id", "make_date(2025, 1 + int(id % 3), 1) AS month"
    )
    original_settings = spark.conf.getAll
    with recorded_plans(spark) as plans:
        write_table(df, str(tmp_path), CSV, partition_by=["month"])
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Exchange", "Sort")
    )
    assert spark.conf.getAll == original_settings
    assert len(list(tmp_path.glob("month=*"))) == 3
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), CSV, df.schema)
    ) == collect_sorted_rows(df)


def test_write_supports_more_partitions_than_concurrent_writers(spark, tmp_path):
    df = spark.range(0, 280, 1, 1).selectExpr("id", "id % 140 AS place")
    write_table(df, str(tmp_path), CSV, partition_by=["place"])
    written_rows = [
        (part_file.parent.name, line)
        for part_file in tmp_path.glob("*/*.csv")
        for line in part_file.read_text().split()[1:]
    ]
    assert sorted(written_rows) == sorted(
        (f"place={row_id % 140}", str(row_id)) for row_id in range(280)
    )


@pytest.mark.parametrize("damaged", ["file"], indirect=True)
@pytest.mark.parametrize(
    "command",
    [
        "load sold --input {0}",
        "profile sold --input {0}",
        "profile listings --input {0}",
        "rates --rates {0} --sold {0}",
        "values --sold {0} --listings {0}",
        "consistency --sold {0} --listings {0}",
        "features --districts unread --sold {0}",
    ],
)
def test_every_pipeline_stage_rejects_surplus_fields(damaged, out, capsys, command):
    assert main([*command.format(damaged).split(), "--output", out.folder.path]) == 1
    assert (
        SURPLUS_FIELDS in capsys.readouterr().err and not Path(out.folder.path).exists()
    )


@pytest.mark.parametrize("damaged", ["file"], indirect=True)
def test_pipeline_stage_can_quarantine_malformed_records(spark, damaged, out):
    command = f"values --sold {damaged} --listings {damaged} --camel-case --set-aside --output {out.folder.path}"
    assert main(command.split()) == 0
    assert [
        read_table(spark, f"{out.folder.path}/{name}").count()
        for name in ("sold", "set_aside/sold")
    ] == [2, 2]
