"""Tests for layered table correctness against a reference dict, and for write amplification."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from porchlight.operators.districts import assign_district
from porchlight.operators.frames import constant_table
from porchlight.sources.layered import VersionedTable, LayeredTable
from tests.support import collect_sorted_rows, square


def folder_size_bytes(folder):
    return sum(
        file.stat().st_size for file in Path(folder.path).rglob("*") if file.is_file()
    )


def test_upserts_deletes_and_compaction_match_reference_dict(spark, out):
    rng = random.Random(1)
    schema = "key long, value long"
    table = LayeredTable(out.folder, ("key",), constant_table(spark, [], schema).schema)
    expected, history = {}, []
    for batch_size in (3000, *[20] * 6):
        keys = rng.sample(range(max(batch_size, 40)), batch_size)
        upserts, deleted_keys = {key: rng.getrandbits(60) for key in keys[5:]}, keys[:5]
        deletes_df = constant_table(spark, zip(deleted_keys), "key long")
        table = table.changed(
            constant_table(spark, upserts.items(), schema), deletes_df
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        history.append((table, sorted(expected.items())))

    assert table.layers[0] == history[0][0].layers[0] and len(table.layers) <= 4
    for version, expected_rows in (
        history[2],
        history[-1],
        (table.compacted(), history[-1][1]),
    ):
        assert collect_sorted_rows(version.read()) == expected_rows
    assert collect_sorted_rows(table.lookup(spark.range(30).toDF("key"))) == [
        row for row in history[-1][1] if row[0] < 30
    ]


def test_bytes_written_scale_with_change_size_not_table_size(spark, out):
    def generate_rows(step, salt):
        return spark.range(0, 10**9, step, 2).selectExpr(
            "id AS listing_key", f"xxhash64(id, {salt}) AS value"
        )

    table = VersionedTable(out.folder)
    table.write(generate_rows(5000, 0))
    initial_bytes = folder_size_bytes(out.folder)
    for batch_id in range(1, 7):
        table.write(generate_rows(5_000_000, batch_id))
    assert folder_size_bytes(out.folder) - initial_bytes < initial_bytes / 40
    assert (
        table.read().count() == 200_000
        and table.read().intersect(generate_rows(5_000_000, 6)).count() == 200
    )
    assert [layer.name.split("-")[1] for layer in table.superseded()] == [
        f"{version:09d}" for version in (1, 2, 3, 4)
    ]
