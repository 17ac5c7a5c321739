from __future__ import annotations

from porchlight.llm.tables import (
    CLEANUP_SETTING,
    bounded_sample,
    freeing_shuffles,
    uniform,
)


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(CLEANUP_SETTING) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(CLEANUP_SETTING, None) is None


def test_bounded_sample_returns_rows_with_smallest_sampling_keys(spark):
    df = spark.range(50_000)
    sampling_key = uniform("id")
    assert bounded_sample(df, sampling_key, 30).collect() == df.orderBy(
        sampling_key
    ).take(30)
    assert bounded_sample(df.limit(7), sampling_key, 30).count() == 7
