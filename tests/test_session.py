import pytest

from formline.session import (
    SHUFFLE_PARTITIONS_SETTING,
    build_session,
    session_setting,
    tune_shuffle_partitions,
)
from formline.sources.tables import read_table


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(0, 0), (1 << 40, 65_536), (100 << 40, 131_072)]
)
def test_shuffle_partitions_scale_with_input_size_and_use_all_cores(
    spark, input_bytes, partitions
):
    with session_setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"):
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        tune_shuffle_partitions(spark, input_bytes)
        actual_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))

    assert actual_partitions == max(partitions, spark.sparkContext.defaultParallelism)


def test_read_table_tunes_shuffle_partitions_for_largest_input_seen(spark, tiny_dir):
    with session_setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"):
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        read_table(spark, tiny_dir, "race_cards")
        assert (
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
            == spark.sparkContext.defaultParallelism
        )

        tune_shuffle_partitions(spark, 1 << 40)
        read_table(spark, tiny_dir, "race_cards")
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "65536"


def test_explicit_settings_are_preserved(spark):
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        tune_shuffle_partitions(build_session(), 1 << 40)

        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "3"
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "8"
