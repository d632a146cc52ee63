"""Settings that jobs give their session."""

from __future__ import annotations

from martforge.config import prepare_session


def test_tasks_read_little_shuffled_data_unless_the_session_says_otherwise(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.unset(size)
        assert prepare_session(spark).conf.get(size) == "16m"
        spark.conf.set(size, "8m")
        assert prepare_session(spark).conf.get(size) == "8m"
    finally:
        spark.conf.set(size, before)
