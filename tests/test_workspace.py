"""Tests for the DataFrame caching context manager."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopsignal.workspace import UNCOMPRESSED_CACHE_SETTINGS, cached

ROWS, TEXT = 10_000, "the same in every row"


def get_cached_bytes(df: DataFrame) -> int:
    df.count()
    jvm_sc = df.sparkSession.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return max(jvm_sc.getRDDStorageInfo(), key=lambda rdd_info: rdd_info.id()).memSize()


def test_cache_is_compressed_only_when_enabled_in_session(spark):
    session, (conf_key,) = spark.newSession(), UNCOMPRESSED_CACHE_SETTINGS
    with cached(session.range(ROWS, numPartitions=1).select(lit(TEXT))) as df:
        assert get_cached_bytes(df) >= ROWS * len(TEXT)
        assert session.conf.get(conf_key, None) is None
    assert not df.is_cached

    session.conf.set(conf_key, "true")
    with cached(session.range(ROWS, numPartitions=1).select(lit(TEXT))) as df:
        assert get_cached_bytes(df) < ROWS
