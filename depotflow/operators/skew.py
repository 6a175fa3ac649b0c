"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.depotflow.minHotKeyRows"

_DEFAULT_MIN_HOT_ROWS = 50_000
# A key is hot if it would fill more than a quarter of an average shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 32
# Slices and salts are hash-partitioned, so many small ones balance better than a few large ones.
_MIN_SLICES = 4
_SALTS_PER_SLICE = 2

HotKeys = Mapping[Any, int]


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed for ``n_rows``, capped at the number of shuffle partitions."""
    return max(1, min(ceil(n_rows / _min_hot_rows(spark)), _shuffle_partitions(spark)))


def sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame | None:
    """Sample the ``keys`` and ``order`` values that split hot keys into roughly equal slices.

    The sample size scales with the number of shuffle partitions rather than the data volume, giving
    at most about 16 boundaries per partition. Returns ``None`` if the whole DataFrame is too small
    to need slicing.
    """
    spark = df.sparkSession
    n_rows = df.count()
    min_rows = _min_hot_rows(spark)
    if n_rows <= min_rows:
        return None
    row_threshold = max(
        n_rows // (_HOT_KEYS_PER_PARTITION * _shuffle_partitions(spark)), min_rows
    )
    sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_KEY)
    key_window = Window.partitionBy(*keys)
    rank = F.row_number().over(key_window.orderBy(*(order or keys)))
    is_hot = F.count("*").over(key_window) >= sample_threshold
    return (
        df.select(*keys, *order)
        .sample(fraction=sample_threshold / row_threshold, seed=0)
        .withColumn(
            "_is_cut", is_hot & (rank % ceil(sample_threshold / _MIN_SLICES) == 0)
        )
        .where("_is_cut")
        .drop("_is_cut")
    )


def null_safe_isin(column: Column, values: set) -> Column:
    """Like ``isin``, but null matches ``None``."""
    is_in = column.isin([value for value in values if value is not None])
    return is_in | column.isNull() if None in values else is_in


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Map each hot value of ``key``, including null, to the number of slices it needs."""
    boundaries = sample_slice_boundaries(df, [key])
    if boundaries is None:
        return {}
    return {
        value: count + 1 for value, count in boundaries.groupBy(key).count().collect()
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join on ``key``, salting hot keys to distribute their left rows across tasks.

    Only right rows with hot keys are replicated, once per salt, so ``right`` should have few rows
    per key. Pass ``hot`` to reuse hot keys already detected for the same left side. Salting is
    skipped if ``right`` is small enough to broadcast, since ``left`` is then not shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched right rows"
        )
    if fits_broadcast(right):
        return left.join(right, key, how)
    hot = find_hot_keys(left, key) if hot is None else hot
    left, right, salt_cols = add_salt(left, right, key, hot)
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def add_salt(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a salted join and the salt columns to add to the join key."""
    if not hot:
        return left, right, []
    n_salts = _salt_count(F.col(key), hot)
    # Adding the partition id spreads identical rows from different partitions across salts. Unlike
    # a random salt, it is deterministic across task retries.
    salt = F.pmod(F.hash(*left.columns) % n_salts + F.spark_partition_id(), n_salts)
    salted_left = left.withColumn(
        "_salt", F.when(null_safe_isin(F.col(key), set(hot)), salt).otherwise(0)
    )
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_left, replicated_right, ["_salt"]


def _salt_count(key: Column, hot: HotKeys) -> Column:
    keys_by_salt_count = defaultdict(set)
    for value, n_slices in hot.items():
        keys_by_salt_count[n_slices * _SALTS_PER_SLICE].add(value)
    branches = [
        F.when(null_safe_isin(key, values), n)
        for n, values in keys_by_salt_count.items()
    ]
    return F.coalesce(*branches, F.lit(1))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
