"""Lookup joins that match at most one right row per left row, so they never fan out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.sentinels import type_default
from depotflow.operators.latest import Order, first_by_key
from depotflow.operators.sequences import SkewAwareWindow, preceding_max
from depotflow.operators.skew import HotKeys, add_salt, salted_join
from depotflow.sources.scratch import materialize


def left_any_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Order,
    fill_defaults: bool = True,
    matched: str | None = None,
) -> DataFrame:
    """Left join each row to its first matching right row by ``order``.

    For unmatched rows, the right columns get their type defaults (0, empty string, 1970-01-01), or
    stay null if ``fill_defaults`` is false. Nulls in matched rows are preserved, and null keys
    never match. ``matched`` names an optional boolean column that flags matched rows.
    """
    right_fields = [field for field in right.schema if field.name != key]
    deduplicated = first_by_key(right, [key], order).withColumn("_matched", F.lit(True))
    joined = salted_join(left, deduplicated, key, "left")
    is_matched = F.col("_matched").isNotNull()
    if fill_defaults:
        defaults = {field.name: type_default(field.dataType) for field in right_fields}
        joined = joined.withColumns(
            {
                name: F.when(is_matched, F.col(name)).otherwise(value)
                for name, value in defaults.items()
            }
        )
    flag_cols = [is_matched.alias(matched)] if matched else []
    return joined.select(
        *left.columns, *[field.name for field in right_fields], *flag_cols
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, as_of_col: str, version: Sequence[str]
) -> DataFrame:
    """Join each left row to the right row in effect at its ``as_of_col`` timestamp.

    The match is the key's row with the highest ``version`` whose first version column, a timestamp,
    is at or before ``as_of_col``. Right columns are null if there is no match. Both sides are
    unioned and sorted instead of joined pairwise, so the work stays linear even for hot keys.
    """
    value_cols = [name for name in right.columns if name != key and name not in version]

    def to_timeline(
        df: DataFrame, time_col: str, is_probe: bool, payload: Column
    ) -> DataFrame:
        sort_cols = {
            "_key": F.col(key),
            "_time": F.col(time_col),
            "_is_probe": F.lit(is_probe),
        }
        return df.select(
            *[value.alias(name) for name, value in sort_cols.items()], payload
        )

    valid_right = right.dropna(subset=[key, version[0]])
    unioned = to_timeline(
        left, as_of_col, True, F.struct(*left.columns).alias("_left")
    ).unionByName(
        to_timeline(
            valid_right,
            version[0],
            False,
            F.struct(*version, *value_cols).alias("_right"),
        ),
        allowMissingColumns=True,
    )
    # A materialized row id breaks ties, so rows with the same key and time can still be sliced.
    timeline = materialize(
        unioned.withColumn("_serial", F.monotonically_increasing_id()), "timeline"
    )
    return (
        SkewAwareWindow.of(timeline, ["_key"], ["_time", "_is_probe", "_serial"])
        .measure(_in_force=preceding_max("_right"))
        .rows.where("_is_probe")
        .select(
            "_left.*",
            *[F.col("_in_force")[n].alias(n) for n in right.columns if n != key],
        )
    )


def null_safe_join_conditions(keys: Sequence[str], prefix: str) -> list[Column]:
    """Build null-safe equality conditions between ``keys`` and their prefixed counterparts."""
    return [F.col(key).eqNullSafe(F.col(f"{prefix}{key}")) for key in keys]


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``keys_df``, using a null-safe semi join.

    ``hot_keys`` gives the skewed values of the first key column, which are salted across tasks.
    """
    left, right, salt_cols = add_salt(
        df, keys_df.select(*keys).distinct(), keys[0], hot_keys or {}
    )
    prefixed = right.toDF(*[f"_wanted_{name}" for name in right.columns])
    return left.join(
        prefixed,
        null_safe_join_conditions([*keys, *salt_cols], "_wanted_"),
        "left_semi",
    ).drop(*salt_cols)


def exclude_existing_ids(df: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """Return rows whose integer ``id_col`` does not appear in ``existing``.

    The scan of ``existing`` is pruned to the id range of ``df``. If ids increase over time, only
    the newest files are read.
    """
    min_id, max_id = df.select(F.min(id_col), F.max(id_col)).first()
    existing_ids = existing.select(id_col).where(
        F.col(id_col).between(F.lit(min_id), F.lit(max_id))
    )
    return df.join(existing_ids.distinct(), id_col, "left_anti").select(df.columns)
