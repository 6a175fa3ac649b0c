"""Compare two snapshots of a dataset by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookup import null_safe_join_conditions


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, packing non-key columns into ``old`` and ``new`` structs.

    A struct is null when the key is missing on that side, which distinguishes a missing row from an
    all-null row. The join is null-safe. Each side must have at most one row per key.
    """

    def pack_values(df: DataFrame, struct_name: str, key_prefix: str) -> DataFrame:
        values = F.struct(*[name for name in df.columns if name not in keys])
        return df.select(
            *[F.col(key).alias(key_prefix + key) for key in keys],
            values.alias(struct_name),
        )

    joined = pack_values(old_df, "old", "").join(
        pack_values(new_df, "new", "_new_"),
        null_safe_join_conditions(keys, "_new_"),
        "full",
    )
    return joined.select(
        *[F.coalesce(key, f"_new_{key}").alias(key) for key in keys], "old", "new"
    )
