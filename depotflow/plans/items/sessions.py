"""Sessionization: group each item's scans into handling sessions separated by inactivity gaps.

Spark's streaming session windows need a watermark, which would drop late scans. This job uses the
sessions table as its state instead, so an arbitrarily late scan can still extend or merge sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import epoch_seconds, seconds_between
from depotflow.plans.items.current_state import ITEM_STATE
from depotflow.schemas import BOOLEAN, LONG, TEXT, TIME, columns
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import replay

SESSION = columns(
    shk_id=LONG,
    first_dt=TIME,
    last_dt=TIME,
    n_scans=LONG,
    last_state_id=TEXT,
    last_seq=LONG,
)


class ScanSessions(StreamJob):
    """Maintains the sessions table. A gap longer than ``max_pause_seconds`` ends a session."""

    name = "scan_sessions"

    def __init__(self, warehouse: Warehouse, max_pause_seconds: int = 1800):
        super().__init__(warehouse)
        schema = columns(SESSION, deleted=BOOLEAN)
        keys = ["shk_id", "first_dt"]
        sessions = warehouse.keyed_table(
            "history", self.name, schema, keys, deleted="deleted"
        )
        self.sessions = sessions.create()
        self.max_pause_seconds = max_pause_seconds

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.where(known("shk_id")).select(ITEM_STATE.names)

    def apply(self, scans: DataFrame, key: str) -> None:
        """Upsert new and extended sessions, and delete those superseded by a merge."""
        stored = self.sessions.read_matching(scans, ["shk_id"]).withColumn(
            "is_new", F.lit(False)
        )
        segments = self._chain(stored.unionByName(self._pieces(scans)))
        is_superseded = ~F.col("is_new") & (F.col("first_dt") > F.col("session_start"))
        # Emit a superseded session twice: as input to the merged session and as its own tombstone.
        delete_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        start = F.when(F.col("deleted"), F.col("first_dt")).otherwise(
            F.col("session_start")
        )
        flagged = segments.withColumn("deleted", F.explode(delete_flags)).withColumn(
            "session_start", start
        )
        sessions = _merge_sessions(flagged, "session_start", "deleted")
        self.sessions.upsert(sessions.where(F.col("is_new") | F.col("deleted")), key)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("last_seq")

    def _pieces(self, scans: DataFrame) -> DataFrame:
        """Pre-aggregate each item's scans into segments, one per ``max_pause_seconds`` time slot.

        Scans in one slot always belong to the same session. The aggregation runs before the shuffle
        and reduces even a hot barcode to one row per slot.
        """
        scan_segments = scans.select(
            "shk_id",
            F.floor(epoch_seconds(F.col("dt")) / self.max_pause_seconds).alias("slot"),
            F.col("dt").alias("first_dt"),
            F.col("dt").alias("last_dt"),
            F.lit(1).alias("n_scans"),
            F.col("state_id").alias("last_state_id"),
            F.col("seq").alias("last_seq"),
            F.lit(True).alias("is_new"),
        )
        return _merge_sessions(scan_segments, "slot").drop("slot")

    def _chain(self, segments: DataFrame) -> DataFrame:
        """Assign each segment to a session by adding its ``session_start``."""
        item_window = Window.partitionBy("shk_id").orderBy("first_dt", "is_new")
        max_prior_end = F.max("last_dt").over(
            item_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.col("pause")
        new_start = F.when(
            gap.isNull() | (gap > self.max_pause_seconds), F.col("first_dt")
        )
        with_gaps = segments.withColumn(
            "pause", seconds_between(max_prior_end, F.col("first_dt"))
        )
        return with_gaps.withColumn(
            "session_start", F.max(new_start).over(item_window)
        ).drop("pause")


def _merge_sessions(segments: DataFrame, *group_cols: str) -> DataFrame:
    return (
        segments.groupBy("shk_id", *group_cols)
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.sum("n_scans").alias("n_scans"),
            F.max(F.struct("last_dt", "last_seq", "last_state_id")).alias("last"),
            F.bool_or("is_new").alias("is_new"),
        )
        .select("shk_id", *group_cols, "first_dt", "n_scans", "last.*", "is_new")
    )


def stream_scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full scan log as a stream and return every item's handling sessions."""
    return replay(ScanSessions(Warehouse.scratch(spark)), data_dir, "item_state_log")
