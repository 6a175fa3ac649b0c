"""SparkSession factories for the CLI and local development.

Jobs run on any session; none depends on the configuration set here.
"""

from pyspark.sql import SparkSession

# Hadoop's FileContext spawns a shell process for every rename on a local disk, which dominates
# the cost of a small micro-batch. Local renames through the FileSystem API are equally atomic.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def create_job_session(app_name: str) -> SparkSession:
    """Create a session for a submitted job; ``spark-submit`` sets the master and resources."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def create_local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Create a session for running jobs in local mode."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("depotflow")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass",
            _LOCAL_CHECKPOINT_FILE_MANAGER,
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
