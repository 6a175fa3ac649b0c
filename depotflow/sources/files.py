"""Folder operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def is_file(self) -> bool:
        """Return whether the path points to an existing file."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename. Fails if the target already exists."""
        fs, path = self._resolve()
        _, new_path = target._resolve()
        if fs.exists(new_path) or not fs.rename(path, new_path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in the folder. Fails if the file already exists."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A new folder with a unique name, deleted by ``discard`` or on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
