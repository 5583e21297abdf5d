"""File operations for table storage on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for the folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def note(self, name: str) -> None:
        """Create an empty marker file with the given name in the folder."""
        file_system, path = (self / name).resolve()
        file_system.create(path, False).close()

    def mark(self, marker: str) -> None:
        """Write the marker file that commits the folder's contents."""
        self.note(marker)

    def size(self) -> int:
        """Return the total size in bytes of files at or under the path, or 0 if it is missing."""
        file_system, pattern = self.resolve()
        statuses = file_system.globStatus(pattern) or []
        return sum(
            file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def has_file_over(self, threshold_bytes: int) -> bool:
        """Return whether any file at or under the path is larger than ``threshold_bytes``."""
        file_system, pattern = self.resolve()
        stack = list(file_system.globStatus(pattern) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack.extend(file_system.listStatus(status.getPath()))
            elif status.getLen() > threshold_bytes:
                return True
        return False

    def children_marked(self, marker: str) -> list[str]:
        """Return sorted names of subfolders containing the marker; empty if the folder is missing."""
        file_system, pattern = (self / "*" / marker).resolve()
        statuses = file_system.globStatus(pattern) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def children(self) -> list[str]:
        """Return sorted names of the folder's entries; empty if the folder is missing."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
