"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """Wrapper for Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path)

    def child_names(self) -> list[str]:
        children = self.filesystem.listStatus(self.hadoop_path)
        return sorted(child.getPath().getName() for child in children)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.filesystem.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self.filesystem.create(self.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
