"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

TEMP_FOLDER = "_passing"


class Folder:
    """A folder on HDFS, an object store or a local disk, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._make_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` instead of overwriting the target."""
        source, target = (
            self._make_path(self._path, name) for name in (old_name, new_name)
        )
        if self.holds(new_name) or not self._files.rename(source, target):
            raise FileExistsError(f"{target.toString()} was written by someone else")


class ScratchFolder(Folder):
    """A temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self._files.exists(self._path) or not self._files.mkdirs(self._path):
            raise FileExistsError(f"{self.path} could not be made anew")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_passing(self) -> None:
        """Delete only the partition of rows written with the `TEMP_FOLDER` column set to 1."""
        self._files.delete(self._make_path(self._path, f"{TEMP_FOLDER}=1"), True)
