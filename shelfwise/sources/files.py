"""File utilities built on the Hadoop FileSystem API, so they work on any shared storage."""

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Return a metadata-only digest that changes when a file at or under ``paths`` is added, removed or rewritten."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


class SharedPath:
    """A file or folder path on any file system that Spark can resolve."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.name = name

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def match_count(self) -> int:
        """Treat the path as a glob and count its matches."""
        return len(self._system.globStatus(self._path) or ())

    def file_bytes(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def match_bytes(self) -> int:
        """Treat the path as a glob and return the total size of the files at or under its matches."""
        matches = self._system.globStatus(self._path) or ()
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def last_match(self) -> "SharedPath | None":
        """Treat the path as a glob and return the last match in sort order."""
        matches = self._system.globStatus(self._path)
        return (
            SharedPath(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.name)


class TempFolder(SharedPath):
    """A temporary folder with a unique random name. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/shelfwise-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
