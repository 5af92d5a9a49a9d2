"""Path operations on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Up to this many files are listed on the driver; larger listings run as a Spark job.
_FILE_COUNT_THRESHOLD = 256


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API so that any Spark URI works."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def new_draft(self) -> Location:
        """Return a unique staging path in this folder that is hidden from Spark's readers."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> Location:
        """Return the fully qualified location, with a scheme and an absolute path."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def partitions(self, column: str) -> dict[str, Location]:
        """Return the Hive-style partition folders for ``column``, keyed by partition value."""
        prefix = f"{column}="
        return {
            unquote(name.removeprefix(prefix)): self / name
            for name in self.children()
            if name.startswith(prefix)
        }

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        staging_file = self.parent.new_draft()
        fs, path = staging_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.uri)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def signature(self) -> str:
        """Return a fingerprint that changes whenever a file at or under this path is added or modified."""
        fs, path = self._resolve()
        files, pending = [], [fs.getFileStatus(path)]
        while pending:
            status = pending.pop()
            if status.isFile():
                files.append(
                    f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
                )
                continue
            entries = fs.listStatus(status.getPath())
            if len(files) + len(pending) + len(entries) > _FILE_COUNT_THRESHOLD:
                return self._signature_of_many_files()
            pending.extend(entries)
        return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()

    def _signature_of_many_files(self) -> str:
        files_df = self.spark.read.format("binaryFile").load(
            self.uri, recursiveFileLookup=True
        )
        return str(
            tuple(
                files_df.selectExpr(
                    "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
                ).first()
            )
        )
