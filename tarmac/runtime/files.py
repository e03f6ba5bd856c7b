"""File operations on any file system that the Spark cluster can reach."""

import os
from collections.abc import Iterable
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems with an atomic rename that fails if the target exists.
EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


class UnsafeFileSystem(RuntimeError):
    """Raised when a file system does not support exclusive file creation."""


class Location:
    """A file or folder, accessed through Spark's Hadoop client."""

    def __init__(self, path_class, file_system, path):
        self._path_class = path_class
        self._file_system = file_system
        self._path = path

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> "Location":
        """Resolve a path or URI as Spark's readers would."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(uri))
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(path_class, file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._path_class(self._path, name))

    def __str__(self) -> str:
        return self._path.toString()

    def _at(self, path) -> "Location":
        return Location(self._path_class, self._file_system, path)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> dict[str, int]:
        """Map each entry name in the folder to its modification time in milliseconds."""
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in self._file_system.listStatus(self._path)
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def write_joined(self, part_files: Iterable["Location"]) -> None:
        """Concatenate ``part_files`` into this new file, which is visible only once complete."""
        temp_file = self._draft()
        output_stream = self._file_system.create(temp_file._path, False)
        try:
            for part_file in part_files:
                input_stream = part_file._file_system.open(part_file._path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        if not self._file_system.rename(temp_file._path, self._path):
            raise OSError(f"Could not rename {temp_file} to {self}")

    def delete(self) -> None:
        self._file_system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def require_exclusive_creation(self) -> None:
        """Raise ``UnsafeFileSystem`` unless the file system supports ``create_atomically``."""
        if self._path.toUri().getScheme() not in (
            "file",
            "viewfs",
            *EXCLUSIVE_RENAME_SCHEMES,
        ):
            raise UnsafeFileSystem(
                f"Two jobs could overwrite each other's commits in {self}"
            )

    def create_atomically(self, spark: SparkSession, text: str) -> bool:
        """Atomically create the file with ``text``; return False if it already exists.

        When several writers race to create the file, exactly one succeeds.
        """
        self.require_exclusive_creation()
        scheme = self._path.toUri().getScheme()
        folder = self._at(self._path.getParent())
        folder.make_folder()
        if scheme == "viewfs":
            resolved = Location.of(
                spark, self._file_system.resolvePath(folder._path).toString()
            )
            return (resolved / self._path.getName()).create_atomically(spark, text)
        if scheme == "file":
            return self._create_by_link(text)
        return self._create_by_rename(spark, text)

    def _draft(self) -> "Location":
        return self._at(self._path.getParent()) / f"_draft-{uuid4().hex}"

    def _create_by_link(self, text: str) -> bool:
        """Create the file by hard link, as a local rename overwrites. Writes no checksum file."""
        target, temp_file = (
            Path(file._path.toUri().getPath()) for file in (self, self._draft())
        )
        with temp_file.open("x", encoding="utf-8") as stream:
            stream.write(text)
            stream.flush()
            os.fsync(stream.fileno())
        try:
            target.hardlink_to(temp_file)
        except FileExistsError:
            return False
        finally:
            temp_file.unlink()
        return True

    def _create_by_rename(self, spark: SparkSession, text: str) -> bool:
        temp_file = self._draft()
        temp_file.write_text(text)
        gateway = spark.sparkContext._gateway
        hadoop = spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._file_system.getConf()
        )
        try:
            context.rename(
                temp_file._path, self._path, gateway.new_array(hadoop.Options.Rename, 0)
            )
        except Py4JJavaError as error:
            temp_file.delete()
            if is_instance_of(
                gateway, error.java_exception, hadoop.FileAlreadyExistsException
            ):
                return False
            raise
        return True
