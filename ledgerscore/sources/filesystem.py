"""File system access outside Spark's readers and writers: Hadoop for small metadata files, Arrow within tasks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class Storage:
    """Wrapper around the Hadoop file system for a path, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        status = self._fs.getFileStatus(self._path(path))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the Spark application ends."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Delete a folder recursively. Callers must only pass folders they created in the current run."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def copy_file(self, source_storage: Storage, source: str, target: str) -> None:
        """Copy a file from ``source_storage`` to this file system, overwriting ``target``."""
        with closing(source_storage._fs.open(self._path(source))) as reader:
            with closing(self._fs.create(self._path(target), True)) as writer:
                reader.transferTo(writer)

    def join_files(
        self,
        target: str,
        source_storage: Storage,
        parts: Sequence[tuple[str, int]],
        header: str,
        separator: str,
        footer: str,
    ) -> None:
        """Concatenate ``parts`` into one file. Each is a path on ``source_storage`` and the leading byte count to copy.

        The output is written to a temporary file and renamed, or copied if a rename cannot overwrite the target.
        """
        temp_path = f"{target}.{uuid4().hex}.draft"
        copy = getattr(self._jvm, "org.apache.commons.io.IOUtils").copyLarge
        with closing(self._fs.create(self._path(temp_path), False)) as writer:
            for index, (part_path, size) in enumerate(parts):
                writer.write((separator if index else header).encode())
                with closing(source_storage._fs.open(self._path(part_path))) as reader:
                    copy(reader, writer, 0, size)
            writer.write(footer.encode())
        if self.is_folder(target) or not self._fs.rename(
            self._path(temp_path), self._path(target)
        ):
            self.copy_file(self, temp_path, target)
            self._fs.delete(self._path(temp_path), False)

    def hidden_files(self, pattern: str) -> list[str]:
        """List the files at or under a path or glob that Spark's readers skip. Folders are traversed in the JVM."""
        hidden_paths = set()
        for status in self._glob(pattern):
            if not status.isDirectory() and _is_hidden(status.getPath().getName()):
                hidden_paths.add(status.getPath().toString())
        while self._glob(f"{pattern}/*"):
            for status in self._glob(f"{pattern}/{{[_.]*,*._COPYING_}}"):
                files = self._fs.listFiles(status.getPath(), True)
                while _is_hidden(status.getPath().getName()) and files.hasNext():
                    hidden_paths.add(files.next().getPath().toString())
            pattern += "/*"
        return sorted(hidden_paths)

    def write_listing(self, path: str, df: DataFrame) -> None:
        """Write the URIs of a DataFrame's input files to a new text file, without transferring them out of the JVM."""
        input_files = getattr(self._jvm, "scala.Predef").genericWrapArray(
            df._jdf.inputFiles()
        )
        uris = getattr(
            self._jvm, "scala.jdk.javaapi.CollectionConverters"
        ).asJavaCollection(input_files)
        with closing(self._fs.create(self._path(path), False)) as stream:
            getattr(self._jvm, "org.apache.commons.io.IOUtils").writeLines(
                uris, "\n", stream, "UTF-8"
            )

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path(pattern)) or ()


def _is_hidden(name: str) -> bool:
    """Return whether Spark treats this file name as hidden and skips it when reading."""
    looks_hidden = (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )
    return looks_hidden and not name.startswith(("_metadata", "_common_metadata"))
