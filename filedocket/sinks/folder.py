"""Hadoop FileSystem operations that DataFrameWriter does not provide."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path.

    An instance only deletes entries that it created, never pre-existing ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop
        self._conf = sc._jsc.hadoopConfiguration()
        self._new_path = self._hadoop.fs.Path
        root = self._new_path(path)
        fs = root.getFileSystem(self._conf)
        # LocalFileSystem writes a checksum file next to every file, so use the raw file system instead.
        self._is_local = self._hadoop.fs.LocalFileSystem._java_lang_class.isInstance(fs)
        self._files = fs.getRawFileSystem() if self._is_local else fs
        self._root = fs.makeQualified(root)
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry, for use with Spark readers and writers."""
        return self._entry(name).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def modified_at(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._entry(name)).getModificationTime()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(subdir))
        )

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned, so it can be discarded later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether this instance created the entry or its top-level subdirectory."""
        return name in self._own_names or name.partition("/")[0] in self._own_names

    def discard(self, name: str) -> None:
        """Delete an entry if this instance owns it; otherwise do nothing."""
        if self.owns(name):
            self._files.delete(self._entry(name), True)
            self._own_names.discard(name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden staging name and delete its entry on exit."""
        name = self.new_name("_staging")
        try:
            yield name
        finally:
            self.discard(name)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small, new UTF-8 file."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails if it already exists."""
        with self.staging() as staging_name:
            self.write_text(staging_name, text)
            self.install(staging_name, name)
        self._own_names.add(name)

    def install(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subdirectory to its final name. Fails if the target already exists."""
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(staging_name), target
        ):
            raise FileExistsError(f"{self.path_of(name)} was written by someone else")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concat, without copying data through this process."""
        return not self._is_local and self._files.hasPathCapability(
            self._root, "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Natively concatenate ``parts`` into the new file ``name``, which must be in the same directory."""
        non_empty_parts = [part for part in parts if self.size_of(part)]
        paths = self._gateway.new_array(self._new_path, len(non_empty_parts))
        for index, part in enumerate(non_empty_parts):
            paths[index] = self._entry(part)
        self.write_text(name, "")
        self._files.concat(self._entry(name), paths)

    def move_over(self, name: str, target: str) -> None:
        """Atomically replace ``target`` with the file ``name``. Readers see either the old file or the new one."""
        if self._files.rename(self._entry(name), self._entry(target)):
            return
        # Some file systems require an explicit OVERWRITE option to rename onto an existing file.
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._root.toUri(), self._conf
        )
        file_context.rename(self._entry(name), self._entry(target), options)

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)
