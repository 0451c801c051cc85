"""Lightweight metadata operations on any file system that Spark can access."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Lists directories and reads and writes small text files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    @cached_property
    def _paths_of(self) -> Callable[[Any], list[str]]:
        """A function that fetches all paths of a listing as one string, avoiding several JVM calls per entry."""
        jvm = self._gateway.jvm
        to_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        wrap_array = jvm.scala.Predef.genericWrapArray
        return (
            lambda statuses: wrap_array(to_paths(statuses)).mkString("\0").split("\0")
        )

    def names_in(self, directory: str, depth: int = 0) -> list[str]:
        """List entry names, or relative paths ``depth`` levels down. A missing directory yields an empty list."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        if depth:
            statuses = self._system.globStatus(
                self._path(escape_glob(directory) + "/*" * (depth + 1))
            )
        else:
            statuses = self._system.listStatus(path)
        return [
            "/".join(entry.split("/")[-depth - 1 :])
            for entry in self._paths_of(statuses)
            if entry
        ]

    def pad_part_numbers(self, directory: str, depth: int = 0) -> None:
        """Zero-pad the part numbers of newly written files, ``depth`` levels down, so their names sort numerically.

        Spark pads part numbers to five digits, so only directories containing a longer number need renames.
        """
        pattern = escape_glob(directory) + "/*" * depth + "/part-" + "[0-9]" * 6 + "*"
        overflow_files = self._system.globStatus(self._path(pattern))
        for parent in {
            status.getPath().getParent().toString() for status in overflow_files
        }:
            split_names = [
                name.split("-", 2)
                for name in self.names_in(parent)
                if name.startswith("part-")
            ]
            width = max(len(number) for _, number, _ in split_names)
            for _, number, suffix in split_names:
                if len(number) < width:
                    self._rename(
                        f"{parent}/part-{number}-{suffix}",
                        f"{parent}/part-{number.zfill(width)}-{suffix}",
                    )

    def _rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not create {target}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a staging directory path under ``parent`` that is hidden from readers and deleted on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    @cached_property
    def _plain_system(self) -> Any:
        # Hadoop writes a checksum sidecar for each local file, which would go stale if another tool edited the file.
        return (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )

    def put(self, directory: str, staged_files: Mapping[str, str]) -> None:
        """Atomically move each of ``staged_files`` (name to path) into ``directory``, overwriting existing files."""
        fs = self._plain_system
        if staged_files:
            fs.mkdirs(self._path(directory))
        for name, path in staged_files.items():
            source = self._path(path)
            target = self._path(f"{directory}/{name}")
            if not fs.rename(source, target):
                hadoop = self._gateway.jvm.org.apache.hadoop.fs
                options = self._gateway.new_array(hadoop.Options.Rename, 1)
                options[0] = hadoop.Options.Rename.OVERWRITE
                hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                    source, target, options
                )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        stream = self._system.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(f"{path}.draft", path)


def digest(*values: object) -> str:
    """Return a short, deterministic hash of ``values``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of files under ``paths`` without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(files: DataFrame) -> str:
    """Return a hash of a ``listing`` that changes when a file is added, removed or rewritten."""
    return digest(
        *files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
