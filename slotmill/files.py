"""Directory listing and marker file utilities for any file system that Spark is configured for."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from slotmill.session import scratch_folder


@lru_cache(1)
def _get_hadoop_handles(spark: SparkSession):
    """Return the Hadoop ``Path`` class and configuration.

    Cached because Py4J calls are slow and a single write to a store makes hundreds of them.
    """
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def _locate(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def _list_status(spark: SparkSession, folder: str) -> Iterable:
    fs, hadoop_path = _locate(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each file directly inside a folder, keyed by name. Empty if the folder is missing."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_status(spark, folder)
        if status.isFile()
    }


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders. Empty if the folder is missing."""
    return sorted(
        status.getPath().getName()
        for status in _list_status(spark, folder)
        if status.isDirectory()
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything besides metadata entries (names starting with ``.`` or ``_``)."""
    return any(
        not status.getPath().getName().startswith((".", "_"))
        for status in _list_status(spark, folder)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move data files into ``target``, merging with existing folders. Safe to retry."""
    for source_path in (status.getPath() for status in _list_status(spark, source)):
        if not (name := source_path.getName()).startswith((".", "_")):
            fs, target_path = _locate(spark, f"{target}/{name}")
            if fs.isDirectory(target_path):
                move_data(spark, f"{source}/{name}", f"{target}/{name}")
            elif not fs.rename(source_path, target_path):
                raise OSError(f"Cannot move {source}/{name} to {target}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file":
        # On local file systems a rename could overwrite a concurrently created file, but a hard link cannot. If
        # linking fails, the move below either detects that file or is the fallback where hard links are unsupported.
        local_path = fs.makeQualified(hadoop_path).toUri().getPath()
        with suppress(OSError):
            os.link(local_path, local_path.removesuffix(temp_path.removeprefix(path)))
            fs.delete(hadoop_path, False)
            return
    move(spark, temp_path, path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time according to the storage system's clock, or None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    try:
        return fs.getFileStatus(hadoop_path).getModificationTime()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return None


def touch(spark: SparkSession, path: str) -> None:
    """Rewrite an empty :func:`flag` file to update its modification time."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, True).close()


@contextmanager
def flag(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an empty marker file and delete it if the block exits without an error.

    Raises ``FileExistsError`` if the file already exists, so only one of several concurrent processes succeeds.
    """
    fs, hadoop_path = _locate(spark, path)
    if fs.getUri().getScheme() == "file":
        # On local file systems Hadoop's check-then-create is not atomic, so two processes could both succeed.
        fs.mkdirs(hadoop_path.getParent())
        os.close(
            os.open(
                fs.makeQualified(hadoop_path).toUri().getPath(),
                os.O_CREAT | os.O_EXCL,
                0o666,
            )
        )
    else:
        try:
            fs.create(hadoop_path, False).close()
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.getClass().getSimpleName():
                raise
            raise FileExistsError(path) from error
    yield
    fs.delete(hadoop_path, False)


@contextmanager
def folder_until_done(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder, yield its name, and delete it if the block exits without an error."""
    name = uuid.uuid4().hex
    fs, hadoop_path = _create_new_folder(spark, f"{parent}/{name}")
    yield name
    fs.delete(hadoop_path, True)


def _create_new_folder(spark: SparkSession, folder: str):
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a new folder at {folder}")
    return fs, hadoop_path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared scratch folder, yield its path, and delete it on exit.

    This is the only module in the library that deletes files, and each call deletes only what it created.
    """
    folder = scratch_folder(spark, purpose)
    fs, hadoop_path = _create_new_folder(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
