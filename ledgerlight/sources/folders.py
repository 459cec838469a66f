"""Helpers for listing and moving files on any Hadoop-compatible file system.

Credentials and mounts come from the cluster's Hadoop configuration.
"""

import re
from contextlib import closing
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

STREAM_METADATA_DIR = "_spark_metadata"
SUCCESS_MARKER = "_SUCCESS"
# Write option that enables the success marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def name_of(path: str) -> str:
    return path.rpartition("/")[2]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def unique_name(label: str) -> str:
    return f"{label}_{uuid4().hex[:16]}"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains(spark: SparkSession, outer: str, inner: str) -> bool:
    """Return whether ``inner`` equals ``outer`` or is nested under it."""
    return join(qualify_path(spark, inner), "").startswith(
        join(qualify_path(spark, outer), "")
    )


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise if either path contains the other, since writing to one would corrupt the other."""
    if contains(spark, first, second) or contains(spark, second, first):
        raise ValueError(f"{first} and {second} must not contain each other")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def require_no_stream_metadata(spark: SparkSession, folder: str) -> None:
    """Raise if the folder has a streaming file sink's metadata log, since readers see only the files it lists."""
    if exists(spark, join(folder, STREAM_METADATA_DIR)):
        raise ValueError(
            f"{folder} is fed by a stream's file sink, whose log would hide any other file"
        )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list the folder's non-hidden files as a mapping of relative path to size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    sizes = {}
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if is_hidden(name := status.getPath().getName()):
            continue
        if status.isFile():
            sizes[name] = status.getLen()
        else:
            sizes |= {
                join(name, path): size
                for path, size in list_data_files(spark, join(folder, name)).items()
            }
    return sizes


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of everything matching a path or glob pattern, including folder contents."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(
        (
            status.getLen()
            if status.isFile()
            else fs.getContentSummary(status.getPath()).getLength()
        )
        for status in matches
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating parent folders as needed. The target must not exist."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    if not fs.exists(parent := target_path.getParent()):
        fs.mkdirs(parent)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
