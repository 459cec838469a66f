"""Retention and cleanup of superseded files.

An application deletes only files it wrote itself, once they have been superseded for the table's
retention period. Any other files it supersedes stay hidden from readers until their owner deletes them;
``commits.list_leftover_folders`` lists those folders.
"""

import time
from threading import Lock

from pyspark.sql import SparkSession

from ledgerlight.sources import folders

_lock = Lock()
# Track files by name: Spark gives every data file a unique name, which is preserved across moves.
_own_files: set[str] = set()
_owned_folders: set[str] = set()
_deadlines: dict[str, float] = {}


def mark_owned(spark: SparkSession, folder: str) -> None:
    """Record that this application just created the folder and wrote all of its contents."""
    file_names = [
        folders.name_of(path) for path in folders.list_data_files(spark, folder)
    ]
    with _lock:
        _owned_folders.add(folders.qualify_path(spark, folder))
        _own_files.update(file_names)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder and update its ownership record, if any."""
    folders.move(spark, source, target)
    with _lock:
        if (qualified_source := folders.qualify_path(spark, source)) in _owned_folders:
            _owned_folders.remove(qualified_source)
            _owned_folders.add(folders.qualify_path(spark, target))


def mark_superseded(spark: SparkSession, folder: str, retention_seconds: float) -> None:
    """Mark a folder as superseded, then purge any owned files whose retention period has expired."""
    with _lock:
        _deadlines[folders.qualify_path(spark, folder)] = (
            time.monotonic() + retention_seconds
        )
    purge_expired(spark)


def purge_expired(spark: SparkSession) -> None:
    with _lock:
        for folder in [
            folder
            for folder, deadline in _deadlines.items()
            if deadline <= time.monotonic()
        ]:
            files = folders.list_data_files(spark, folder)
            owned_files = [
                path for path in files if folders.name_of(path) in _own_files
            ]
            is_fully_owned = (
                folder in _owned_folders
                and len(owned_files) == len(files)
                and not _has_hidden_entries(spark, folder)
            )
            for path in (
                [folder]
                if is_fully_owned
                else [folders.join(folder, path) for path in owned_files]
            ):
                fs, hadoop_path = folders.get_fs_and_path(spark, path)
                fs.delete(hadoop_path, True)
            _own_files.difference_update(map(folders.name_of, owned_files))
            _owned_folders.discard(folder)
            del _deadlines[folder]


def _has_hidden_entries(spark: SparkSession, folder: str) -> bool:
    return any(
        folders.is_hidden(name) and name != folders.SUCCESS_MARKER
        for name in folders.list_children(spark, folder)
    )
