"""Crash-safe commit protocol that keeps a table's folder readable as a plain table by any reader.

New files are written to a hidden staging folder, so readers see the old table until the write completes,
even on failure. Committing requires only renames. If a job is interrupted mid-commit, the next job that opens
the table rolls back the folder swap or moves in the remaining added files. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ledgerlight.sources import folders, retention

# Readers skip names that begin with an underscore.
VERSIONS = "_versions"
CHANGES = "_changes"
REPLACED_LIST = "_replaces"
STAGED = "staged"
READY = "ready"
DONE = "done"
OUTGOING = "outgoing"
SUPERSEDED = "superseded"

WriteFn = Callable[[str], None]


def replace_folder(
    spark: SparkSession, folder: str, write_fn: WriteFn, retention_seconds: float
) -> None:
    """Replace the folder with the output of ``write_fn``. Readers never see a mix of old and new rows."""
    complete_pending_commits(spark, folder, retention_seconds)
    versions_dir = _versions_folder(spark, folder)
    staging_dir = _write_to_staging(spark, versions_dir, write_fn)
    try:
        if folders.exists(spark, folder):
            retention.move(spark, folder, folders.join(versions_dir, OUTGOING))
        retention.move(spark, staging_dir, folder)
    finally:
        complete_pending_commits(spark, folder, retention_seconds)


def add_files(
    spark: SparkSession,
    folder: str,
    change_id: str,
    write_fn: WriteFn,
    retention_seconds: float,
    replaces: Sequence[str] = (),
) -> None:
    """Commit the files written by ``write_fn``, superseding those in ``replaces``. Idempotent per ``change_id``."""
    if not re.fullmatch(r"\w[\w.-]*", change_id):
        raise ValueError(
            f"{change_id!r} is not a plain name of letters, digits, dots and dashes"
        )
    complete_pending_commits(spark, folder, retention_seconds)
    if not is_committed(spark, folder, change_id):
        staging_dir = _write_to_staging(spark, folders.join(folder, CHANGES), write_fn)
        folders.write_text(
            spark, folders.join(staging_dir, REPLACED_LIST), "\n".join(replaces)
        )
        retention.move(
            spark, staging_dir, folders.join(folder, CHANGES, READY, change_id)
        )
        complete_pending_commits(spark, folder, retention_seconds)


def is_committed(spark: SparkSession, folder: str, change_id: str) -> bool:
    return folders.exists(spark, folders.join(folder, CHANGES, DONE, change_id))


def complete_pending_commits(
    spark: SparkSession, folder: str, retention_seconds: float = 0
) -> None:
    """Complete or roll back any pending commits, then purge expired files."""
    versions_dir = _versions_folder(spark, folder)
    if folders.exists(spark, outgoing_dir := folders.join(versions_dir, OUTGOING)):
        if folders.exists(spark, folder):
            superseded_dir = folders.join(
                versions_dir, SUPERSEDED, folders.unique_name("table")
            )
            retention.move(spark, outgoing_dir, superseded_dir)
            retention.mark_superseded(spark, superseded_dir, retention_seconds)
        else:
            retention.move(spark, outgoing_dir, folder)
    for change_id in folders.list_children(spark, folders.join(folder, CHANGES, READY)):
        _apply_change(spark, folder, change_id, retention_seconds)
    retention.purge_expired(spark)


def list_leftover_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the table's folders of superseded or uncommitted files. They are safe to delete between jobs."""
    pending_roots = [folders.join(folder, CHANGES), _versions_folder(spark, folder)]
    leftover_dirs = []
    while pending_roots:
        root = pending_roots.pop()
        for state in (STAGED, SUPERSEDED):
            subdirs = [
                folders.join(root, state, name)
                for name in folders.list_children(spark, folders.join(root, state))
            ]
            leftover_dirs += [
                path
                for path in subdirs
                if folders.list_data_files(spark, path)
                or has_uncommitted_output(spark, path)
            ]
            pending_roots += [folders.join(path, CHANGES) for path in subdirs]
    return leftover_dirs


def has_uncommitted_output(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains uncommitted task output, which cannot be read."""
    return folders.exists(spark, folders.join(folder, "_temporary"))


def _versions_folder(spark: SparkSession, folder: str) -> str:
    parent, _, name = folders.qualify_path(spark, folder).rpartition("/")
    return folders.join(parent, VERSIONS, name)


def _write_to_staging(spark: SparkSession, root: str, write_fn: WriteFn) -> str:
    staging_dir = folders.join(root, STAGED, folders.unique_name("files"))
    try:
        write_fn(staging_dir)
    except Exception:
        retention.mark_owned(spark, staging_dir)
        retention.mark_superseded(spark, staging_dir, 0)
        raise
    retention.mark_owned(spark, staging_dir)
    return staging_dir


def _apply_change(
    spark: SparkSession, folder: str, change_id: str, retention_seconds: float
) -> None:
    ready_dir, done_dir, superseded_dir = (
        folders.join(folder, CHANGES, state, change_id)
        for state in (READY, DONE, SUPERSEDED)
    )
    for path in folders.list_data_files(spark, ready_dir):
        folders.move(spark, folders.join(ready_dir, path), folders.join(folder, path))
    for path in folders.read_text(
        spark, folders.join(ready_dir, REPLACED_LIST)
    ).splitlines():
        if folders.exists(spark, folders.join(folder, path)):
            folders.move(
                spark, folders.join(folder, path), folders.join(superseded_dir, path)
            )
    if not folders.is_write_complete(spark, folder):
        folders.write_text(spark, folders.join(folder, folders.SUCCESS_MARKER), "")
    retention.move(spark, ready_dir, done_dir)
    retention.mark_superseded(spark, superseded_dir, retention_seconds)
