"""Retention policy and cleanup for old table versions.

Writers only delete directories created by the current application. Expired directories from earlier
runs are listed by the table's ``expired`` method so that the storage owner can clean them up.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from trialweave import folders

_owned_folders: set[str] = set()


@dataclass(frozen=True)
class Retention:
    """Retain the latest ``versions`` versions, plus any superseded within the last ``minutes``.

    A reader of the latest version therefore has at least ``minutes`` minutes and ``versions - 1``
    writes in which to finish. Age is based on file modification times, not the system clock.
    """

    versions: int = 2
    minutes: float = 0

    def __post_init__(self) -> None:
        if self.versions < 2 or self.minutes < 0:
            raise ValueError(
                "Keep at least two versions: a write that is done again needs both."
            )

    @classmethod
    def keeping(cls, versions: int | None, minutes: float = 0) -> "Retention | None":
        """Build a policy from job parameters. Return None (retain all) if ``versions`` is None."""
        return None if versions is None else cls(versions, minutes)

    def oldest_kept(self, commit_times: Mapping[int, float]) -> int:
        """Return the oldest version to retain, given commit times in seconds, or 0 if empty."""
        newest_first = sorted(commit_times, reverse=True)
        if not newest_first:
            return 0
        cutoff = commit_times[newest_first[0]] - 60 * self.minutes
        n_recently_superseded = sum(
            commit_time > cutoff for commit_time in commit_times.values()
        )
        return newest_first[: max(self.versions, 1 + n_recently_superseded)][-1]


def claim(spark: SparkSession, folder: str) -> None:
    """Register ``folder`` as owned by this application before creating it, unless it exists."""
    if not folders.exists(spark, folder):
        _owned_folders.add(folder)


def register_owned_subfolders(folder: str, subfolders: Iterable[str]) -> None:
    """Register the ``subfolders`` of an owned folder so that they can be deleted individually."""
    if folder in _owned_folders:
        _owned_folders.update(f"{folder}/{subfolder}" for subfolder in subfolders)


def list_owned_folders(location: str) -> list[str]:
    """List the owned folders under ``location`` as relative paths."""
    prefix = f"{location}/"
    return [
        folder[len(prefix) :]
        for folder in list(_owned_folders)
        if folder.startswith(prefix)
    ]


def remove_owned_folders(spark: SparkSession, expired: Iterable[str]) -> None:
    """Delete the ``expired`` folders that this application owns and skip the rest."""
    for folder in sorted(_owned_folders.intersection(expired)):
        # Delete the _SUCCESS marker first so that a partially deleted version never looks complete.
        for target in (f"{folder}/_SUCCESS", folder):
            fs, path = folders.resolve_hadoop_path(spark, target)
            fs.delete(path, True)
        _owned_folders.discard(folder)
