"""Atomic publishing of versioned outputs.

Each run writes to a new ``version-NNNNNN`` directory and finishes by adding a commit file. Readers use
the latest committed version, so a rerun replaces all of a job's outputs atomically, an interrupted run is
never visible, and nothing is overwritten. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources import files
from dockcast.sources.tables import write_report

REPORT_FILE = "report.csv"
_COMMIT_FILE = "_COMMITTED.json"
_VERSION_DIR_PATTERN = re.compile(r"version-(\d+)")


@dataclass(frozen=True)
class Version:
    """A single run's output directory and the metadata recorded in its commit file."""

    number: int
    folder: str
    details: dict[str, Any]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


class VersionedFolder:
    """An output directory that holds the versions of one job's results."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._committed: dict[int, Version] = {}
        self._published_here: set[int] = set()
        self._listing: list[int] | None = None

    @contextmanager
    def publish(self, **details: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        version_numbers = self._numbers()
        version_numbers.append(number := max(version_numbers, default=0) + 1)
        version = Version(number, self._folder(number), details)
        yield version
        commit_json = json.dumps(version.details, indent=2)
        files.write_bytes(self.spark, version.path(_COMMIT_FILE), commit_json.encode())
        self._published_here.add(number)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing for the duration of the block. This is safe for the single writer."""
        self._listing = self._numbers()
        try:
            yield
        finally:
            self._listing = None

    def expire_before(self, version: Version) -> None:
        """Delete older versions published by this instance. Versions from other runs are never deleted."""
        for number in sorted(
            number for number in self._published_here if number < version.number
        ):
            files.remove(self.spark, f"{self._folder(number)}/{_COMMIT_FILE}")
            files.remove(self.spark, self._folder(number))
            self._published_here.remove(number)
            self._committed.pop(number, None)

    def version(self, number: int) -> Version | None:
        """Return the given version, or None if it is not committed. Commits are immutable, so they are cached."""
        commit_file = f"{self._folder(number)}/{_COMMIT_FILE}"
        if number not in self._committed and files.exists(self.spark, commit_file):
            details = json.loads(files.read_bytes(self.spark, commit_file))
            self._committed[number] = Version(number, self._folder(number), details)
        return self._committed.get(number)

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self.version, sorted(self._numbers(), reverse=True)))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return version

    def _numbers(self) -> list[int]:
        if self._listing is not None:
            return self._listing
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.root)
        )
        return [int(match[1]) for match in matches if match]

    def _folder(self, number: int) -> str:
        return f"{self.root}/version-{number:06d}"


def publish_report(report_df: DataFrame, output: str, *sort_cols: str) -> DataFrame:
    """Publish a report as a single sorted CSV file, and return a DataFrame that reads from it."""
    with VersionedFolder(report_df.sparkSession, output).publish() as version:
        published_df = write_report(report_df, version.path(REPORT_FILE), *sort_cols)
    return published_df
