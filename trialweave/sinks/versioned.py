"""Versioned Parquet tables for jobs that read a table and then overwrite it.

A job cannot safely overwrite the files it is reading, so every write goes to a new numbered
directory, which is committed only once Spark writes its ``_SUCCESS`` marker. Concurrent writers are
not supported. Old versions are retained unless the table has a
:class:`~trialweave.sinks.retention.Retention` policy.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trialweave import folders
from trialweave.sinks.retention import Retention, claim, remove_owned_folders


class VersionedTable:
    """A table with one folder ``version_number=N`` per version.

    With a ``retention``, each write removes the expired versions that this application wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        retention: Retention | None = None,
    ):
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = schema
        self._retention = retention

    def versions(self) -> Iterator[int]:
        """Yield the committed version numbers, newest first."""
        names = folders.list_names(self._spark, self._location)
        matches = (re.fullmatch(r"version_number=(\d+)", name) for name in names)
        for version in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            if folders.exists(self._spark, f"{self._folder(version)}/_SUCCESS"):
                yield version

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next(self.versions(), 0)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_versions(list(islice(self.versions(), 1))).drop(
            "version_number"
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version_number`` column.

        If ``versions`` is empty and the table has a declared schema, return an empty DataFrame.
        """
        if versions:
            reader = self._spark.read.option("basePath", self._location)
            return reader.load([*map(self._folder, versions)], "parquet", self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"{self._location} has no complete version")
        empty_df = self._spark.createDataFrame([], self._schema).limit(0)
        return empty_df.withColumn("version_number", lit(0))

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``rows`` as ``version`` (default: the next one), overwriting any partial write."""
        version = version or self.latest_version() + 1
        if self._retention:
            claim(self._spark, self._folder(version))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(
            self._folder(version), mode="overwrite"
        )
        if self._retention:
            remove_owned_folders(self._spark, self.expired(self._retention))
        return version

    def expired(self, retention: Retention) -> list[str]:
        """Return the version directories expired under ``retention``, regardless of owner."""
        markers = folders.find(self._spark, self._location, "version_number=*/_SUCCESS")
        commit_times = {
            int(re.search(r"\d+", name)[0]): file.modified
            for name, file in markers.items()
        }
        oldest_retained = retention.oldest_kept(commit_times)
        return [
            self._folder(version)
            for version in sorted(commit_times)
            if version < oldest_retained
        ]

    def _folder(self, version: int) -> str:
        return f"{self._location}/version_number={version}"


def replace_table(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    retention: Retention | None = None,
) -> DataFrame:
    """Write ``rows`` as the latest version of the table at ``location`` and read it back."""
    table = VersionedTable(rows.sparkSession, location, rows.schema, retention)
    table.write(rows, partition_by=partition_by)
    return table.read()
