"""Data quality reports on input that a job skipped."""

import logging

from pyspark.sql import DataFrame

from trialweave.sinks.versioned import replace_table
from trialweave.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def report(issues: DataFrame, description: str, location: str | None = None) -> None:
    """Write ``issues`` to a table and log a warning if it is not empty.

    ``location`` defaults to a new path in the shared scratch directory.
    """
    location = location or new_scratch_path(
        issues.sparkSession, description.replace(" ", "-")
    )
    if not replace_table(issues, location).isEmpty():
        logger.warning("There are %s. They are listed in %s", description, location)
