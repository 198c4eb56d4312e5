"""Expressions for deriving subject status from visits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from trialweave.functions.base import ColumnOrName, map_lookup

RANDOMIZATION_VISIT = "Randomization Visit"
SCREEN_FAILURE = "Screen Failure"

# Maps a subject's latest visit to the subject's status.
STATUS_BY_VISIT = {
    SCREEN_FAILURE: "Screen Failure",
    "Screening": "Screening",
    "Re-Screened": "Re-Screened",
    RANDOMIZATION_VISIT: "Randomized",
}
OTHER_STATUS = "OTHER"


def visit_to_status(visit_name: ColumnOrName) -> Column:
    """Map a visit name to a subject status, defaulting to ``OTHER`` for unmapped or null names."""
    return coalesce(map_lookup(visit_name, STATUS_BY_VISIT), lit(OTHER_STATUS))


def latest_visit() -> Column:
    """Aggregate to the latest visit. Null dates sort first; the highest ``visit_id`` breaks ties."""
    return F.max(struct("visit_date", "visit_id", "visit_name"))
