"""Compare each randomized subject's actual visits against the protocol visit schedule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from trialweave.functions.visits import RANDOMIZATION_VISIT
from trialweave.operators.joins import join_lookup
from trialweave.plans.subjects.roster import SUBJECT_KEYS

# Weeks after randomization at which a visit named ``Week N`` is due.
PLANNED_WEEKS = (2, 4, 8, 12, 16, 20, 24, 32, 40, 48, 52)

EARLY_TERMINATION = "Early Termination"


def check_schedule_adherence(
    enrolled: DataFrame,
    visits: DataFrame,
    run_date: date,
    weeks: Sequence[int],
    window_days: int,
) -> DataFrame:
    """Return one row per randomized subject and planned visit, with ``due_date`` and ``outcome``.

    The schedule starts at the subject's first randomization visit. Each planned visit is matched to
    the same-named visit closest to its due date (the earlier one on a tie) and classified as
    ``early``, ``in_window`` or ``late``. With no match, the outcome is ``ended`` if the subject
    terminated early by the last day of the visit window, ``missed`` if that day has passed, and
    ``pending`` otherwise.

    Records are combined for subjects who transferred between sites. Undated visits are ignored.
    """
    day_offsets = {f"Week {week}": 7 * week for week in weeks}
    name, actual, due, days_off = map(
        col, ("visit_name", "visit_date", "due_date", "days_off")
    )
    visit_names = [RANDOMIZATION_VISIT, EARLY_TERMINATION, *day_offsets]
    relevant_visits = visits.filter(actual.isNotNull() & name.isin(visit_names))
    subjects = enrolled.select("patient_rec_id", *SUBJECT_KEYS).dropna()
    visit_history = (
        join_lookup(relevant_visits, subjects, ["patient_rec_id"], "inner")
        .groupBy(*SUBJECT_KEYS)
        .agg(
            F.min(when(name == RANDOMIZATION_VISIT, actual)).alias("day_zero"),
            F.min(when(name == EARLY_TERMINATION, actual)).alias("left_on"),
            # The set size is bounded by distinct (name, date) pairs, not by the visit row count.
            collect_set(struct(name, actual)).alias("made"),
        )
        .dropna(subset="day_zero")
    )

    def to_sort_key(visit: Column) -> Column:
        distance = F.abs(datediff(visit.visit_date, due)).alias("distance")
        return when(
            visit.visit_name == name, struct(distance, visit.visit_date.alias("day"))
        )

    schedule = map_from_arrays(lit(list(day_offsets)), lit(list(day_offsets.values())))
    window_end = date_add(due, window_days)
    outcome = (
        when(days_off < -window_days, "early")
        .when(days_off > window_days, "late")
        .when(days_off.isNotNull(), "in_window")
        .when(col("left_on") <= window_end, "ended")
        .when(window_end < run_date, "missed")
        .otherwise("pending")
    )
    return (
        visit_history.select("*", explode(schedule).alias("visit_name", "days"))
        .withColumn("due_date", date_add("day_zero", "days"))
        .withColumn("visit_date", array_min(transform("made", to_sort_key))["day"])
        .withColumn("days_off", datediff(actual, due))
        .select(*SUBJECT_KEYS, name, due, actual, days_off, outcome.alias("outcome"))
    )
