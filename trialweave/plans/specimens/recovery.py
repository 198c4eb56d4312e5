"""Infer the subject of specimens that have no screening number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull

from trialweave.operators.graph import find_descendants, find_nearest_roots
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.sinks.versioned import replace_table
from trialweave.workspace import materialize

_NODE_KEYS = ["scope", "node"]


def recover_subjects(
    containers: DataFrame, samples: DataFrame, enrolled: DataFrame
) -> DataFrame:
    """Return one row per specimen without a screening number, with its count of ``candidates``.

    A specimen's lab and biorepository rows are combined. ``basis`` is ``patient_number`` if its
    patient number matches an enrolled subject. Otherwise it is ``ancestor``, using all the nearest
    ancestors (fewest ``generations`` up) with a screening number or a matching patient number, or
    ``none`` if there are none. ``screening_number`` is set only if there is exactly one candidate.
    """
    common_cols = [*_NODE_KEYS, "number", "patient_number"]
    lab_rows = containers.select(
        "study_id", "specimen_id", "screening_number", "patient_id"
    )
    repo_rows = samples.select(
        "study_id", "barcode", "screening_number", "enrollment_number", "parent_barcode"
    )
    specimens = (
        union_tables(
            lab_rows.toDF(*common_cols), repo_rows.toDF(*common_cols, "parent")
        )
        .dropna(subset="node")
        .distinct()
    )
    specimens = materialize(specimens)
    labels = specimens.select(*_NODE_KEYS, "number").dropna()
    unlabelled = materialize(
        join_lookup(specimens, labels, _NODE_KEYS, "left_anti").drop("number")
    )

    patients = (
        enrolled.select("study_id", "patient_number", "screening_number")
        .dropna()
        .distinct()
    )
    patients = patients.toDF("scope", "patient_number", "number")
    patient_matches = join_lookup(
        unlabelled, patients, ["scope", "patient_number"], "inner"
    )
    patient_matches = materialize(patient_matches.select(*_NODE_KEYS, "number"))
    unmatched = join_lookup(
        unlabelled, patient_matches, _NODE_KEYS, "left_anti"
    ).select(*_NODE_KEYS, "parent")
    candidate_counts = union_tables(
        _count_candidates(patient_matches).withColumn("steps", lit(0)),
        _inherit_ancestor_candidates(
            materialize(unmatched.dropna().distinct()), labels.union(patient_matches)
        ),
    )

    steps = col("steps")
    basis = (
        when(steps == 0, "patient_number").when(steps > 0, "ancestor").otherwise("none")
    )
    return join_lookup(
        unlabelled.select(*_NODE_KEYS).distinct(), candidate_counts, _NODE_KEYS
    ).select(
        col("scope").alias("study_id"),
        col("node").alias("specimen_id"),
        when(col("candidates") == 1, col("number")).alias("screening_number"),
        basis.alias("basis"),
        steps.alias("generations"),
        zeroifnull("candidates").alias("candidates"),
    )


def write_partitioned_by_verdict(recovered: DataFrame, location: str) -> DataFrame:
    """Store the rows in the folders ``verdict=recovered`` and ``verdict=quarantined``."""
    verdict = when(col("screening_number").isNull(), "quarantined").otherwise(
        "recovered"
    )
    with_verdict = recovered.withColumn("verdict", verdict)
    return replace_table(with_verdict, location, ["verdict"]).drop("verdict")


def _count_candidates(labels: DataFrame, *extra_keys: str) -> DataFrame:
    return labels.groupBy(*_NODE_KEYS, *extra_keys).agg(
        count_distinct("number").alias("candidates"), F.min("number").alias("number")
    )


def _inherit_ancestor_candidates(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the distinct screening numbers among each node's nearest labelled ancestors.

    Ancestor IDs are propagated instead of their screening numbers. A node with a single such
    ancestor reuses its count, which avoids a row explosion when a pooled tube has many donors and
    many aliquots.
    """
    parents = edges.select("scope", "parent").distinct().toDF(*_NODE_KEYS)
    labels = materialize(
        join_lookup(labels, parents, _NODE_KEYS, "left_semi").distinct()
    )
    ancestor_counts = materialize(_count_candidates(labels))
    distances = find_nearest_roots(
        union_tables(edges, ancestor_counts.select(*_NODE_KEYS))
    )
    distances = materialize(distances.drop("root").dropna())

    parent_keys = ["scope", "parent", "steps"]
    distances_via_parent = distances.select(*_NODE_KEYS, col("steps") + 1).toDF(
        *parent_keys
    )
    shortest_path_edges = join_lookup(
        join_lookup(edges, distances, _NODE_KEYS, "inner"),
        distances_via_parent,
        parent_keys,
        "left_semi",
    )
    seeds = ancestor_counts.select(*_NODE_KEYS, col("node").alias("origin"))
    origins = join_lookup(
        find_descendants(shortest_path_edges.drop("steps"), seeds),
        distances,
        _NODE_KEYS,
        "inner",
    )
    origins = materialize(origins.filter(col("steps") > 0))

    def join_on_origin(nodes: DataFrame, lookup: DataFrame) -> DataFrame:
        lookup = lookup.withColumnRenamed("node", "origin")
        return join_lookup(nodes, lookup, ["scope", "origin"], "inner")

    multi_origin_keys = origins.groupBy(*_NODE_KEYS).count().filter(col("count") > 1)
    single_origin, multi_origin = (
        join_lookup(origins, multi_origin_keys, _NODE_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    return union_tables(
        join_on_origin(single_origin, ancestor_counts).drop("origin"),
        _count_candidates(join_on_origin(multi_origin, labels), "steps"),
    )
