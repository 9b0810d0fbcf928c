"""Entity resolution: assign one ID per person or business across name and NPI changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from rollwatch.functions.identity import MATCH_RULES, identity_keys
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.components import connected_components
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import MaterializedTable, materialize


def resolve_party_ids(records: DataFrame) -> DataFrame:
    """Assign each record the minimum ``record_id`` reachable through shared identity keys.

    Records with the same three keys form one *profile*, and each profile is linked only to
    the first profile that shares a key with it. The graph size is therefore bounded by the
    number of distinct profiles, regardless of how many records share a key.
    """
    keys = (key.alias(rule) for key, rule in zip(identity_keys(), MATCH_RULES))
    keyed_records = coerce_dates(records, ["dob"]).select("record_id", *keys)
    profiles = materialize(
        keyed_records.groupBy(*MATCH_RULES).agg(
            F.min("record_id").alias("node"), count("*").alias("size")
        ),
        "profiles",
    )
    members = lookup_join(profiles.frame, _cluster_profiles(profiles), ["node"], "left")
    # Any one of a record's keys is enough to find its cluster.
    join_key = coalesce(*MATCH_RULES).alias("main_key")
    clusters_by_key = members.select(
        join_key,
        coalesce("party_id", "node").alias("party_id"),
        coalesce("cluster_size", "size").alias("cluster_size"),
    ).distinct()
    records = keyed_records.select("record_id", join_key)
    resolved = lookup_join(records, clusters_by_key, ["main_key"], "left")
    return resolved.select(
        "record_id",
        coalesce("party_id", "record_id").alias("party_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _cluster_profiles(profiles: MaterializedTable) -> DataFrame:
    """Return ``party_id`` and ``cluster_size`` for each profile (``node``) linked to another."""
    node_keys = profiles.frame.select(
        "node", explode(array(*MATCH_RULES)).alias("key")
    ).dropna()
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("a"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(node_keys.withColumnRenamed("node", "b"), shared_keys, ["key"])
    components = connected_components(edges.filter(col("a") != col("b")))
    member_sizes = materialize(
        components.join(profiles.frame.select("node", "size"), "node"), "members"
    )
    clusters = member_sizes.frame.groupBy("component").agg(
        F.min("node").alias("party_id"), F.sum("size").alias("cluster_size")
    )
    members = lookup_join(member_sizes.frame, clusters, ["component"])
    return members.select("node", "party_id", "cluster_size")
