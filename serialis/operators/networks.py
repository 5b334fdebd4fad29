"""Connected components and shortest distances in a graph whose nodes are strings or integers.

The graph is given as *groups* (hyperedges): a table whose ``nodes`` array lists nodes that are all
one hop from each other. Groups are never expanded into all pairs. Intermediate results are
materialized to shared scratch space, so lineage stays short and losing an executor recomputes at
most one step.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.functions.text import join_list
from serialis.operators.keyed import first_per_key, skew_join, semi_join
from serialis.operators.network_tasks import component_roots, nearest_holders
from serialis.sources.workspace import materialize, materialize_and_count, release

# Maximum number of edges, or node-group memberships, processed in a single task.
MAX_EDGES_PER_TASK = 500_000
# Target average number of search steps (memberships times labels) per task.
STEPS_PER_TASK = 2_000_000

# Number of contraction passes used to form regions in a component too large for one task.
_REGION_CONTRACTION_PASSES = 3

_EDGE_COLUMNS = ("node", "neighbour")
_DISTANCE_SCHEMA = "node string, label string, hops int"


def _build_star_edges(groups: DataFrame) -> DataFrame:
    return groups.select(F.array_min("nodes"), F.explode("nodes")).toDF(*_EDGE_COLUMNS)


def _choose_parents(links: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent as the lowest-ranked of itself and its neighbours.

    The first pass ranks nodes by name, which contracts every group into its smallest node at once.
    Later passes rank them by a seeded hash, which shortens chains regardless of their node order.
    """
    endpoints = F.explode(F.array(*_EDGE_COLUMNS)).alias("node")
    if not seed:
        candidates = links.select(endpoints, F.least(*_EDGE_COLUMNS).alias("offer"))
        return candidates.groupBy("node").agg(F.min("offer").alias("parent"))
    ranked_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("parent"))
        for endpoint in _EDGE_COLUMNS
    ]
    candidates = links.select(endpoints, F.least(*ranked_endpoints).alias("offer"))
    return candidates.groupBy("node").agg(F.min("offer")["parent"].alias("parent"))


def _contract_edges(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    is_not_self_loop = F.col("node") != F.col("neighbour")
    links = links.where(is_not_self_loop)
    for endpoint in _EDGE_COLUMNS:
        joined = skew_join(links, parents.toDF(endpoint, "parent"), [endpoint])
        links = joined.withColumn(endpoint, F.col("parent")).drop("parent")
    return (
        links.where(is_not_self_loop)
        .select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _compress_paths(parents: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each parent with its own parent in ``roots``, if it has one."""
    joined = skew_join(parents, roots.toDF("parent", "root"), ["parent"], "left")
    return joined.select("node", F.coalesce("root", "parent").alias("parent"))


def connected_components(
    groups: DataFrame, most_links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node``, identified by its smallest member.

    Each pass contracts every node into a neighbour. This shrinks any graph by a constant factor, so
    the number of passes is logarithmic even for long chains. Once few enough edges remain between
    the contracted nodes, they are resolved in a single task.
    """
    edges, levels = _build_star_edges(groups), []
    while True:
        levels.append(materialize(_choose_parents(edges, seed=len(levels))))
        previous_edges = edges
        edges, edge_count = materialize_and_count(_contract_edges(edges, levels[-1]))
        if len(levels) > 1:
            release(previous_edges)
        if edge_count <= most_links_per_task:
            break

    *lower_levels, roots = levels
    if edge_count:
        roots = _compress_paths(
            roots, edges.groupBy().applyInPandas(component_roots, roots.schema)
        )
    else:
        release(edges)
    if lower_levels:
        for parents in reversed(lower_levels):
            roots = _compress_paths(parents, roots)
        roots = materialize(roots)
        release(*levels)
        roots = _compress_paths(roots, roots.groupBy("parent").agg(F.min("node")))
    return roots.toDF("node", "component")


def _partition_by_region(
    members: DataFrame, edges_per_partition: int, shares: int
) -> DataFrame:
    """Add a ``share`` partition key that co-locates nearby groups and salts oversized regions."""
    groups = members.groupBy("group").agg(F.collect_list("node").alias("nodes"))
    edges = _build_star_edges(groups)
    levels = []
    edge_checkpoints = []
    for seed in range(_REGION_CONTRACTION_PASSES):
        edge_checkpoints.append(materialize(edges))
        levels.append(materialize(_choose_parents(edge_checkpoints[-1], seed)))
        edges = _contract_edges(edge_checkpoints[-1], levels[-1])
    group_regions = groups.withColumn("node", F.array_min("nodes"))
    group_regions = skew_join(group_regions, reduce(_compress_paths, levels), ["node"])
    salt_counts = group_regions.groupBy("parent").agg(
        F.ceil(F.sum(F.size("nodes")) / edges_per_partition).alias("cuts")
    )
    partition_id = F.pmod(
        F.xxhash64("parent", F.pmod(F.xxhash64("group"), "cuts")), F.lit(shares)
    )
    partitioned = skew_join(group_regions, salt_counts, ["parent"]).withColumn(
        "share", partition_id
    )
    partitioned = materialize(
        partitioned.select("share", F.explode("nodes").alias("node"), "group")
    )
    release(*edge_checkpoints, *levels)
    return partitioned


def _search_by_regions(facts: DataFrame, most_links_per_task: int) -> DataFrame:
    """Search each partition fully and propagate improved distances until they converge."""
    edge_count, label_count = facts.agg(
        F.count("group"), F.count_distinct("label")
    ).first()
    edges_per_partition = max(
        1, min(most_links_per_task, STEPS_PER_TASK // label_count)
    )
    num_partitions = math.ceil(edge_count / edges_per_partition)
    members = _partition_by_region(
        facts.select("node", "group").dropna(), edges_per_partition, num_partitions
    )
    node_partitions = members.select("node", "share").distinct()

    labelled_nodes = facts.selectExpr(
        "node", "label", "0 AS hops", "true AS is_new"
    ).dropna()
    distances, updated_count = materialize_and_count(labelled_nodes)
    while updated_count:
        frontier = skew_join(node_partitions, distances.where("is_new"), ["node"])
        active_members = semi_join(members, frontier, ["share"])
        new_distances = _search_shares(
            active_members.unionByName(frontier, allowMissingColumns=True),
            num_partitions,
        )
        candidates = distances.withColumn("is_new", F.lit(False)).union(
            new_distances.select("*", F.lit(True))
        )
        previous_distances = distances
        candidates = first_per_key(candidates, ["node", "label"], ["hops", "is_new"])
        distances, updated_count = materialize_and_count(candidates, F.col("is_new"))
        release(previous_distances)
    release(members)
    return distances.drop("is_new")


def _search_shares(facts: DataFrame, shares: int) -> DataFrame:
    # Set the partition count explicitly, because the small input is a poor estimate of the work.
    grouped = facts.repartition(shares, "share").groupBy("share")
    return grouped.applyInPandas(nearest_holders, _DISTANCE_SCHEMA)


def _search_by_component(facts: DataFrame, total_steps: int) -> DataFrame:
    """Search components in parallel, replicating expensive ones and splitting them by label."""
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_steps / STEPS_PER_TASK))
    num_replicas = F.ceil(F.col("steps") / STEPS_PER_TASK)
    all_replicas = F.sequence(F.lit(0), num_replicas - 1)
    label_replica = F.pmod(F.xxhash64("label"), num_replicas)
    target_replicas = F.when(F.isnull("label"), all_replicas).otherwise(
        F.array(label_replica)
    )
    partition_id = (
        F.pmod(F.xxhash64("component"), F.lit(num_partitions)) + F.col("copy")
    ) % num_partitions
    partitioned = facts.withColumn("copy", F.explode(target_replicas)).withColumn(
        "share", partition_id
    )
    return _search_shares(
        partitioned.selectExpr("share", "node", "group", "label", "0 AS hops"),
        num_partitions,
    )


def compute_label_distances(
    groups: DataFrame,
    labelled_nodes: DataFrame,
    most_links_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the minimum ``hops`` from each ``node`` of a group to each reachable ``label``.

    Component sizes are computed first. Components that fit in one task are searched in a single
    stage, regardless of diameter. Larger ones are searched by region, covering many hops per pass.
    """
    groups_with_id = groups.withColumn("group", F.md5(join_list("nodes")))
    members = groups_with_id.select(F.explode("nodes").alias("node"), "group")
    facts = members.unionByName(labelled_nodes, allowMissingColumns=True).distinct()
    facts = materialize(skew_join(facts, connected_components(groups), ["node"]))

    fits_in_task = F.col("fits")
    steps = F.col("steps")
    costs = facts.groupBy("component").agg(
        (F.count("group") <= most_links_per_task).alias("fits"),
        (F.count("group") * F.count_distinct("label")).alias("steps"),
    )
    costs = costs.where(steps > 0)
    small_component_steps, large_component_count = costs.agg(
        F.sum(F.when(fits_in_task, steps)), F.count_if(~fits_in_task)
    ).first()

    small_components = skew_join(facts, costs.where(fits_in_task), ["component"])
    distances = _search_by_component(small_components, small_component_steps or 0)
    if not large_component_count:
        return distances
    large_components = skew_join(
        facts, costs.where(~fits_in_task), ["component"], "left_semi"
    )
    return distances.unionByName(
        _search_by_regions(large_components, most_links_per_task)
    )
