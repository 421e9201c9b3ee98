"""Iterative algorithms for graphs of any depth. Each step is written to shared scratch storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.joins import find_orphans, join_lookup, semi_join
from tillroll.sources.scratch import (
    materialize,
    write_and_reload,
    create_scratch_folder,
)


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges ``a, b`` connecting all ``node`` values that share a ``link``.

    Each node is connected to its link's smallest node, so a link with n nodes yields n - 1 edges.
    """
    hubs = (
        memberships.groupBy("link")
        .agg(F.min("node").alias("a"), F.max("node").alias("_largest"))
        .filter(col("a") != col("_largest"))
    )
    edges = join_lookup(memberships, hubs, "link").select("a", col("node").alias("b"))
    return edges.filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges ``a, b`` with its ``component`` and component ``size``.

    A component is identified by its smallest node. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): each node merges into the
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes, so
    even a long chain converges in O(log n) iterations, and the edge count never grows. Each hash
    seed is used for three consecutive iterations, so that a star of any size collapses in two.
    """
    remaining = materialize(_normalize_edges(edges))
    mappings = []
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialize(_choose_leaders(remaining, seed=len(mappings) // 3))
        )
        remaining = materialize(
            _normalize_edges(_contract_edges(remaining, mappings[-1]))
        )

    # Compose the node-to-leader mappings in reverse order, since later ones are smaller.
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        composed = join_lookup(
            mapping, leaders.toDF("leader", "_final"), "leader", "left"
        )
        leaders = composed.select("node", coalesce("_final", "leader").alias("leader"))
    leaders = materialize(leaders) if mappings else leaders
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(leaders, components, "leader").select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    no_loops = edges.filter(col("a") != col("b"))
    return no_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("_best"),
    )
    return endpoints.groupBy("node").agg(F.min("_best")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(edges, leaders.toDF(endpoint, "_leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("_leader", endpoint)
    return edges


def propagate_labels(memberships: DataFrame, labelled_links: DataFrame) -> DataFrame:
    """Propagate labels breadth-first from ``link, label`` rows through ``node, link`` memberships.

    Returns each reachable ``node``, its distance in ``hops`` (1 for a member of a labelled link)
    and the smallest ``label`` at that distance. The search alternates between nodes and links,
    which avoids a self-join of each link's members, and each iteration writes only its frontier.
    Once a quarter of the remaining nodes have been visited, their memberships are pruned, so later
    iterations scan progressively less data.
    """
    spark = memberships.sparkSession
    levels_dir = create_scratch_folder(spark, "levels")

    def propagate(
        labels: DataFrame, edges: DataFrame, source: str, target: str
    ) -> DataFrame:
        joined = join_lookup(edges, labels, source)
        return joined.groupBy(target).agg(F.min("label").alias("label"))

    seeds = propagate(labelled_links, memberships, "link", "node")
    frontier = write_and_reload(seeds, f"{levels_dir}/hops=1")

    unlabelled = find_orphans(memberships, labelled_links, "link")
    shared_links = memberships.groupBy("link").count().filter(col("count") > 1)
    edges = materialize(semi_join(unlabelled, shared_links, "link"))

    def estimate_node_count(df: DataFrame) -> int:
        return df.agg(approx_count_distinct("node")).first()[0]

    # Neighbours are at most one BFS level apart, so only the last two levels need to be excluded.
    recent_levels, hops = frontier, 1
    n_nodes = estimate_node_count(edges)
    n_visited = 0
    paths = []
    while frontier_size := frontier.count():
        if paths and n_visited * 4 >= n_nodes:
            visited = spark.read.schema(seeds.schema).parquet(*paths)
            edges = materialize(join_lookup(edges, visited, "node", "left_anti"))
            n_nodes = estimate_node_count(edges)
            n_visited = 0
            paths = []
        n_visited = n_visited + frontier_size
        paths = [*paths, f"{levels_dir}/hops={hops}"]
        hops += 1
        neighbours = propagate(
            propagate(frontier, edges, "node", "link"), edges, "link", "node"
        )
        unvisited = neighbours.join(recent_levels, "node", "left_anti")
        next_level = write_and_reload(unvisited, f"{levels_dir}/hops={hops}")
        frontier, recent_levels = next_level, next_level.unionByName(frontier)
    return spark.read.schema(seeds.withColumn("hops", lit(0)).schema).parquet(
        levels_dir
    )
