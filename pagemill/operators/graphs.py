"""Iterative graph algorithms built from joins and aggregations.

Each runs until its result is exact or within a proven error bound, with no fixed iteration count.
Intermediate results are materialized to keep query plans short and to survive executor loss.
A node's neighbours are aggregated, never collected, so high-degree nodes do not overload a task.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.operators.joins import in_hash_tables, lookup
from pagemill.workspace import IterationCheckpointer, materialize, measure

# Number of cheap iterations chained into one query plan between materializations.
_ITERATIONS_PER_PLAN = 4
# Maximum number of edges whose endpoints an iteration may broadcast. Every iteration's broadcasts
# go through the driver.
_MAX_TRACED_EDGES = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each `src`-`dst` edge in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours. The graph shrinks by a constant factor
    per iteration, so even a path graph takes a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    components = None
    remaining, _ = checkpointer.measure(_simplify_edges(edges))
    for salt in count():
        representative = F.min(
            F.least(_hash_order_key("src", salt), _hash_order_key("dst", salt))
        )["node"]
        merges = materialize(
            symmetrize_edges(remaining)
            .groupBy("src")
            .agg(representative.alias("merged"))
        )
        components = _apply_contraction(components, merges)
        contracted = (
            remaining.join(merges.toDF("src", "new_src"), "src")
            .join(merges.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
        )
        remaining, metrics = checkpointer.measure(
            _simplify_edges(contracted), edges=F.count("*")
        )
        if not metrics["edges"]:
            return materialize(components)


def label_components(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`. An isolated node is its own component."""
    labelled = nodes.join(
        connected_components(edges).toDF(node_column, "component"), node_column, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_column))


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each `node`'s `root` and `depth` by following its single `parent` link.

    Both are null if the path enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. While any unresolved path leads to a root, an iteration resolves at least one, so an
    iteration that resolves none proves that all remaining paths enter cycles.
    """
    n_unresolved = F.count_if("goes_on")
    initial_paths = parents.selectExpr("node", "parent AS root", "1L AS depth").join(
        parents.selectExpr("node AS root", "true AS goes_on"), "root", "left"
    )
    checkpointer = IterationCheckpointer()
    paths, metrics = checkpointer.measure(
        initial_paths.fillna(False), open=n_unresolved
    )
    previous_metrics = None
    while metrics["open"] and metrics != previous_metrics:
        next_hops = paths.selectExpr(
            "node AS root", "struct(root, depth, goes_on) AS ahead"
        )
        extended = (
            paths.filter("goes_on")
            .join(next_hops, "root")
            .selectExpr(
                "node", "ahead.root", "depth + ahead.depth AS depth", "ahead.goes_on"
            )
        )
        previous_metrics = metrics
        paths, metrics = checkpointer.measure(
            paths.filter("NOT goes_on").unionByName(extended), open=n_unresolved
        )
    return paths.selectExpr(
        "node",
        "IF(goes_on, NULL, root) AS root",
        "int(IF(goes_on, NULL, depth)) AS depth",
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each `node`'s `degree` and k-core number, `core`.

    The input must be a simple graph with each edge listed once. A node's estimate starts at its
    degree and is lowered to the h-index of its neighbours' estimates until convergence (Montresor,
    De Pellegrini and Miorandi, 2013). Iterations use numeric surrogate ids for the nodes. Once few
    estimates are still decreasing, only the edges of affected nodes are shuffled, and only those
    small sets of ids and estimates are ever broadcast.
    """
    edges = materialize(edges.select("src", "dst"))
    degrees = symmetrize_edges(edges).groupBy("src").count().toDF("node", "degree")
    indexed = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes, graph_metrics = measure(indexed, n=F.count("*"))
    for endpoint in ("src", "dst"):
        ids = nodes.selectExpr(f"node AS {endpoint}", f"id AS {endpoint}_id")
        edges = lookup(edges, ids.hint("merge"), endpoint)
    adjacency = materialize(
        symmetrize_edges(edges.selectExpr("src_id AS src", "dst_id AS dst"))
    )

    cores = nodes.selectExpr("id", "degree", "degree AS core")
    active_edges = adjacency
    checkpointer = IterationCheckpointer()
    while True:
        h_indices = _compute_neighbour_h_index(active_edges, cores, graph_metrics["n"])
        cores = cores.join(h_indices.hint("merge"), "id", "left").selectExpr(
            "id", "degree", "least(core, supported) AS core", "core AS before"
        )
        cores, update_metrics = checkpointer.measure(
            cores, edges=F.expr("sum(IF(core < before, degree, 0))")
        )
        if not update_metrics["edges"]:
            converged = nodes.join(cores.select("id", "core").hint("merge"), "id")
            return converged.select("node", "degree", "core")
        active_edges = adjacency
        if update_metrics["edges"] <= _MAX_TRACED_EDGES:
            affected_nodes = _find_affected_nodes(adjacency, cores, graph_metrics["n"])
            active_edges = adjacency.join(
                F.broadcast(affected_nodes), "src", "left_semi"
            )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute each `node`'s weighted PageRank, `rank`, from edges with `src`, `dst` and `weight`.

    The ranks are proportional to the solution of `score = 1 + damping * inflow(score)`; in that
    form, dangling nodes need no special handling. Once an iteration changes no score by more than
    `tolerance`, the relative error is at most `tolerance` for every score, and about twice that
    for every rank.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    damped_weight = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = lookup(edges, out_weights, "src").select("src", "dst", damped_weight)
    # Zero-weight self-loops retain nodes with no incoming edges across iterations.
    links = materialize(transitions.union(nodes.select("node", "node", F.lit(0.0))))

    score = F.col("score")
    new_score = (1 + F.sum(F.col("share") * score)).alias("score")
    old_score = F.max(F.when(F.col("src") == F.col("dst"), score)).alias("previous")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contributions = lookup(links, scores.selectExpr("dst AS src", "score"), "src")
        return contributions.groupBy("dst").agg(new_score, old_score)

    delta = score - F.col("previous")
    scores = links.filter("share = 0").selectExpr("dst", "1D AS score")
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_ITERATIONS_PER_PLAN):
            scores = propagate_scores(scores)
        scores, metrics = checkpointer.measure(
            scores, total=F.sum(score), growth=F.avg(delta), worst=F.max(F.abs(delta))
        )
        if metrics["worst"] is None or metrics["worst"] <= tolerance:
            return scores.select("dst", score / F.lit(metrics["total"])).toDF(
                "node", "rank"
            )
        # Rescale so that the total stops growing, which removes the slowest-decaying error term.
        scores = scores.withColumn("score", score / (1 - metrics["growth"]))


def _compute_neighbour_h_index(
    adjacency: DataFrame, cores: DataFrame, n_nodes: int
) -> DataFrame:
    """Compute the h-index of the neighbours' core estimates for each `src` node in `adjacency`."""
    estimates = in_hash_tables(cores.selectExpr("id AS dst", "core"), n_nodes, "dst")
    histogram = adjacency.join(estimates, "dst").groupBy("src", "core").count()
    # Each window partition has one row per distinct neighbour estimate, not one per neighbour.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("src").orderBy(F.desc("core"))
    )
    candidates = histogram.select(
        "src", F.least("core", cumulative_count).alias("supported")
    )
    return candidates.groupBy("src").max("supported").toDF("id", "supported")


def _find_affected_nodes(
    adjacency: DataFrame, cores: DataFrame, n_nodes: int
) -> DataFrame:
    """Return the nodes, as `src`, with a neighbour whose estimate just dropped below their own."""
    decreased = cores.filter("core < before").selectExpr(
        "id AS dst", "core AS after", "before"
    )
    estimates = in_hash_tables(cores.selectExpr("id AS src", "core"), n_nodes, "src")
    neighbours = adjacency.join(F.broadcast(decreased), "dst").join(estimates, "src")
    return neighbours.filter("after < core AND core <= before").select("src").distinct()


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return canonical_edges.toDF("src", "dst").distinct()


def _hash_order_key(endpoint: str, salt: int) -> Column:
    return F.struct(F.xxhash64(F.lit(salt), endpoint), F.col(endpoint).alias("node"))


def _apply_contraction(components: DataFrame | None, merges: DataFrame) -> DataFrame:
    """Update the node-to-component mapping with the merges from one contraction step."""
    if components is None:
        return merges.toDF("node", "component")
    joined = components.join(merges.toDF("component", "merged"), "component", "left")
    return joined.selectExpr("node", "coalesce(merged, component) AS component")
