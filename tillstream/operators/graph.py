"""Connected components and PageRank over edge tables with ``source`` and ``target`` columns."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import LookupTable, SaltedDataFrame
from tillstream.sources.storage import materialize, materialize_with_metrics

_ENDPOINT_COLUMNS = ("source", "target")
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the member
    of its neighbourhood with the lowest hash. This shrinks the graph by a constant factor per
    iteration, for both long chains and hubs, and needs only joins and combinable aggregates. The
    first iteration orders by node id, so a star centred on its smallest id contracts immediately.
    """
    label_mappings: list[LookupTable] = []
    for iteration in count():
        canonical_edges = edges.filter(col("source") != col("target")).select(
            least(*_ENDPOINT_COLUMNS).alias("source"),
            greatest(*_ENDPOINT_COLUMNS).alias("target"),
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), "edges", edges=F.count("*")
        )
        if label_mappings and not metrics["edges"]:
            break
        label_mappings.append(
            LookupTable.store(_find_min_neighbours(edges, iteration), "moves")
        )
        for endpoint in _ENDPOINT_COLUMNS:
            relabelled = (
                label_mappings[-1].renamed(endpoint, "moved").join_to(edges, [endpoint])
            )
            edges = relabelled.withColumn(endpoint, col("moved")).drop("moved")
    return reduce(_compose_label_mappings, reversed(label_mappings)).table


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(node_hash.alias("hash"), col(endpoint).alias("id"))

    min_endpoint = least(*map(build_sort_key, _ENDPOINT_COLUMNS))
    return (
        edges.select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("node"), min_endpoint.alias("end")
        )
        .groupBy("node")
        .agg(F.min("end")["id"].alias("component"))
    )


def _compose_label_mappings(later: LookupTable, earlier: LookupTable) -> LookupTable:
    """Compose two label mappings. A label with no entry in ``later`` is already final."""
    joined = later.renamed("component", "final").join_to(
        earlier.table, ["component"], "left"
    )
    final_label = coalesce("final", "component").alias("component")
    return LookupTable.store(joined.select("node", final_label), "components")


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` in ``steps`` iterations, using edge ``weight``.

    Mass not propagated along an edge in an iteration, including the entire score of dangling nodes,
    is redistributed uniformly. The update is linear, so the result is a weighted sum of the mass
    propagated by walks of length 0, 1, 2, ... from a uniform start. The walks need no global sum
    between iterations, so several iterations run as one Spark job and share one edge shuffle.
    """
    edges = materialize(edges, "edges")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = (
        LookupTable.store(out_weights, "outgoing")
        .join_to(edges, ["source"])
        .select(*_ENDPOINT_COLUMNS, damped_weight)
    )
    nodes = edges.select(explode(array(*_ENDPOINT_COLUMNS)).alias("node")).distinct()
    # A self-loop with a null share carries each node's earlier mass columns through an iteration.
    is_self_loop = col("share").isNull()
    links = transitions.union(nodes.select("node", "node", lit(None))).toDF(
        "node", "target", "share"
    )
    links, metrics = materialize_with_metrics(
        links, "links", nodes=count_if(is_self_loop)
    )

    checkpoints = [links.filter(is_self_loop).select("node", lit(1.0).alias("mass_0"))]
    mass_totals = {"mass_0": metrics["nodes"]}
    salted_links = SaltedDataFrame(links, ["node"])
    for start in range(0, steps, _CHECKPOINT_INTERVAL):
        walk_lengths = range(start, min(start + _CHECKPOINT_INTERVAL, steps))
        propagated = _propagate_mass(checkpoints[-1], salted_links, walk_lengths)
        sum_exprs = {name: F.sum(name) for name in propagated.columns[1:]}
        checkpoint, metrics = materialize_with_metrics(propagated, "walks", **sum_exprs)
        checkpoints.append(checkpoint)
        mass_totals |= {name: metrics[name] or 0.0 for name in sum_exprs}

    weights = dict(
        zip(mass_totals, _compute_teleport_weights(list(mass_totals.values())))
    )
    partial_scores = (
        checkpoint.select(
            "node",
            sum(col(name) * weights[name] for name in checkpoint.columns[1:]).alias(
                "score"
            ),
        )
        for checkpoint in checkpoints
    )
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )


def _propagate_mass(
    masses: DataFrame, links: SaltedDataFrame, walk_lengths: range
) -> DataFrame:
    """Compute each node's ``mass_<n + 1>`` column from ``mass_<n>`` for each n in ``walk_lengths``."""
    passthrough_columns: list[Column] = []
    for length in walk_lengths:
        name = f"mass_{length + 1}"
        incoming_mass = F.sum(
            col(f"mass_{length}") * coalesce("share", lit(0.0))
        ).alias(name)
        masses = (
            links.join(masses)
            .groupBy(col("target").alias("node"))
            .agg(*passthrough_columns, incoming_mass)
        )
        passthrough_columns.append(
            F.max(when(col("share").isNull(), col(name))).alias(name)
        )
    return masses


def _compute_teleport_weights(mass_totals: list[float]) -> list[float]:
    """Return, for each walk length n, the per-node teleport mass added n iterations before the end."""
    node_count = mass_totals[0] or 1.0
    weights: list[float] = []
    for _ in mass_totals:
        propagated_mass = sum(
            weight * mass_totals[length + 1] for length, weight in enumerate(weights)
        )
        weights.insert(0, (1 - propagated_mass) / node_count)
    return weights
