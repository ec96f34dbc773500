"""Iterative graph algorithms. Edges have the columns ``src`` and ``dst``.

Intermediate results are checkpointed to the shared scratch folder, which keeps query plans short
and limits recomputation after an executor failure to the work since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from txflow.operators.salting import SaltedRows
from txflow.sources.scratch import Scratch, materialize

_STEPS_PER_CHECKPOINT = 6

# Broadcast frontiers up to this size to avoid shuffling edges during a long tail of iterations.
_MAX_BROADCAST_VERTICES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an arbitrary ``component`` label for each ``vertex`` connected to another vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is labelled with the
    lowest-hash vertex among itself and its neighbours, and vertices with equal labels merge. The
    graph shrinks by a constant factor per iteration, so even long chains converge quickly. No join
    directly follows an aggregation, which lets adaptive execution split the skewed partition of a
    high-degree vertex. The first iteration ranks vertices by ID instead of hash, so stars centred
    on their lowest vertex finish in one iteration.
    """
    with Scratch(edges.sparkSession) as scratch:
        label_history = []
        edges, edge_count = _materialize_and_count(
            scratch, _canonicalize_edges(edges), lit(True)
        )
        while edge_count:
            labels = scratch.store(
                _min_neighbour_labels(edges, seed=len(label_history))
            )
            label_history.append(labels)
            for endpoint in ("src", "dst"):
                edges = _relabel_vertices(edges, endpoint, labels)
            edges, edge_count = _materialize_and_count(
                scratch, _canonicalize_edges(edges), lit(True)
            )

        components = (
            label_history.pop()
            if label_history
            else _min_neighbour_labels(edges, seed=0)
        )
        for labels in reversed(label_history):
            components = _relabel_vertices(labels, "component", components)
        return materialize(components)


def propagate_values(
    vertices: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Solve ``value = constant + damping * sum(weight * value of src)`` over incoming edges.

    ``vertices`` holds the ``constant`` and initial ``value`` of each ``vertex``. Incoming weights
    must sum to at most 1, so each iteration shrinks the error by a factor of ``damping`` and the
    change between checkpoints bounds the remaining error. Returns ``vertex`` and ``value``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    contraction = damping**_STEPS_PER_CHECKPOINT
    error_bound = F.abs(col("value") - col("earlier")) * (
        contraction / (1 - contraction)
    )
    with Scratch(vertices.sparkSession) as scratch:
        salted_edges = SaltedRows(scratch.store(edges), ["src"])
        state = _IterationState(
            _run_propagation_steps(vertices, salted_edges, damping),
            is_unsettled=error_bound > tolerance,
        )
        while state.unsettled:
            state.advance(_run_propagation_steps(state.rows, salted_edges, damping))
    return state.rows.select("vertex", "value")


def temporal_reachability(edges: DataFrame, starts: Column) -> DataFrame:
    """Traverse paths with strictly increasing ``time``, starting from edges that match ``starts``.

    Returns each reachable ``vertex`` with its earliest ``arrival`` and minimum ``hops``. Each
    iteration expands the vertices whose arrival improved in the previous one and stores only its
    own updates, without enumerating paths. Updates are periodically compacted and traversed edges
    pruned, since traversing an edge again cannot improve the result.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        salted_edges = SaltedRows(edges, ["src"])
        hops = 1
        updates, update_count = _materialize_and_count(
            scratch, _arrivals_at_hop(edges.filter(starts), hops), lit(True)
        )
        reached = updates
        while update_count:
            hops += 1
            frontier = updates.select(col("vertex").alias("src"), "arrival")
            if update_count <= _MAX_BROADCAST_VERTICES:
                frontier = broadcast(frontier)
            candidates = _arrivals_at_hop(
                salted_edges.join(frontier).filter("time > arrival"), hops
            )
            visited = reached.select(
                col("vertex").alias("known"), col("arrival").alias("since")
            )
            improved = candidates.join(
                visited, expr("vertex = known AND since <= arrival"), "anti"
            )
            updates, update_count = _materialize_and_count(scratch, improved, lit(True))
            if update_count and hops % _STEPS_PER_CHECKPOINT == 0:
                reached = scratch.store(_earliest_arrivals(reached))
                edge_arrivals = salted_edges.join(
                    reached.withColumnRenamed("vertex", "src"), "left"
                )
                untraversed = edge_arrivals.filter(
                    "arrival IS NULL OR time <= arrival"
                ).select(*edges.columns)
                salted_edges = SaltedRows(scratch.store(untraversed), ["src"])
            reached = reached.union(updates)
        return materialize(_earliest_arrivals(reached))


class _IterationState:
    """The checkpointed ``rows`` of an iteration and the unconverged row count, ``unsettled``."""

    def __init__(self, rows: DataFrame, is_unsettled: Column) -> None:
        self._is_unsettled = is_unsettled
        self._store(rows)

    def advance(self, rows: DataFrame) -> None:
        """Checkpoint the new rows and delete the previous checkpoint."""
        previous_scratch = self._scratch
        self._store(rows)
        previous_scratch.discard()

    def _store(self, rows: DataFrame) -> None:
        self._scratch = Scratch(rows.sparkSession)
        self.rows, self.unsettled = _materialize_and_count(
            self._scratch, rows, self._is_unsettled
        )


def _run_propagation_steps(
    state: DataFrame, salted_edges: SaltedRows, damping: float
) -> DataFrame:
    """Propagate values for one checkpoint interval, keeping the starting value as ``earlier``."""
    initial = state.select("vertex", "constant", col("value").alias("earlier"))
    inflow = (damping * col("weight") * col("value")).alias("inflow")
    aggregates = [
        F.sum(coalesce("constant", "inflow")).alias("value"),
        F.max("constant").alias("constant"),
        F.max("earlier").alias("earlier"),
    ]
    for _ in range(_STEPS_PER_CHECKPOINT):
        sources = state.select(col("vertex").alias("src"), "value")
        contributions = salted_edges.join(sources).select(
            col("dst").alias("vertex"), inflow
        )
        state = (
            initial.unionByName(contributions, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(*aggregates)
        )
    return state


def _arrivals_at_hop(edges: DataFrame, hops: int) -> DataFrame:
    arrivals = edges.groupBy(col("dst").alias("vertex")).agg(
        F.min("time").alias("arrival")
    )
    return arrivals.withColumn("hops", lit(hops))


def _earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    aggregates = (F.min(name).alias(name) for name in ("arrival", "hops"))
    return arrivals.groupBy("vertex").agg(*aggregates)


def _materialize_and_count(
    scratch: Scratch, rows: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in a single pass."""
    observation = Observation()
    materialized = scratch.store(
        rows.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized, observation.get["rows"]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_vertex(endpoint: str) -> Column:
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("name"))

    endpoints = explode(array("src", "dst")).alias("vertex")
    candidates = edges.select(
        endpoints, least(rank_vertex("src"), rank_vertex("dst")).alias("offer")
    )
    return candidates.groupBy("vertex").agg(F.min("offer")["name"].alias("component"))


def _relabel_vertices(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map the vertices in ``column`` to their ``labels``, leaving unmatched vertices unchanged."""
    joined = rows.join(labels.toDF(column, "_name"), column, "left")
    return joined.withColumn(column, coalesce("_name", column)).select(*rows.columns)
