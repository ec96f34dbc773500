"""Find near duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

1. Split each text's sketch into blocks, per size band. By the pigeonhole principle, matching texts
   share at least one block, even after each text drops its few most frequent blocks.
2. Assign texts that share a block to a candidate bucket (``neighbourhood``), keyed by the smallest
   routing key with that block. The many blocks that near duplicates share thus collapse into a
   few buckets.
3. Split each bucket into chunks of bounded size, and replicate one text, the anchor, to all of
   them. A task finds the connected components of each chunk, filtering on the sketches' Hamming
   distance and then verifying exactly.
4. Texts connected to the anchor are already connected across chunks. Only the unanchored texts
   (``is_stray``) are compared with the other chunks, one chunk pair (``tile``) per task.

This finds every edge needed for the groups without enumerating all pairs, so a large cluster of
near duplicates takes linear work. Work is quadratic, though still distributed, only among texts
that fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from txflow.llm.batches import Batches, split_batches
from txflow.llm.columns import (
    WORD_PATTERN,
    broadcast_if_small,
    fingerprint,
    text_or_empty,
    wrap_row,
)
from txflow.llm.sketches import BAND_UPPER_BOUNDS, SimilarityConfig, SketchedSets
from txflow.operators.graphs import connected_components
from txflow.sources.scratch import Scratch, materialize

_BATCH_BYTES = 4 * 2**20

# When sizing chunks, a text has weight 1, plus 1 for every this many shingles.
_SHINGLES_PER_WEIGHT = 4_000

# A block's occurrence within a batch: the only one, the first of several, or a later one.
_ALONE, _FIRST, _LATER = 0, 1, 2


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``copy_of`` is the
    smallest id with identical text. ``chunk_size`` bounds task memory and doesn't affect results.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text that is null
    or has no words matches nothing, not even an identical text. Rows with a null id are matched
    normally, but a group's id is null only if it has no other id. Duplicate rows each produce an
    output row. Other columns are ignored, regardless of name. Empty input returns an empty result.
    """

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (len(similarity.shingles(text.as_py())) for text in texts), pa.int64()
        )

    groups = _build_duplicate_groups(docs, similarity, chunk_size).drop("first_vertex")
    n_shingles = count_shingles(text_or_empty().cast("binary")).alias("n_shingles")
    return (
        docs.select("doc_id", n_shingles, _vertex_key())
        .join(broadcast_if_small(groups), "vertex", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("first_id", "doc_id").alias("component_id"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
        )
    )


def find_near_duplicate_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every matching pair of distinct texts.

    Each text is represented by its smallest id, which ``find_near_duplicate_groups`` reports as
    ``copy_of``. Edge cases are handled as in that function. Unlike the groups, this result is
    quadratic in the size of a near-duplicate cluster.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("vertex", "ascending")])
        pairs = np.fromiter(_build_sketches(tile, similarity).links(), "i8, i8, f8")
        endpoints = [
            tile[key].take(pairs[side])
            for side in ("f0", "f1")
            for key in ("vertex", "doc_id")
        ]
        column_names = ["vertex", "doc_id", "other_vertex", "other_id", "jaccard"]
        return pa.table([*endpoints, pa.array(pairs["f2"])], column_names)

    with Scratch(docs.sparkSession) as scratch:
        members = scratch.store(
            _assign_candidate_buckets(
                _with_routing_key(docs).drop("doc_id"), similarity, scratch
            )
        )
        candidates = _with_routing_key(docs).join(
            broadcast_if_small(members.select("route")), "route", "semi"
        )
        texts = candidates.groupBy("route", "text", _vertex_key()).agg(
            F.min("doc_id").alias("doc_id")
        )
        texts = scratch.store(texts)
        unanchored_cols = {"is_stray": lit(True), "label": col("vertex")}
        tiles = _build_chunk_pairs(
            members.join(texts, "route").withColumns(unanchored_cols),
            chunk_size,
            scratch,
        )
        id_type = dict(texts.dtypes)["doc_id"]
        pairs = (
            tiles.join(texts, "vertex")
            .select(
                "neighbourhood",
                explode("tiles").alias("tile"),
                "vertex",
                "doc_id",
                "text",
            )
            .groupBy("neighbourhood", "tile")
            .applyInArrow(
                find_tile_pairs,
                f"vertex binary, doc_id {id_type}, other_vertex binary, other_id {id_type},"
                " jaccard double",
            )
        )
        return materialize(pairs.distinct().drop("vertex", "other_vertex"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: int = 500,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged. Ties are broken by the remaining columns, and identical rows are
    deduplicated. Rows without words are always kept.
    """
    groups = _build_duplicate_groups(docs, similarity, chunk_size)
    rows = wrap_row(docs, vertex=_vertex_key()).join(
        broadcast_if_small(groups), "vertex", "left"
    )
    has_min_id = col("row")["doc_id"].eqNullSafe(col("first_id"))
    representatives = (
        rows.filter(has_min_id & (col("vertex") == col("first_vertex")))
        .groupBy("vertex")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return (
        rows.filter("first_vertex IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _vertex_key() -> Column:
    """Return the text fingerprint used as the vertex id, which exact duplicates share."""
    return fingerprint(text_or_empty()).alias("vertex")


def _with_routing_key(docs: DataFrame) -> DataFrame:
    """Key each text by a short hash that routes it to its buckets. Collisions only add candidates."""
    text = text_or_empty()
    return docs.select("doc_id", xxhash64(text).alias("route"), text.alias("text"))


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, chunk_size: int
) -> DataFrame:
    """Return each ``vertex`` in a multi-row group, with the group's representative id and vertex."""
    with Scratch(docs.sparkSession) as scratch:
        texts = _with_routing_key(docs).drop("doc_id")
        members = scratch.store(_assign_candidate_buckets(texts, similarity, scratch))
        components = connected_components(
            _build_similarity_edges(texts, members, similarity, chunk_size, scratch)
        )

        duplicates = (
            docs.filter(text_or_empty().rlike(WORD_PATTERN))
            .groupBy(_vertex_key())
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
            .join(components, "vertex", "left")
            .filter("rows > 1 OR component IS NOT NULL")
        )
        vertices = scratch.store(
            duplicates.withColumn("component", coalesce("component", "vertex"))
        )
        min_member = F.min(struct(col("doc_id").isNull(), "doc_id", "vertex"))
        representatives = vertices.groupBy("component").agg(
            min_member["doc_id"].alias("first_id"),
            min_member["vertex"].alias("first_vertex"),
        )
        groups = vertices.join(
            broadcast_if_small(scratch.store(representatives)), "component"
        )
        return materialize(
            groups.withColumnRenamed("doc_id", "copy_of").drop("component")
        )


def _assign_candidate_buckets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``route`` and ``weight`` of each text in each candidate bucket (``neighbourhood``)."""

    def sketch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield _build_postings(batch, similarity)

    # Nearly all blocks occur in only one text and are dropped here. When a block repeats within a
    # batch, its first posting stays unsalted so other batches can match it, and the rest are salted
    # to avoid skew. Sorting ensures a retried task forms the same batches, and so sends each
    # posting to the same partition.
    salt = when(col("occurrence") == _LATER, col("route"))
    block_window = Window.partitionBy("block", salt)
    has_multiple_texts = F.min("route").over(block_window) != F.max("route").over(
        block_window
    )
    shared_postings = scratch.store(
        texts.sortWithinPartitions("route")
        .mapInArrow(
            sketch_partition,
            "block long, route long, band long, spare long, occurrence byte",
        )
        .withColumn("is_shared", has_multiple_texts | (col("occurrence") != _ALONE))
        .filter("is_shared")
        .select("block", "route", "band", "spare")
    )
    block_stats = scratch.store(
        shared_postings.groupBy("block").agg(
            count("*").alias("holders"), F.min("route").alias("neighbourhood")
        )
    )
    frequency_window = Window.partitionBy("route", "band").orderBy(
        desc("holders"), "block"
    )
    weight = (
        1
        + lit(list(BAND_UPPER_BOUNDS))[F.max("band").cast("int")] / _SHINGLES_PER_WEIGHT
    )
    return (
        shared_postings.join(block_stats, "block")
        .repartition("route")
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter("rank > spare")
        .groupBy("route", "neighbourhood")
        .agg(weight.alias("weight"))
    )


def _build_postings(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Build one posting per block for each distinct text in the batch."""
    route_by_text = dict(
        zip(batch["text"].cast(pa.binary()).to_pylist(), batch["route"].to_pylist())
    )
    metadata = [(0, 0, 0)]
    block_keys = [np.zeros(0, np.uint64)]
    for text, route in route_by_text.items():
        for band, n_droppable, blocks in similarity.blocks(similarity.shingles(text)):
            metadata.append((route, band, n_droppable))
            block_keys.append(blocks)
    columns = np.repeat(
        np.array(metadata, np.int64).T, list(map(len, block_keys)), axis=1
    )
    blocks = np.concatenate(block_keys).view(np.int64)
    _, first_idx, counts = np.unique(blocks, return_index=True, return_counts=True)
    occurrence = np.full(len(blocks), _LATER, np.int8)
    occurrence[first_idx] = np.where(counts > 1, _FIRST, _ALONE)
    return pa.record_batch(
        [blocks, *columns, occurrence],
        ["block", "route", "band", "spare", "occurrence"],
    )


def _build_similarity_edges(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    chunk_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Build an edge list with the same connected components as the full similarity graph."""
    chunked = scratch.store(_assign_chunks(members, chunk_size, scratch))
    candidates = texts.join(
        broadcast_if_small(chunked.select("route")), "route", "left_semi"
    )
    texts = scratch.store(candidates.distinct().select("*", _vertex_key()))

    chunked_texts = chunked.join(texts, "route").withColumn("label", col("vertex"))
    local_components = scratch.store(_merge_local_components(chunked_texts, similarity))
    edges = local_components
    unresolved_buckets = local_components.filter("is_stray").select("neighbourhood")
    if unresolved_buckets.count():
        rows = local_components.join(
            broadcast_if_small(unresolved_buckets.distinct()),
            "neighbourhood",
            "left_semi",
        )
        tiles = _build_chunk_pairs(rows, chunk_size, scratch).join(texts, "vertex")
        edges = local_components.union(
            _merge_local_components(
                tiles.withColumn("tile", explode("tiles")), similarity
            )
        )
    return edges.select(col("vertex").alias("src"), col("label").alias("dst"))


def _assign_chunks(members: DataFrame, chunk_size: int, scratch: Scratch) -> DataFrame:
    """Hash-partition each bucket's members into chunks, replicating its anchor to every chunk."""
    bucket_stats = (
        members.groupBy("neighbourhood")
        .agg(
            ceil(F.sum("weight") / chunk_size).alias("chunks"),
            F.min("route").alias("anchor"),
            count("*").alias("texts"),
        )
        .filter("texts > 1")
    )
    is_anchor = (col("route") == col("anchor")) & (col("chunks") > 1)
    assigned_chunk = array(pmod("route", "chunks"))
    chunk_ids = when(is_anchor, sequence(lit(0), col("chunks") - 1)).otherwise(
        assigned_chunk
    )
    return members.join(
        broadcast_if_small(scratch.store(bucket_stats)), "neighbourhood"
    ).select(
        *members.columns, is_anchor.alias("is_anchor"), explode(chunk_ids).alias("tile")
    )


def _build_chunk_pairs(
    members: DataFrame, chunk_size: int, scratch: Scratch
) -> DataFrame:
    """Rechunk unanchored and anchored texts separately, pairing each unanchored chunk with all chunks."""
    is_unanchored, n_unanchored_chunks, n_anchored_chunks = map(
        col, ("is_stray", "stray_chunks", "other_chunks")
    )
    chunk_counts = members.groupBy("neighbourhood").agg(
        ceil(F.sum(is_unanchored.cast("int") * col("weight")) / chunk_size).alias(
            "stray_chunks"
        ),
        ceil(F.sum((~is_unanchored).cast("int") * col("weight")) / chunk_size).alias(
            "other_chunks"
        ),
    )
    vertex_hash = xxhash64("vertex")
    n_chunks = n_unanchored_chunks + n_anchored_chunks
    chunk_id = when(is_unanchored, pmod(vertex_hash, n_unanchored_chunks))
    chunk_id = chunk_id.otherwise(
        n_unanchored_chunks + pmod(vertex_hash, n_anchored_chunks)
    )
    paired_chunk_ids = sequence(
        lit(0), when(is_unanchored, n_chunks).otherwise(n_unanchored_chunks) - 1
    )
    tiles = transform(
        paired_chunk_ids,
        lambda x: least(chunk_id, x) * n_chunks + greatest(chunk_id, x),
    )
    return members.join(
        broadcast_if_small(scratch.store(chunk_counts)), "neighbourhood"
    ).select(
        "neighbourhood",
        "vertex",
        "weight",
        when(is_unanchored, col("label")).otherwise(lit(b"")).alias("label"),
        lit(False).alias("is_anchor"),
        tiles.alias("tiles"),
    )


def _build_sketches(tile: pa.Table, similarity: SimilarityConfig) -> SketchedSets:
    return SketchedSets(
        (text.as_py() for text in tile["text"].cast(pa.binary())), similarity
    )


def _merge_local_components(
    tiled_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge the components of matching texts per tile, labelling each with its smallest vertex.

    ``is_stray`` is true when the text's tile has an anchor and the text is not connected to it.
    """

    def label_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        initial_labels = pc.dictionary_encode(
            tile["label"].combine_chunks()
        ).indices.to_numpy()
        labels = _build_sketches(tile, similarity).connect(initial_labels)
        _, first_idx, component_idx = np.unique(
            labels, return_index=True, return_inverse=True
        )
        anchor_labels = labels[tile["is_anchor"].to_numpy()]
        is_unanchored = labels != (anchor_labels[0] if len(anchor_labels) else labels)
        result_cols = {
            "label": tile["vertex"].take(first_idx[component_idx]),
            "is_stray": is_unanchored,
        }
        return pa.table({name: tile[name] for name in passthrough_cols} | result_cols)

    passthrough_cols = ["neighbourhood", "vertex", "weight"]
    schema = "neighbourhood long, vertex binary, weight double, label binary, is_stray boolean"
    projected = tiled_texts.select(
        *passthrough_cols, "tile", "label", "is_anchor", "text"
    )
    return projected.groupBy("neighbourhood", "tile").applyInArrow(
        label_components, schema
    )
