"""Store a corpus as token ids, compressing each shard with a Re-Pair grammar.

A store is a directory with two Parquet tables. Each row of ``shards`` covers consecutive whole
documents and holds their ids, lengths and grammar-compressed tokens. Shard offsets are relative to
their ``part``, a range partition of document ids written by one task. ``parts`` holds the global
token offset of each part.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, inline, spark_partition_id, xxhash64

from txflow.llm.batches import (
    Batches,
    to_binary_column,
    split_batches,
    doc_id_ddl,
    lengths_to_offsets,
)
from txflow.llm.columns import broadcast_if_small, text_or_empty
from txflow.llm.grammar import Grammar
from txflow.llm.tokens import TokenizerConfig

_BATCH_BYTES = 8 * 2**20

# Rows are large, so keep row groups small to let lookups skip most of a file.
_SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs_df: DataFrame, path: str, config: TokenizerConfig, shard_tokens: int = 2**19
) -> None:
    """Tokenize each text and write the token ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only the end token. Documents are never split, so a very long one
    makes its shard exceed ``shard_tokens``. Null ids sort first, ties on ``doc_id`` are broken by a
    hash of the text, and duplicate rows are preserved. Other columns are ignored regardless of
    their names. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    get_encoder = config.shipped(spark)

    def encode_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            target_offsets = np.linspace(
                0, len(token_ids), -(-len(token_ids) // shard_tokens) + 1
            )
            shard_bounds = np.unique(np.searchsorted(offsets, target_offsets))
            for start, stop in zip(shard_bounds, shard_bounds[1:]):
                yield _build_shard(
                    batch[start:stop],
                    token_ids,
                    offsets[start : stop + 1],
                    batch_offset,
                )
            batch_offset += len(token_ids)

    # The last key acts as a salt, spreading a heavily duplicated row across parts to limit skew.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = docs_df.select(
        "doc_id",
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    id_ddl = doc_id_ddl(docs_df)
    shards_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(
            encode_shards,
            f"part int, start_in_part long, n_tokens long, first_{id_ddl}, last_{id_ddl},"
            f" documents array<struct<{id_ddl}, n_tokens long>>, grammar binary",
        )
    )
    shards_df.write.options(**_SHARD_FILE_OPTIONS).parquet(f"{path}/shards")

    # The unpartitioned window is cheap because there is only one row per shuffle partition.
    part_sizes_df = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection | None = None
) -> DataFrame:
    """Read documents from a token store, optionally filtered to ``doc_ids``.

    Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and the token
    ``ids`` as little-endian unsigned 32-bit integers. A filtered read decompresses little beyond
    the requested documents.
    """
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def decode_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_start, documents, serialized_grammar in zip(*batch.columns):
                grammar = Grammar.from_bytes(serialized_grammar.as_py())
                yield from _decode_documents(
                    grammar, documents.values, shard_start.as_py(), requested_ids
                )

    shards_df = spark.read.parquet(f"{path}/shards")
    if requested_ids is not None:
        shards_df = shards_df.filter(
            exists("documents", lambda doc: doc["doc_id"].isin(list(requested_ids)))
        )
    if requested_ids:
        shards_df = shards_df.filter(col("last_doc_id") >= min(requested_ids))
        shards_df = shards_df.filter(col("first_doc_id") <= max(requested_ids))
    shard_start = (col("part_start") + col("start_in_part")).alias("start")
    id_ddl = doc_id_ddl(shards_df.select(inline("documents")))
    return (
        shards_df.join(broadcast_if_small(spark.read.parquet(f"{path}/parts")), "part")
        .select(shard_start, "documents", "grammar")
        .mapInArrow(decode_shards, f"{id_ddl}, start long, n_tokens long, ids binary")
    )


def _build_shard(
    batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray, batch_offset: int
) -> pa.RecordBatch:
    documents = pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
    )
    return pa.record_batch(
        {
            "part": batch["part"][:1],
            "start_in_part": [batch_offset + offsets[0]],
            "n_tokens": [offsets[-1] - offsets[0]],
            "first_doc_id": pa.repeat(pc.min(batch["doc_id"]), 1),
            "last_doc_id": batch["doc_id"][-1:],
            "documents": pa.ListArray.from_arrays(
                [0, len(batch)], documents.to_struct_array()
            ),
            "grammar": [
                Grammar.compress(token_ids[offsets[0] : offsets[-1]]).to_bytes()
            ],
        }
    )


def _decode_documents(
    grammar: Grammar,
    documents: pa.StructArray,
    shard_start: int,
    requested_ids: frozenset | None,
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths = documents.flatten()
    offsets = lengths_to_offsets(lengths.to_numpy())
    if requested_ids is None:
        row_ranges = [(0, len(doc_ids))]
    else:
        row_ranges = [
            (i, i + 1)
            for i, doc_id in enumerate(doc_ids.to_pylist())
            if doc_id in requested_ids
        ]
    for start, stop in row_ranges:
        token_ids = grammar.expand(offsets[start], offsets[stop])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": shard_start + offsets[start:stop],
                "n_tokens": lengths[start:stop],
                "ids": to_binary_column(
                    token_ids, offsets[start : stop + 1] - offsets[start]
                ),
            }
        )
