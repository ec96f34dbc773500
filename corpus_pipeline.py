"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. See each stage's operator for how it handles nulls, duplicate rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from txflow.llm import decontamination, lines, near_duplicates, packing, quality, tables
from txflow.llm.columns import WORD_PATTERN, unwrap_row, wrap_row
from txflow.llm.queries import SEQUENCE_TOKENS, training_pieces
from txflow.llm.sketches import SimilarityConfig
from txflow.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents left with no words.

    Each line is kept in its first document, so one copy of a widely duplicated text is retained.
    ``n_chars`` is recomputed for modified text. Null or empty input text passes through unchanged.
    """
    wrapped_df = wrap_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    cleaned_df = lines.remove_boilerplate(wrapped_df, keep_first=True)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return unwrap_row(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% shingle similarity, keeping the first of each group."""
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_leaks(docs, tables.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a sequence.

    ``packing.assemble_sequences`` builds the training sequences from these rows.
    """
    return packing.pack(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back,
    then deleted once the next stage completes.
    """
    docs = tables.read(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
