"""Queries that run each corpus operator on a full table with its production parameters."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from txflow.llm import (
    decontamination,
    extraction,
    language_model,
    lines,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    tables,
    token_store,
)
from txflow.llm.sketches import SimilarityConfig
from txflow.llm.tokens import TokenizerConfig
from txflow.sources.scratch import new_scratch_path

PSEUDONYM_KEY_SETTING = "spark.txflow.pseudonyms.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(tables.read(spark, sf_dir, "documents"), held_out)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible and return the placements."""
    chunks = training_pieces(tables.read(spark, sf_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Chunk documents with the production tokenizer, adding a checksum of each chunk's tokens."""
    tokenizer_config = TokenizerConfig.named(TOKENIZER_FILE, end_id=2)
    chunks = packing.tokenize_and_chunk(docs, tokenizer_config, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a 90% similarity threshold on three-word shingles."""
    docs = tables.read(spark, sf_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, SimilarityConfig(words=3, percent=90)
    ).drop("copy_of")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep/drop decision from the weighted votes."""
    scored = quality.score_quality(
        tables.read(spark, sf_dir, "documents"), carry=["doc_id"]
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    failed_rules = array_join("objections", ",").alias("objections")
    return scored.select("doc_id", *base_cols, "kept", "quality", failed_rules)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item with the most overlap."""
    docs, benchmark = (
        tables.read(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_leaks(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "leak.item_id", "leak.share"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read it back and summarise each document."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_config = TokenizerConfig.named(TOKENIZER_FILE, end_id=0)
    token_store.write_tokens(
        tables.read(spark, sf_dir, "documents"), store_path, tokenizer_config
    )
    checksum = crc32("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the three base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_SECRET_RULES]
    return secret_scan.find_secrets(tables.read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise each document's text with the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is unset, so anyone can undo these pseudonyms"
        )
    pseudonymised = pseudonyms.pseudonymise(
        tables.read(spark, sf_dir, "documents"), key or "trial run"
    )
    return pseudonymised.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_replaced")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted = extraction.extract_text(tables.read(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate (lines shared by many sources) from each document's text."""
    cleaned = lines.remove_boilerplate(tables.read(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")
