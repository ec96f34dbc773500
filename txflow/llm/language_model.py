"""Score texts with a hidden Markov language model trained on the corpus itself.

Word frequencies are computed over all training texts, and the most frequent words each get a
dedicated symbol. Any other word is emitted in two steps: a state emits the word's suffix class,
and the class emits the word in proportion to its smoothed count. This keeps the model size fixed,
while the vocabulary remains a table that grows with the corpus and gives every word its own
probability.

Each Baum-Welch iteration scans all training texts and sums the expected counts across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from txflow.llm.batches import (
    Batches,
    to_binary_column,
    split_batches,
    flatten_column,
    doc_id_ddl,
    lengths_to_offsets,
    tree_sum,
)
from txflow.llm.columns import text_or_empty
from txflow.llm.hmm import HiddenMarkovModel
from txflow.sources.scratch import Scratch, materialize

# Symbol 0 is the end-of-text token, followed by the suffix classes and then the word symbols.
_END, _CLASSES = 0, 1_000
_MAX_SYMBOLS = 2**16

_TEXT_BATCH_BYTES = 8 * 2**20
_TRAINING_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and convergence settings.

    Up to ``symbol_words`` words that occur at least ``min_count`` times get a dedicated symbol.
    Counts for up to ``broadcast_words`` words are broadcast; the rest are looked up with a join.
    Training stops once an iteration improves the log10 probability per token by no more than
    ``tolerance``.
    """

    states: int = 12
    symbol_words: int = 20_000
    min_count: int = 5
    broadcast_words: int = 400_000
    segment: int = 256
    tolerance: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training ``words``, with their ``counts`` and ``symbols``.

    ``tokens`` and ``types`` hold the total and distinct training token counts for each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    @property
    def pseudo_counts(self) -> np.ndarray:
        """Smoothing counts per symbol: one per distinct token, plus one per class for unknown words."""
        smoothing = np.ones_like(self.types)
        smoothing[1 : _CLASSES + 1] += self.types[1 : _CLASSES + 1]
        return smoothing


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from an add-one unigram baseline,
    and ``score`` from the hidden Markov model, computed exactly over the whole text.

    A null or empty text has only the end-of-text token, and there is no length limit. Rows where
    ``held_out`` is null are used for training. ``doc_id`` is passed through and may be null.
    Duplicate rows are each trained on and scored. Other columns are ignored, regardless of name.
    Empty input returns an empty result.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), text_or_empty().alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        vocabulary = scratch.store(count_words(texts.filter("NOT held_out")))
        lexicon = build_lexicon(vocabulary, settings)
        encoded = _encode_texts(texts, lexicon).withColumn(
            "row", monotonically_increasing_id()
        )
        encoded = scratch.store(encoded)
        model = train(
            encoded.filter("NOT held_out").select("symbols"), lexicon, settings
        )

        rare_word_stats = (
            encoded.select("row", explode("rare_words").alias("word"))
            .join(vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare"),
                F.sum(log10(col("count") + 1)).alias("rare_logs"),
            )
        )
        n_train = int(lexicon.tokens.sum())
        n_types = int(lexicon.types.sum())
        log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
        base_score = log_counts - col("n_tokens") * float(
            np.log10(n_train + n_types + 1)
        )
        scored = _with_likelihood(encoded, model).join(rare_word_stats, "row", "left")
        return materialize(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_common") + coalesce("rare", lit(0))).alias("n_known"),
                lit(n_train).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (col("likelihood") + log_counts - col("log_masses")).alias("score"),
            )
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``count`` and suffix class (``ending``).

    The empty string represents the end-of-text token.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2 * _TEXT_BATCH_BYTES):
            words, counts = pc.value_counts(_words(batch["text"])[0]).flatten()
            yield pa.record_batch(
                {"word": words, "ending": _suffix_classes(words), "count": counts}
            )
            yield pa.record_batch(
                {"word": [""], "ending": [_END], "count": [len(batch)]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, ending long, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def build_lexicon(vocabulary: DataFrame, settings: LanguageModelSettings) -> Lexicon:
    """Collect the most frequent words and per-class totals, using a count histogram for the cutoff."""
    words = vocabulary.filter("word != ''")
    count_bucket = floor(log2("count") * 16)
    histogram = sorted(words.groupBy(count_bucket).count().collect(), reverse=True)
    broadcast_buckets = (
        bucket
        for (bucket, _), cumulative_size in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if cumulative_size <= settings.broadcast_words
    )
    top_words = words.filter(
        count_bucket >= min(broadcast_buckets, default=2**31)
    ).toArrow()
    top_words = top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
    counts = top_words["count"].to_numpy()
    symbols = top_words["ending"].to_numpy().copy()

    n_word_symbols = np.count_nonzero(
        counts[: settings.symbol_words] >= settings.min_count
    )
    if 1 + _CLASSES + n_word_symbols > _MAX_SYMBOLS:
        raise ValueError(f"at most {_MAX_SYMBOLS - _CLASSES - 1} words can be symbols")
    tokens, types = np.zeros((2, 1 + _CLASSES + n_word_symbols), np.int64)
    for suffix_class, *totals in (
        vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        tokens[suffix_class], types[suffix_class] = totals
    np.subtract.at(tokens, symbols[:n_word_symbols], counts[:n_word_symbols])
    np.subtract.at(types, symbols[:n_word_symbols], 1)
    symbols[:n_word_symbols] = 1 + _CLASSES + np.arange(n_word_symbols)
    tokens[symbols[:n_word_symbols]], types[symbols[:n_word_symbols]] = (
        counts[:n_word_symbols],
        1,
    )
    return Lexicon(top_words["word"].combine_chunks(), counts, symbols, tokens, types)


def train(
    sequences: DataFrame, lexicon: Lexicon, settings: LanguageModelSettings
) -> HiddenMarkovModel:
    """Run Baum-Welch on the materialized ``symbols`` until the log-likelihood converges."""
    pseudo_counts = lexicon.pseudo_counts
    frequencies = lexicon.tokens + pseudo_counts
    model = HiddenMarkovModel.initial(frequencies, settings.states, settings.seed)
    log_likelihood = -np.inf
    while True:
        prev_log_likelihood = log_likelihood
        counts, log_likelihood = _expected_counts(sequences, model, settings.segment)
        model = HiddenMarkovModel.estimated(counts, pseudo_counts)
        if (
            log_likelihood - prev_log_likelihood
            <= settings.tolerance * lexicon.tokens.sum()
        ):
            return model


def _expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> tuple[np.ndarray, float]:
    def aggregate_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(model.table.size + 1)
        for batch in split_batches(batches, "symbols", _TRAINING_BATCH_BYTES):
            symbols, offsets = flatten_column(batch["symbols"], "uint16")
            total += np.append(*model.expected_counts(symbols, offsets, segment_length))
        return total

    total = tree_sum(
        sequences, aggregate_partition, (model.table.size + 1,), np.float64
    )
    return total[:-1].reshape(model.table.shape), total[-1]


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as ``symbols``, with token statistics and out-of-lexicon ``rare_words``.

    A token's probability given its symbol is (count + 1) / mass. ``log_counts`` and ``log_masses``
    sum the log10 numerators and denominators. ``log_counts`` does not yet include the rare words.
    """
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(vars(lexicon))

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        local_lexicon = Lexicon(**lexicon_broadcast.value)
        log_counts = np.log10(np.append(local_lexicon.counts, 0) + 1)
        log_masses = np.log10(local_lexicon.tokens + local_lexicon.pseudo_counts)
        log_end_mass = log_masses[_END]
        symbol_lookup = np.append(local_lexicon.symbols, 0).astype(np.uint16)
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            words, text_idx = _words(batch["text"])
            lexicon_idx = (
                pc.index_in(words, local_lexicon.words)
                .fill_null(len(local_lexicon.words))
                .to_numpy()
            )
            rare_idx = np.flatnonzero(lexicon_idx == len(local_lexicon.words))
            symbols = symbol_lookup[lexicon_idx]
            symbols[rare_idx] = _suffix_classes(words.take(rare_idx))
            n_words, n_rare = (
                np.bincount(idx, minlength=len(batch))
                for idx in (text_idx, text_idx[rare_idx])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": n_words + 1,
                    "n_common": n_words - n_rare + (local_lexicon.tokens[_END] > 0),
                    "log_counts": np.bincount(
                        text_idx, log_counts[lexicon_idx], len(batch)
                    )
                    + log_end_mass,
                    "log_masses": np.bincount(text_idx, log_masses[symbols], len(batch))
                    + log_end_mass,
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), words.take(rare_idx)
                    ),
                    "symbols": to_binary_column(
                        np.insert(symbols, np.cumsum(n_words), _END),
                        lengths_to_offsets(n_words + 1),
                    ),
                }
            )

    return texts.mapInArrow(
        encode_partition,
        f"{doc_id_ddl(texts)}, held_out boolean, n_tokens long, n_common long, log_counts double,"
        " log_masses double, rare_words array<string>, symbols binary",
    )


def _with_likelihood(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    @arrow_udf("double")
    def log_likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(model.log_likelihoods(*flatten_column(symbols, "uint16")))

    return encoded.withColumn("likelihood", log_likelihood("symbols")).drop(
        "symbols", "rare_words"
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.values, "")
    return (
        tokens.values.filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Map each word to a suffix class symbol by hashing its last two characters."""
    suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -2))
    hashes = [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
    return 1 + np.array(hashes, np.int64)[suffixes.indices.to_numpy()] % _CLASSES
