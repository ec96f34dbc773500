"""Latent semantic analysis using a randomised SVD of the passage-level TF-IDF matrix.

The matrix is never materialized. Following Halko, Martinsson and Tropp (2011), it is only
multiplied by a tall-and-skinny matrix and then by its own transpose. Each partition computes this
product for its passages, and the fixed-size results are summed. Feature hashing maps words to a
fixed number of terms.
"""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txflow.llm.batches import (
    Batches,
    split_batches,
    flatten_column,
    lengths_to_offsets,
    tree_sum,
)

PASSAGE_WORDS = 64

# Term 0 is reserved for padding and has zero weight.
_PADDING = 0

_BATCH_BYTES = 4 * 2**20
_OVERSAMPLING = 8

# Number of vectors to gather and sum at a time, small enough to stay in the CPU cache.
_VECTOR_BATCH_SIZE = 1024

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each word, ignoring case, punctuation and Unicode form."""
    if not text.isascii():
        text = _OTHER_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    words = text.casefold().encode().translate(_ASCII_PUNCTUATION).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


@dataclass(frozen=True)
class LatentSpace:
    """Per-term inverse passage frequencies (``idf``) and IDF-weighted latent ``vectors``."""

    idf: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpora: Sequence[DataFrame],
        rank: int,
        terms: int,
        passes: int = 2,
        seed: int = 0,
    ) -> LatentSpace:
        """Fit the space on materialized DataFrames of hashed ``words`` (see ``hash_words``).

        Each corpus gets the same total weight, so a large one doesn't dominate a small one.
        """
        frequencies = [_count_passage_frequencies(corpus, terms) for corpus in corpora]
        total_frequencies = sum(frequencies)
        idf = np.log(
            (total_frequencies[_PADDING] + 2) / (total_frequencies + 1)
        ).astype(np.float32)
        idf[_PADDING] = 0

        weighted_corpora = (
            corpus.select(
                "words", lit(1 / max(int(counts[_PADDING]), 1)).alias("weight")
            )
            for corpus, counts in zip(corpora, frequencies)
        )
        texts = reduce(DataFrame.union, weighted_corpora)
        rng = np.random.default_rng(seed)
        basis = rng.standard_normal((terms, rank + _OVERSAMPLING), np.float32)
        for _ in range(passes):
            basis *= idf[:, None]
            basis, variances = _left_svd(cls(idf, basis)._gram_product(texts))
        # The leading components mostly encode the language, so scale them down to the median variance.
        median_variance = np.median(variances[variances >= 1e-4 * variances[0]]) + 1e-30
        basis *= np.sqrt(median_variance / np.maximum(variances, median_variance))
        return cls(idf, basis[:, :rank] * idf[:, None])

    def project(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's latent vector and the sum of its squared IDF weights."""
        return _sum_vectors_by_row(self.vectors, passages), np.square(self.idf)[
            passages
        ].sum(axis=1)

    @contextmanager
    def shared(self, spark: SparkSession) -> Iterator[Callable[[], LatentSpace]]:
        """Broadcast this space and yield a getter for tasks. Destroy the broadcast on normal exit."""
        space_broadcast = spark.sparkContext.broadcast((self.idf, self.vectors))
        yield lambda: LatentSpace(*space_broadcast.value)
        space_broadcast.destroy()

    def _gram_product(self, texts: DataFrame) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where A has one row per passage with squared norm ``weight``."""

        def aggregate_partition(batches: Batches) -> np.ndarray:
            space = get_space()
            total = np.zeros_like(space.vectors)
            for batch in split_batches(batches, "words", _BATCH_BYTES):
                passages, passage_offsets = build_passage_terms(
                    *flatten_column(batch["words"], "uint32"), len(space.idf)
                )
                weights = np.repeat(
                    batch["weight"].to_numpy(), np.diff(passage_offsets)
                ).astype(np.float32)
                projections, squared_norms = space.project(passages)
                _accumulate_term_vectors(
                    total, passages, projections * (weights / squared_norms)[:, None]
                )
            return total * space.idf[:, None]

        with self.shared(texts.sparkSession) as get_space:
            return tree_sum(texts, aggregate_partition, self.vectors.shape, np.float32)


def build_passage_terms(
    word_hashes: np.ndarray, offsets: np.ndarray, terms: int
) -> tuple[np.ndarray, ...]:
    """Split texts into passages, returning a row of term ids per passage and row offsets per text.

    Terms are deduplicated within each passage. Duplicates and the unused end of a text's last
    passage are filled with padding.
    """
    lengths = np.diff(offsets)
    passage_offsets = lengths_to_offsets(-(-lengths // PASSAGE_WORDS))
    passages = np.full((passage_offsets[-1], PASSAGE_WORDS), _PADDING, np.int32)
    shifts = np.repeat(passage_offsets[:-1] * PASSAGE_WORDS - offsets[:-1], lengths)
    passages.ravel()[np.arange(len(word_hashes)) + shifts] = (
        1 + word_hashes % np.uint32(terms - 1)
    )

    sorted_keys = np.sort(
        passages * PASSAGE_WORDS + np.arange(PASSAGE_WORDS, dtype=np.int32)
    )
    rows, columns = np.nonzero(sorted_keys[:, 1:] ^ sorted_keys[:, :-1] < PASSAGE_WORDS)
    passages[rows, sorted_keys[rows, columns + 1] % PASSAGE_WORDS] = _PADDING
    return passages, passage_offsets


def _left_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a tall matrix's left singular vectors and singular values from its Gram matrix.

    Vectors beyond the matrix's rank are zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.einsum("ti,tj->ij", matrix, matrix, dtype=np.float64)
    )
    sigma = np.sqrt(np.maximum(eigenvalues[::-1], 0))
    inv_sigma = np.divide(
        1, sigma, out=np.zeros_like(sigma), where=sigma > 1e-6 * sigma[0]
    )
    return matrix @ (eigenvectors[:, ::-1] * inv_sigma).astype(np.float32), sigma


def _count_passage_frequencies(corpus: DataFrame, terms: int) -> np.ndarray:
    """Count the passages containing each term. The padding index holds the total passage count."""

    def aggregate_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(terms, np.int64)
        for batch in split_batches(batches, "words", _BATCH_BYTES):
            passages, _ = build_passage_terms(
                *flatten_column(batch["words"], "uint32"), terms
            )
            total += np.bincount(passages[passages != _PADDING], minlength=terms)
            total[_PADDING] += len(passages)
        return total

    return tree_sum(corpus.select("words"), aggregate_partition, (terms,), np.int64)


def _sum_vectors_by_row(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    sums = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    step = _VECTOR_BATCH_SIZE // indices.shape[1]
    for start in range(0, len(indices), step):
        gathered = vectors.take(indices[start : start + step].T, axis=0)
        gathered.sum(axis=0, out=sums[start : start + step])
    return sums


def _accumulate_term_vectors(
    total: np.ndarray, passages: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each passage's vector, in place, to the row of ``total`` for each of its terms.

    Occurrences are sorted by term and tree-reduced in groups of eight to one vector per term.
    """
    keys = passages.astype(np.int64) << 32 | np.arange(len(passages))[:, None]
    keys = np.sort(keys[passages != _PADDING])
    counts = np.bincount(keys >> 32)
    terms = np.flatnonzero(counts)
    vector_idx = keys & 0xFFFFFFFF
    counts = counts[terms]
    while len(terms):
        n_groups = -(-counts // 8)
        shifts = np.repeat(
            lengths_to_offsets(n_groups)[:-1] * 8 - lengths_to_offsets(counts)[:-1],
            counts,
        )
        padded_idx = np.full(n_groups.sum() * 8, len(vectors))
        padded_idx[np.arange(len(vector_idx)) + shifts] = vector_idx
        vectors = _sum_vectors_by_row(
            np.pad(vectors, [(0, 1), (0, 0)]), padded_idx.reshape(-1, 8)
        )
        is_reduced = np.repeat(n_groups == 1, n_groups)
        total[terms[n_groups == 1]] += vectors[is_reduced]
        terms = terms[n_groups > 1]
        counts = n_groups[n_groups > 1]
        vector_idx = np.flatnonzero(~is_reduced)
