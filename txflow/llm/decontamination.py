"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are projected into a shared latent semantic space. Sliding windows over each
document become candidates if they have high cosine similarity to an item, which tolerates
reordering and small edits. Windows where an exact n-gram match starts are also candidates, since a
short excerpt of a long item has low similarity. A candidate is a leak if it has such an n-gram
match, if the longest common subsequence (LCS) covers most of the item's words, or if a shorter LCS
is found with the item's answer nearby.

Texts are read once and materialized as word hashes. Later passes scan the hashes without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from txflow.llm.batches import Batches, split_batches, flatten_column
from txflow.llm.columns import (
    broadcast_if_small,
    row_fingerprint,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from txflow.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    build_passage_terms,
    hash_words,
)
from txflow.llm.quotes import QuoteIndex
from txflow.sources.scratch import Scratch, materialize

# Windows overlap by 50%. Items are split into passages no longer than the largest window, and each
# passage is searched using the window size closest to its length.
_WINDOW_SIZES = (PASSAGE_WORDS // 4, PASSAGE_WORDS // 2, PASSAGE_WORDS)

# Number of trailing words used as the answer when a passage has none, as in a completion task.
_CLOSING_WORDS = 4

# Maximum number of words between a short item and its answer.
_ANSWER_GAP = _WINDOW_SIZES[0]

_BATCH_BYTES = 2**20
_MAX_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class LeakCriteria:
    """Parameters for candidate retrieval and leak verification.

    A passage matches if ``min_share`` of its words occur in order within a window ``stretch`` times
    its length. At least ``min_matched`` words must match, or all of them if the passage is shorter.
    It also matches on ``min_run`` consecutive words of the item, or on the answer together with
    ``min_share_with_answer`` of the other words. Items shorter than ``min_words`` require an exact
    match with the answer nearby. If such an item has no answer, its last four words are used
    instead, so it needs at least five. The benchmark is sent to tasks in blocks of about
    ``block_passages`` passages; the block size does not affect results.
    """

    rank: int = 56
    terms: int = 2**15
    min_cosine: float = 0.25
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_matched: int = 11
    min_run: int = 13
    min_words: int = 8
    stretch: float = 1.5
    block_passages: int = 50_000


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (items matched) and ``leak`` (best match) to each row.

    ``leak`` is a struct of ``item_id``, ``share`` (fraction of words matched in order), ``cosine``
    and ``word`` (starting word offset in the document). ``benchmark_df`` has ``item_id``, ``text``
    and optionally ``answer``. Matching ignores case, punctuation and Unicode normalization form.

    Texts are never truncated. Null or empty documents are clean, and null or empty items never
    match. IDs may be null. Duplicate rows get identical results, duplicate items count once, and
    ties for the best match go to the larger item ID. Result columns replace input columns of the
    same name; other columns are unchanged. An empty corpus returns no rows, and an empty benchmark
    marks every document clean.
    """
    best_match = F.max(struct("share", "cosine", "item_id", "word"))
    leaks_df = _find_leaks(docs_df, benchmark_df, criteria).groupBy("key")
    leaks_df = leaks_df.agg(
        count_distinct(struct("item_id")).alias("n_items"), best_match.alias("leak")
    )
    keyed_df = wrap_row(docs_df, key=row_fingerprint())
    return unwrap_row(
        keyed_df.join(broadcast_if_small(materialize(leaks_df)), "key", "left"),
        contaminated=col("leak").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        leak=col("leak"),
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows that ``flag_leaks`` would mark as contaminated, leaving the rest unchanged."""
    leak_keys_df = broadcast_if_small(
        _find_leaks(docs_df, benchmark_df, criteria).select("key")
    )
    return (
        wrap_row(docs_df, key=row_fingerprint())
        .join(leak_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return one row per document-passage match, with the document identified by ``key``."""
    answer = text_or_empty("answer") if "answer" in benchmark_df.columns else lit("")
    with Scratch(docs_df.sparkSession) as scratch:
        hashed_docs_df = docs_df.select(
            row_fingerprint().alias("key"), _hash_text(text_or_empty()).alias("words")
        )
        items_df = benchmark_df.select(
            "item_id",
            _hash_text(text_or_empty()).alias("words"),
            _hash_text(answer).alias("answer"),
        )
        hashed_docs_df, passages_df = scratch.store(hashed_docs_df), scratch.store(
            _split_passages(items_df, criteria)
        )
        space = LatentSpace.fit(
            [hashed_docs_df, passages_df], criteria.rank, criteria.terms
        )

        num_blocks = max(1, math.ceil(passages_df.count() / criteria.block_passages))
        block_id = pmod(xxhash64(*passages_df.columns), num_blocks)
        block_dfs = (passages_df.filter(block_id == i) for i in range(num_blocks))
        return reduce(
            DataFrame.union,
            (
                _search_benchmark_block(hashed_docs_df, df, space, criteria)
                for df in block_dfs
            ),
        )


def _hash_text(text: Column) -> Column:
    @arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_words(value.as_py()).tobytes() for value in texts), pa.binary()
        )

    return hash_words_udf(text)


def _split_passages(items_df: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Split each item's ``words`` (4-byte hashes) into passages of roughly equal length.

    ``before`` and ``after`` hold enough context to match n-grams that span a passage boundary.
    """

    def slice_words(start: Column, stop: Column) -> Column:
        return substr(
            "words", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")
        )

    num_words = floor(length("words") / 4)
    num_passages = ceil(num_words / _WINDOW_SIZES[-1])
    has_question = (length("answer") > 0) | (num_words > _CLOSING_WORDS)
    is_searchable = (num_words > 0) & (has_question | (num_words >= criteria.min_words))
    passage_indices = when(is_searchable, sequence(lit(0), num_passages - 1))
    start, stop = (
        floor(num_words * (col("number") + offset) / num_passages) for offset in (0, 1)
    )
    overlap = criteria.min_run - 1
    exploded_df = items_df.select("*", explode(passage_indices).alias("number"))
    return exploded_df.select(
        "item_id",
        slice_words(start, stop).alias("words"),
        "answer",
        slice_words(greatest(start - overlap, lit(0)), start).alias("before"),
        slice_words(stop, least(stop + overlap, num_words)).alias("after"),
    ).distinct()


def _search_benchmark_block(
    hashed_docs_df: DataFrame,
    passages_df: DataFrame,
    space: LatentSpace,
    criteria: LeakCriteria,
) -> DataFrame:
    """Search all documents for one block of benchmark passages and materialize the matches."""
    block = passages_df.toArrow().combine_chunks()

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        columns = (
            (
                np.frombuffer(value, np.uint32).tolist()
                for value in block[name].to_pylist()
            )
            for name in ("words", "answer", "before", "after")
        )
        passages = [
            BenchmarkPassage(words, answer, criteria, before, after)
            for words, answer, before, after in zip(*columns)
        ]
        vector_index = PassageIndex(block["words"].combine_chunks(), fetch_space())
        ngram_index = QuoteIndex(
            (passage.quotable, passage.quote_length) for passage in passages
        )
        # Short items require an exact match, so exclude them from cosine similarity retrieval.
        is_short = [passage.is_short for passage in passages]
        min_cosines = np.where(is_short, np.inf, criteria.min_cosine).astype(np.float32)
        for batch in split_batches(batches, "words", _BATCH_BYTES):
            words, offsets = flatten_column(batch["words"], "uint32")
            best_matches: dict[tuple[int, int], tuple] = {}
            ngram_matches = list(ngram_index.find(words, offsets))
            candidates = vector_index.candidates(
                words, offsets, min_cosines, ngram_matches
            )
            for doc_idx, passage_idx, midpoint, cosine in candidates:
                if match := passages[passage_idx].match(
                    words[offsets[doc_idx] : offsets[doc_idx + 1]], midpoint
                ):
                    scored_match = (match[0], cosine, match[1])
                    best_matches[doc_idx, passage_idx] = max(
                        scored_match,
                        best_matches.get((doc_idx, passage_idx), scored_match),
                    )
            if best_matches:
                (doc_indices, passage_indices), metrics = zip(*best_matches), map(
                    list, zip(*best_matches.values())
                )
                ids = batch["key"].take(list(doc_indices)), block["item_id"].chunk(
                    0
                ).take(list(passage_indices))
                column_names = ["key", "item_id", "share", "cosine", "word"]
                yield pa.record_batch([*ids, *metrics], column_names)

    item_id_type = dict(passages_df.dtypes)["item_id"]
    schema = (
        f"key binary, item_id {item_id_type}, share double, cosine double, word long"
    )
    with space.shared(hashed_docs_df.sparkSession) as fetch_space:
        return materialize(hashed_docs_df.mapInArrow(search_partition, schema))


class PassageIndex:
    """Latent vector index of benchmark passages for similarity search against document windows.

    Each vector is scaled so that the passage scores 1 against itself. Scores therefore estimate the
    cosine similarity of the full TF-IDF vectors, regardless of how much the projection retains.
    """

    def __init__(self, passages: pa.Array, space: LatentSpace) -> None:
        words, offsets = flatten_column(passages, "uint32")
        latent_vectors, sq_norms = space.project(
            build_passage_terms(words, offsets, len(space.idf))[0]
        )
        latent_sq_norms = np.maximum(np.square(latent_vectors).sum(axis=1), 1e-12)
        self._space = space
        self._vectors = latent_vectors * (np.sqrt(sq_norms) / latent_sq_norms)[:, None]
        self._levels = np.abs(np.log(np.diff(offsets)[:, None] / _WINDOW_SIZES)).argmin(
            axis=1
        )

    def candidates(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        min_cosines: np.ndarray,
        ngram_matches: list[tuple],
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, passage index, window midpoint, cosine) for each candidate window.

        ``min_cosines`` holds a similarity threshold per passage. A window where one of the
        ``ngram_matches`` from a ``QuoteIndex`` starts is a candidate regardless of similarity.
        """
        term_rows, row_offsets = build_passage_terms(
            words, offsets, len(self._space.idf)
        )
        half_vectors, half_sq_norms = self._space.project(
            term_rows.reshape(-1, _WINDOW_SIZES[0] // 2)
        )
        for level, window_size in enumerate(_WINDOW_SIZES):
            # A window spans two adjacent half-windows of one document. Each level merges them pairwise.
            if level:
                half_vectors, half_sq_norms = (
                    half_vectors[0::2] + half_vectors[1::2],
                    half_sq_norms[0::2] + half_sq_norms[1::2],
                )
            doc_offsets = row_offsets * (2 * PASSAGE_WORDS // window_size)
            doc_indices = np.repeat(
                np.arange(len(doc_offsets) - 1), np.diff(doc_offsets)
            )
            window_vectors, sq_norms = (
                _add_next_row(values, doc_offsets)
                for values in (half_vectors, half_sq_norms)
            )
            window_vectors /= np.sqrt(np.maximum(sq_norms, 1))[:, None]
            midpoints = (np.arange(len(doc_indices)) - doc_offsets[doc_indices] + 1) * (
                window_size // 2
            )

            passage_indices = np.flatnonzero(self._levels == level)
            passage_vectors = self._vectors[passage_indices].T
            batch_size = _MAX_SCORES_PER_BATCH // (len(passage_indices) + 1) + 1
            matches_by_batch = defaultdict(list)
            for doc_idx, pos, matched_passages in ngram_matches:
                batch_idx, window_idx = divmod(
                    int(doc_offsets[doc_idx]) + pos // (window_size // 2), batch_size
                )
                matches_by_batch[batch_idx * batch_size].append(
                    (window_idx, matched_passages)
                )
            for start in range(0, len(window_vectors), batch_size):
                cosines = window_vectors[start : start + batch_size] @ passage_vectors
                is_candidate = cosines >= min_cosines[passage_indices]
                for window_idx, matched_passages in matches_by_batch[start]:
                    matched_cols = passage_indices.searchsorted(
                        matched_passages[self._levels[matched_passages] == level]
                    )
                    is_candidate[window_idx, matched_cols] = True
                rows, cols = np.divmod(
                    np.flatnonzero(is_candidate), len(passage_indices) or 1
                )
                candidate_fields = (
                    doc_indices[start + rows],
                    passage_indices[cols],
                    midpoints[start + rows],
                )
                yield from zip(
                    *(
                        field.tolist()
                        for field in (*candidate_fields, cosines[rows, cols])
                    )
                )


def _add_next_row(values: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Sum each row with the next, without crossing the document boundaries in ``doc_offsets``."""
    sums = values.copy()
    sums[:-1] += values[1:]
    last_rows = doc_offsets[doc_offsets > 0] - 1
    sums[last_rows] = values[last_rows]
    return sums


@dataclass(frozen=True)
class BenchmarkPassage:
    """A benchmark passage and its item's answer (possibly empty), stored as word hashes.

    Exact n-gram matches may extend into the item's context ``before`` and ``after`` the passage.
    """

    words: list[int]
    answer: list[int]
    criteria: LeakCriteria
    before: Sequence[int] = ()
    after: Sequence[int] = ()

    @property
    def quotable(self) -> list[int]:
        return [*self.before, *self.words, *self.after]

    @property
    def is_short(self) -> bool:
        return len(self.quotable) < self.criteria.min_words

    @property
    def quote_length(self) -> int:
        return len(self.words) if self.is_short else self.criteria.min_run

    def match(self, doc_words: np.ndarray, midpoint: int) -> tuple[float, int] | None:
        """Return (fraction matched in order, start offset) for a leak near ``midpoint``, or None."""
        if self.is_short:
            return self._match_whole(doc_words, midpoint)
        words = self.words
        words_with_context = self.quotable
        criteria = self.criteria
        window_size = math.ceil(len(words) * criteria.stretch)
        margin = max(window_size, criteria.min_run) + _WINDOW_SIZES[0]
        start = max(0, midpoint - margin)
        region = doc_words[start : midpoint + margin + len(self.answer)].tolist()
        if lcs_length(words_with_context, region) < min(
            criteria.min_words, criteria.min_run
        ):
            return None
        num_matched, offset = _find_best_window(words, region, window_size)
        is_leak = (
            num_matched
            >= max(
                criteria.min_share * len(words), min(criteria.min_matched, len(words))
            )
            or _ngrams(words_with_context, criteria.min_run)
            & _ngrams(region, criteria.min_run)
            or self._is_answered_in(region, window_size)
        )
        return (num_matched / len(words), start + offset) if is_leak else None

    def _match_whole(
        self, doc_words: np.ndarray, midpoint: int
    ) -> tuple[float, int] | None:
        """Match a short item exactly, requiring its answer, if any, to appear nearby.

        The answer must be outside the matched span, since a question may list it as a choice.
        """
        answer = tuple(self.answer)
        margin = _ANSWER_GAP + len(self.answer)
        for start in range(max(0, midpoint - _WINDOW_SIZES[-1] // 2), midpoint + 1):
            stop = start + len(self.words)
            if doc_words[start:stop].tolist() != self.words:
                continue
            contexts = (
                doc_words[max(0, start - margin) : start],
                doc_words[stop : stop + margin],
            )
            if not answer or any(
                answer in _ngrams(context.tolist(), len(answer)) for context in contexts
            ):
                return 1.0, start
        return None

    def _is_answered_in(self, region: list[int], window_size: int) -> bool:
        question = self.words if self.answer else self.words[:-_CLOSING_WORDS]
        answer = tuple(self.answer or self.words[-_CLOSING_WORDS:])
        min_matched = max(
            self.criteria.min_share_with_answer * len(question), self.criteria.min_words
        )
        has_answer = answer in _ngrams(region, len(answer))
        return (
            has_answer
            and _find_best_window(question, region, window_size)[0] >= min_matched
        )


def _ngrams(words: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(n))))


def _find_best_window(
    words: list[int], region: list[int], window_size: int
) -> tuple[int, int]:
    """Return (LCS length, start offset) of the window in ``region`` that best matches ``words``."""
    vocabulary = set(words)
    starts = (pos for pos, word in enumerate(region) if word in vocabulary)
    scored_windows = (
        (lcs_length(words, region[pos : pos + window_size]), pos) for pos in starts
    )
    return max(scored_windows, default=(0, 0))


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length using the bit-parallel method of Hyyrö (2004)."""
    position_masks: dict = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    full_mask = unmatched = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()
