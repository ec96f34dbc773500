"""Build a trigram index and translate regular expressions into Boolean queries against it.

Follows Cox (2012). The index is partitioned by document: each row is a segment containing a few
hundred texts and the posting lists of their trigrams. Neither indexing nor searching needs a
shuffle, and posting lists stay short even for frequent trigrams. The index can be saved as Parquet
and reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    lit,
    try_element_at,
)

from txflow.llm.batches import Batches, split_batches, flatten_column, doc_id_ddl
from txflow.llm.columns import text_or_empty

# A trigram and a document's index within its segment are packed into one 32-bit sort key.
_SEGMENT_DOCUMENTS = 256
_SEGMENT_BYTES = 2**20

# A subexpression that matches more strings than this is treated as a wildcard.
_MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``needs_all``, otherwise an OR. Terms are trigrams or subqueries."""

    needs_all: bool
    terms: tuple[TrigramQuery | bytes, ...]

    def candidates(self, postings: Column) -> Column:
        """Return the indices of the documents in a segment that satisfy this query."""
        posting_lists = (
            (
                term.candidates(postings)
                if isinstance(term, TrigramQuery)
                else _get_posting_list(postings, term)
            )
            for term in self.terms
        )
        return reduce(array_intersect if self.needs_all else array_union, posting_lists)


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build one row per segment, with ``postings`` mapping trigrams to indices into ``documents``.

    Trigrams are computed over UTF-8 bytes with ASCII letters lowercased. Null text is indexed as
    an empty string.
    """

    def build_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SEGMENT_BYTES, _SEGMENT_DOCUMENTS):
            documents = pa.ListArray.from_arrays(
                [0, len(batch)], batch.to_struct_array()
            )
            yield pa.record_batch(
                {
                    "documents": documents,
                    "postings": _build_inverted_index(batch["text"]),
                }
            )

    return docs_df.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        build_segments,
        f"documents array<struct<{doc_id_ddl(docs_df)}, text string>>, postings map<int, array<short>>",
    )


def regex_to_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that all texts matching ``pattern`` satisfy, or None if none is derivable."""
    return _sequence_to_query(regex_syntax.parse(pattern, re.ASCII))


def _build_inverted_index(texts: pa.Array) -> pa.MapArray:
    data, offsets = flatten_column(pc.ascii_lower(texts), "uint8")
    data_u32 = data.astype(np.uint32)
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    keys = (
        data_u32[:-2] << 24 | data_u32[1:-1] << 16 | data_u32[2:] << 8 | doc_indices[2:]
    )
    keys = np.sort(keys[doc_indices[:-2] == doc_indices[2:]])
    keys = keys[_run_starts(keys)]
    starts = _run_starts(keys >> 8)
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(keys)), (keys & 255).astype(np.int16)
    )
    return pa.MapArray.from_arrays(
        [0, len(starts)], (keys[starts] >> 8).astype(np.int32), posting_lists
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def _get_posting_list(postings: Column, trigram: bytes) -> Column:
    posting_list = try_element_at(postings, lit(int.from_bytes(trigram)))
    return coalesce(posting_list, array().cast("array<short>"))


def _sequence_to_query(items: Iterable[tuple]) -> TrigramQuery | None:
    """AND together the queries for each run of expandable items and the subpatterns in between."""
    conjuncts, run_strings = [], {b""}
    for item in items:
        item_strings = _expand_item(item)
        if extended := _cross_concat(run_strings, item_strings):
            run_strings = extended
            continue
        conjuncts.append(_strings_to_query(run_strings))
        run_strings = item_strings or {b""}
        if item_strings is None:
            conjuncts.append(_subpattern_to_query(*item))
    terms = tuple(
        dict.fromkeys(filter(None, [*conjuncts, _strings_to_query(run_strings)]))
    )
    return TrigramQuery(True, terms) if terms else None


def _subpattern_to_query(opcode: int, operand: tuple) -> TrigramQuery | None:
    match str(opcode):
        case "SUBPATTERN":
            return (
                _sequence_to_query(operand[3]) if not operand[1] & re.UNICODE else None
            )
        case "BRANCH":
            branches = tuple(map(_sequence_to_query, operand[1]))
            return TrigramQuery(False, branches) if all(branches) else None
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _sequence_to_query(list(operand[2]) * min(operand[0], 3))
    return None


def _expand_item(item: tuple) -> set[bytes] | None:
    """Return all strings a parsed regex item matches, lowercased, or None if there are too many."""
    opcode, operand = item
    match str(opcode):
        case "LITERAL":
            return {chr(operand).encode(errors="surrogatepass").lower()}
        case "RANGE" if operand[1] - operand[0] < _MAX_ALTERNATIVES:
            first, last = operand
            return _union_alternatives(
                _expand_item(("LITERAL", codepoint))
                for codepoint in range(first, last + 1)
            )
        case "IN":
            return _union_alternatives(map(_expand_item, operand))
        case "BRANCH":
            return _union_alternatives(map(_expand_sequence, operand[1]))
        case "SUBPATTERN" if not operand[1] & re.UNICODE:
            return _expand_sequence(operand[3])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if operand[1] <= 3:
            min_count, max_count, body = operand
            return _union_alternatives(
                _expand_sequence(list(body) * n)
                for n in range(min_count, max_count + 1)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_cross_concat, map(_expand_item, items), {b""})


def _cross_concat(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_alternatives(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    merged = None if None in alternatives else set().union(*alternatives)
    return merged if merged and len(merged) <= _MAX_ALTERNATIVES else None


def _strings_to_query(strings: set[bytes]) -> TrigramQuery | None:
    if any(len(s) < 3 for s in strings):
        return None
    minimal_strings = (
        s for s in sorted(strings) if not any(other in s for other in strings - {s})
    )
    trigram_lists = (
        [s[start : start + 3] for start in range(len(s) - 2)] for s in minimal_strings
    )
    return TrigramQuery(
        False,
        tuple(
            TrigramQuery(True, tuple(dict.fromkeys(trigrams)))
            for trigrams in trigram_lists
        ),
    )
