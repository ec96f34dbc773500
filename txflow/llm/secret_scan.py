"""Scan texts for credentials using a trigram index.

Each rule's regex implies trigrams that any matching text must contain. Spark intersects their
posting lists, and the regex runs only on the resulting candidate documents. A rule with no required
trigrams, such as the one for bare hexadecimal keys, falls back to a full scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, sequence, size

from txflow.llm.batches import Batches, doc_id_ddl
from txflow.llm.trigrams import build_index, regex_to_trigram_query

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that finds the leftmost non-overlapping matches for one kind of secret.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. Character classes
    and case folding in ``pattern`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


BASE_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of common tokens and keys.
SECRET_RULES = (
    *BASE_SECRET_RULES,
    SecretRule("bearer", r"(?i)\bbearer +[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and detected secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based code point indices, and the end is exclusive. Spans are sorted by start,
    then by rule order. Spans from different rules may overlap.

    Text is scanned without truncation, and null or empty text has no spans. ``doc_id`` is passed
    through and may be null, and duplicate rows are preserved. All other columns are ignored,
    regardless of name. Empty input produces empty output.
    """
    return search(build_index(docs), rules)


def search(index: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """Scan a prebuilt trigram index for secrets. See ``find_secrets`` for the output format."""

    def verify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, candidates in zip(batch["documents"], batch["candidates"]):
                doc_ids, texts = documents.values.flatten()
                spans = _verified(texts.to_pylist(), rules, candidates.as_py())
                yield pa.record_batch(
                    {"doc_id": doc_ids, "spans": pa.array(spans, _SPANS_TYPE)}
                )

    queries = (regex_to_trigram_query(rule.pattern) for rule in rules)
    all_doc_indices = sequence(lit(0), size("documents") - 1).cast("array<short>")
    candidates = [
        query.candidates(col("postings")) if query else all_doc_indices
        for query in queries
    ]
    documents = index.select(inline("documents"))
    return index.select("documents", array(*candidates).alias("candidates")).mapInArrow(
        verify_batches,
        f"{doc_id_ddl(documents)}, spans array<struct<kind string, start long, end long>>",
    )


def _verified(
    texts: list[str], rules: Sequence[SecretRule], candidates: list[list[int]]
) -> list[list]:
    spans: list[list] = [[] for _ in texts]
    for rule, doc_indices in zip(rules, candidates):
        for doc_idx in doc_indices:
            spans[doc_idx] += (
                (rule.kind, *span) for span in rule.spans(texts[doc_idx])
            )
    return [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]
