"""The trigram index and the secret scan. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, transform

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, to_sorted_tuples
from txflow.llm import queries, secret_scan, trigrams
from txflow.llm.trigrams import TrigramQuery

SECRETS = {
    "assign": "API_Key' : \"not.a-real/one=",
    "access": "AKIA" + "X" * 12,
    "hex": "0f" * 16,
    "bearer": "Authorization: Bearer " + "x" * 24,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 9] * 3),
    "npm": "npm_" + "x" * 36,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 20,
    "url_password": "postgres://nobody:nothing@db.example.com",
}

NEAR_MISSES = [
    "token = short",
    "akia" + "X" * 12,
    "AKIA" + "X" * 11,
    "0f" * 15,
    "ſecret=12345678",
]


def holds(query: TrigramQuery | bytes | None, text: str) -> bool:
    if isinstance(query, TrigramQuery):
        return (all if query.needs_all else any)(
            holds(term, text) for term in query.terms
        )
    return query is None or query in text.encode().lower()


def expected_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (rule.kind, *span)
        for rule in secret_scan.SECRET_RULES
        for span in rule.spans(text or "")
    ]
    return sorted(spans, key=lambda span: span[1])


PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Ab", "é", "b", "[a-c]", "[^a]", ".", r"\d", "[aB1]", "(?i:cab)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(trigrams.regex_to_trigram_query(pattern), text)


def test_only_rule_without_trigrams_requires_full_scan(spark):
    unindexed_kinds = [
        rule.kind
        for rule in secret_scan.SECRET_RULES
        if not trigrams.regex_to_trigram_query(rule.pattern)
    ]
    assert unindexed_kinds == ["hex"]

    texts = [
        *(prose(seed) for seed in range(600)),
        "my Password",
        "pass word",
        "apikey",
    ]
    index_df = trigrams.build_index(make_documents(spark, enumerate(texts)).coalesce(1))
    positions = trigrams.regex_to_trigram_query(
        secret_scan.SECRET_RULES[0].pattern
    ).candidates(col("postings"))
    candidates_df = index_df.select(
        inline(transform(positions, lambda position: col("documents")[position]))
    )
    assert to_sorted_tuples(candidates_df, "text") == [("apikey",), ("my Password",)]


def test_indexed_search_matches_full_scan(spark, tmp_path):
    texts = [
        f"é😀 {prose(1, 9)} {secret} end"
        for secret in [*SECRETS.values(), *NEAR_MISSES]
    ]
    assert [[span[0] for span in expected_secret_spans(text)] for text in texts] == [
        *([kind] for kind in SECRETS),
        *([] for _ in NEAR_MISSES),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, prose(2, 200_000) + SECRETS["access"]], 100),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "spans", "documents", "postings"
    )
    trigrams.build_index(docs_df).write.parquet(str(tmp_path / "index"))
    expected = to_sorted_tuples(
        (doc_id, expected_secret_spans(text)) for doc_id, text in rows
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    for result_df in (secret_scan.find_secrets(docs_df), secret_scan.search(index_df)):
        assert (
            to_sorted_tuples(
                (doc_id, list(map(tuple, spans)))
                for doc_id, spans in result_df.collect()
            )
            == expected
        )
    assert secret_scan.find_secrets(make_documents(spark, [])).isEmpty()
    assert to_sorted_tuples(
        secret_scan.find_secrets(make_documents(spark, [(1, None)]))
    ) == [(1, [])]


def test_query_counts_and_hashes_spans_of_base_secret_kinds(spark, tmp_path):
    text = f"é token={SECRETS['hex']} {SECRETS['access']} {SECRETS['slack']} secret=token=1234567"
    make_documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:40,hex:8:40,access:41:57,assign:76:96"
    all_spans = "assign:2:40,hex:8:40,access:41:57,slack:58:75,assign:76:96"
    assert to_sorted_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 2, 1, 1, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
