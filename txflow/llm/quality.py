"""Score document quality with weak supervision: a label model combines votes from heuristic rules.

Requiring every rule to pass would drop good documents on any rule's false positive. Instead, rules
vote or abstain, and votes are weighted by each rule's estimated accuracy on the corpus, so one
negative vote can be outweighed. Metrics are computed once, with built-in functions and no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txflow.llm import label_model
from txflow.llm.columns import (
    WORD_PATTERN,
    bind,
    broadcast_if_small,
    row_fingerprint,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from txflow.llm.label_model import ABSTAIN, BAD, GOOD
from txflow.llm.stop_words import STOP_WORDS
from txflow.sources.scratch import materialize

_WINDOW_WORDS = 5
_PLAIN_WORD_PATTERN = (
    r"""^[\p{Ps}\p{Pi}"'¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?[\p{Pe}\p{Pf}"']?[.,;:]?$"""
)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function with two SQL conditions on the metrics. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule(
        "repetition",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    QualityRule(
        "duplicate_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
    ),
    QualityRule(
        "stutter", "n_stutters > 4 + 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.8)",
        "n_distinct_words > 0.4 * n_words",
    ),
    QualityRule(
        "symbols", "n_symbols > 2 + 0.1 * n_words", "n_symbols < 0.02 * n_words"
    ),
    QualityRule(
        "digits", "n_digits > 40 + 0.2 * word_chars", "n_digits < 0.05 * word_chars"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    QualityRule(
        "shouting",
        "n_exclamations > 2 + 0.2 * n_words",
        "n_exclamations < 0.02 * n_words",
    ),
    QualityRule(
        "plain_words",
        "n_plain_words + 4 < 0.7 * n_words",
        "n_plain_words > 0.85 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_words >= 40 AND n_stop_words < 0.04 * n_words",
        "n_stop_words > 0.15 * n_words AND n_stop_words < 0.8 * n_words",
    ),
    QualityRule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
    ),
    QualityRule(
        "sentences",
        "n_words >= 100 AND n_sentences < 0.005 * n_words",
        "n_sentences > 0.02 * n_words AND n_sentences < 0.4 * n_words",
    ),
)

# Reject documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def score_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("*",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's passthrough columns (``carry``), quality metrics and keep/drop decision.

    ``quality`` is the posterior probability that the document is good, and ``objections`` lists the
    rules that voted ``BAD``. ``kept`` is true if ``base_failed`` is false and ``quality`` is at
    least ``min_probability``.

    Only ``text`` is read, without truncation, so other columns may be null. Null or empty text has
    no words and fails the base check. Duplicate rows each contribute votes and get the same result.
    Passthrough columns with an output column's name are overwritten. Empty input produces empty
    output.
    """
    text = text_or_empty()
    tokenized = docs.select(
        struct(*carry).alias("row"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = _quality_metrics(col("text"), col("words"), col("lines"), stop_words)
    metrics_df = materialize(
        tokenized.select(
            "row", *(value.cast("long").alias(name) for name, value in metrics.items())
        )
    )

    votes = [rule.vote() for rule in rules]
    quality = label_model.fit(metrics_df, votes).probability(array(*votes))
    failed_rules = (when(vote == BAD, rule.name) for rule, vote in zip(rules, votes))
    return unwrap_row(
        metrics_df,
        **{name: col(name) for name in metrics},
        base_failed=expr(BASE_FAILURE_CONDITION),
        kept=~expr(BASE_FAILURE_CONDITION) & (quality >= min_probability),
        quality=quality,
        objections=array_compact(array(*failed_rules)),
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``score_quality`` with these options, with all columns intact."""
    keyed = wrap_row(docs, key=row_fingerprint(), text=col("text"))
    rejected_keys = (
        score_quality(keyed, ["key"], **options).filter("NOT kept").select("key")
    )
    return keyed.join(broadcast_if_small(rejected_keys), "key", "left_anti").select(
        "row.*"
    )


def _quality_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_plain_words": size(
            F.filter(words, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
        ),
        "n_sentences": count_matches(r"[.!?](?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches("[0-9]"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }


def _window_starts(words: Column) -> Column:
    return sequence(lit(0), size(words) - _WINDOW_WORDS)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two n-grams share a hash. This lets most texts skip the n-gram sort."""
    hashes = transform(
        _window_starts(words),
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )
    has_duplicates = size(array_distinct(hashes)) <= size(words) - _WINDOW_WORDS
    return when(size(words) > _WINDOW_WORDS, has_duplicates).otherwise(False)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        content = concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(content.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_content, next_content = (
                get(ngrams, i + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_content) | (
                ngram["content"] == next_content
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    ngrams = sort_array(transform(_window_starts(words), build_ngram))
    return bind(bind(ngrams, find_duplicate_starts), count_covered_words)
