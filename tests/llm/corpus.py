"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txflow.llm.statements import load_sql

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_FUNCTION_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba co di fu ga he jo ki lu ma ne po qui ra su ti vo wa xe zy".split()


def get_sample_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def prose(seed: int, words: int = 120) -> str:
    """Generate prose-like text that shares no passage with text from any other seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return stem + "." * (position % 9 == 8)

    return " ".join(map(generate_word, range(words)))


def replace_words(text: str, positions: Iterable[int], marker: object) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{marker}x{position}"
    return " ".join(words)


def split_words(text: str | None, fold: bool = True) -> list[str]:
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") if fold else text
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized or "")


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    document_rows = [
        (
            doc_id,
            text,
            "en" if text else None,
            *(source or [None]),
            text and len(text) or None,
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(document_rows, SCHEMA).coalesce(3)


# Nulls, empty and very long texts, a duplicate row, a duplicate ID, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\v\f\r "),
    (4, prose(4)),
    (4, prose(4)),
    (5, prose(5)),
    (5, prose(55)),
    (None, prose(6)),
    (None, None),
    (-7, prose(7, 60_000)),
    (8, "one"),
    (
        2**62,
        "ÉCOLE école İ 😀 \xa0 漢字 \x00 \x1c a  b \n\n c \N{EM SPACE} <|endoftext|>  'tis ",
    ),
]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    intermediate_columns = [
        "row",
        "key",
        "lines",
        "words",
        "place",
        "count",
        "vertex",
        "a.b",
    ]
    return df.withColumns(dict.fromkeys([*intermediate_columns, *names], lit("mine")))


def to_sorted_tuples(rows: DataFrame | Iterable, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)


def run_reference_query(
    query_name: str, data_dir: str
) -> tuple[list[str], list[tuple]]:
    """Run the named DuckDB reference query and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(load_sql(query_name))
        return result.columns, to_sorted_tuples(result.fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
