"""Format-preserving pseudonyms. All personal data here is made up for the test."""

from __future__ import annotations

import datetime
import itertools
import re

import pytest
from pyspark.sql.functions import Column, col, lit

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, to_sorted_tuples
from txflow.llm import pseudonyms, queries, tables
from txflow.llm.feistel import FeistelCipher

KEY = "made up for the test"

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "social_security",
    "192.0.2.41": "ip_address",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
    "29 February 1984": "date",
    "Zoé.Doe7@mail.example.com": "email",
    "ZOÉ.DOE7@MAIL.EXAMPLE.COM": "email",
}

INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "1492-10-12",
    "version 4.0.1 costs 1,299.50",
    "0.4111111111111111",
    "x4111111111111111",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    docs_df = make_documents(
        spark, enumerate(f"see ({value}). And {value}" for value in values)
    )
    rows = pseudonyms.pseudonymise(docs_df, KEY).orderBy("doc_id").collect()
    return dict(zip(values, rows))


def pseudonym(rows_by_value: dict, value: str) -> str:
    return rows_by_value[value].pseudonyms[0].value


def shape(value: str) -> str:
    return re.sub(
        r"\d", "9", re.sub(r"[^\W\d]", lambda match: "aA"[match[0].isupper()], value)
    )


def test_replaces_valid_identifiers_preserving_format(replaced):
    for value, kind in VALID_IDENTIFIERS.items():
        replacement = pseudonym(replaced, value)
        assert to_sorted_tuples(replaced[value].pseudonyms) == [(kind, replacement)] * 2
        assert replaced[value].text == f"see ({replacement}). And {replacement}"
        assert replacement != value and (
            "February" in value or shape(replacement) == shape(value)
        )


def test_leaves_invalid_identifiers_unchanged(replaced):
    for value in INVALID_IDENTIFIERS:
        assert replaced[value].text == f"see ({value}). And {value}"
        assert replaced[value].pseudonyms == []


def test_detects_identifiers_adjacent_to_words_and_years(spark):
    values = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "4111 1111 1111 1111"]
    templates = ["{}", "IBAN {} BIC ABCDEFGH", "{} EUR 20", "{} 2024", "since 2021 {}"]
    cases = list(itertools.product(values, templates))
    docs_df = make_documents(
        spark, enumerate(template.format(value) for value, template in cases)
    )
    rows = pseudonyms.pseudonymise(docs_df, KEY).orderBy("doc_id").collect()
    texts = {case: row.text for case, row in zip(cases, rows)}
    for (value, template), text in texts.items():
        assert value not in text and text == template.format(texts[value, "{}"])


def test_pseudonyms_are_valid_and_consistent_across_formats(replaced):
    card = pseudonym(replaced, "4111111111111111")
    assert card == pseudonym(replaced, "4111 1111 1111 1111").replace(" ", "")
    luhn_terms = (
        int(digit) * (1 + position % 2) for position, digit in enumerate(card[::-1])
    )
    assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0

    iban = pseudonym(replaced, "GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )

    date = datetime.date.fromisoformat(pseudonym(replaced, "1984-02-29"))
    assert pseudonym(replaced, "29.02.1984") == f"{date:%d.%m.%Y}"
    assert pseudonym(replaced, "29 February 1984") == f"{date.day} {date:%B %Y}"

    international, national = (
        pseudonym(replaced, phone) for phone in ("+1 (202) 555-0143", "202-555-0143")
    )
    assert re.sub(r"\D", "", international) == "1" + national.replace("-", "")
    email = pseudonym(replaced, "Zoé.Doe7@mail.example.com")
    assert email.upper() == pseudonym(replaced, "ZOÉ.DOE7@MAIL.EXAMPLE.COM")


def test_cipher_is_key_dependent_permutation(spark):
    radices = [3, 10, 1, 7]
    values = list(itertools.product(*map(range, radices)))
    plaintext_df = spark.createDataFrame(
        [(list(value),) for value in values], "plain array<long>"
    )

    def apply_cipher(cipher: FeistelCipher, column: str) -> Column:
        return cipher.digits(col(column), lit(radices), lit("tweak"))

    rows = (
        plaintext_df.withColumns(
            {
                "one": apply_cipher(FeistelCipher(KEY), "plain"),
                "two": apply_cipher(FeistelCipher("b"), "plain"),
            }
        )
        .withColumn("back", apply_cipher(FeistelCipher(KEY, inverse=True), "one"))
        .collect()
    )
    assert sorted(tuple(row.one) for row in rows) == values
    assert all(row.back == row.plain for row in rows)
    assert sum(row.one in (row.plain, row.two) for row in rows) < 10


def test_round_trip_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS, "192.0.2.41, " * 3_000], 100
        ),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "findings", "pseudonyms"
    )
    pseudonymised_df = pseudonyms.pseudonymise(docs_df, KEY, pseudonyms.ALL_PII_KINDS)
    assert not corpus.uses_python_udf(
        pseudonymised_df
    ) and "Exchange" not in corpus.get_executed_plan(pseudonymised_df)
    assert (
        pseudonymised_df.filter("size(pseudonyms) > 0").count()
        == len(VALID_IDENTIFIERS) + 2
    )
    restored_df = pseudonyms.depseudonymise(
        pseudonymised_df, KEY, pseudonyms.ALL_PII_KINDS
    )
    assert to_sorted_tuples(restored_df) == to_sorted_tuples(docs_df.drop("pseudonyms"))
    assert pseudonyms.pseudonymise(make_documents(spark, []), KEY, ["email"]).isEmpty()


def test_query_replaces_emails_phone_numbers_and_ip_addresses(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    original_texts = dict(
        to_sorted_tuples(tables.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    pii_pattern = re.compile(
        r"\w\S*@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", re.IGNORECASE
    )
    assert sum(bool(pii_pattern.search(text)) for text in original_texts.values()) > 20
    for doc_id, text, n_replaced in queries.pseudonymised_texts(
        spark, data_dir
    ).collect():
        assert not any(
            value in text for value in pii_pattern.findall(original_texts[doc_id])
        )
        assert len(text) == len(original_texts[doc_id]) and (
            text == original_texts[doc_id]
        ) == (n_replaced == 0)
