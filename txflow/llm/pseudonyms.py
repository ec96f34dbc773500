"""Pseudonymise personally identifiable information (PII) with format-preserving encryption.

Each value is matched by regex, validated, and mapped to a valid value of the same format by a keyed
permutation. Equal values get the same pseudonym in every document, regardless of punctuation, and
distinct values never collide. No lookup table or shuffle is needed, and only built-in Spark
functions are used.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    explode_outer,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from txflow.llm.columns import bind, unwrap_row, wrap_row
from txflow.llm.feistel import FeistelCipher

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Dates are permuted among the 17 * 4,297 days of the years 1900 to 2099.
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# A match cannot start or end inside a word or decimal number. A date may be followed by a time.
_START_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_END_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.[0-9])|(?=T[0-9]{2}:))"

# Countries whose IBANs end with a full four-character group, keyed by IBAN length. The length is
# the only way to separate these IBANs from a following word or year.
_FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_FULL_GROUP_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _FULL_GROUP_IBAN_COUNTRIES.items()
)

_YEAR_BEFORE_CARD_PATTERN = r"(?:19|20)\d\d(?:[ -]\d{4}){4}"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. ``pseudonym`` returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(cipher.characters(local_part, lower(domain)), lit("@"), domain)


def _pseudonymise_luhn_number(
    value: Column, cipher: FeistelCipher, passes_luhn: bool
) -> Column:
    """Pseudonymise the middle digits, and adjust the last digit to preserve the Luhn checksum."""

    def replace(digits: Column) -> Column:
        middle = cipher.characters(
            substr(digits, lit(2), F.length(digits) - 2), lit("card")
        )
        replaced = bind(
            concat(substring(digits, 1, 1), middle),
            lambda payload: concat(
                payload,
                pmod(
                    _luhn_checksum(digits) - _luhn_checksum(concat(payload, lit("0"))),
                    10,
                ),
            ),
        )
        return when(
            (_luhn_checksum(digits) == 0) == passes_luhn,
            _restore_separators(replaced, value),
        )

    return bind(_strip_separators(value), replace)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""

    def replace(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        check_digits = substring(iban, 3, 2)
        account = substr(iban, lit(5))
        replaced = bind(
            cipher.characters(account, country),
            lambda new_account: concat(
                country, _iban_check_digits(country, new_account), new_account
            ),
        )
        return when(
            _iban_check_digits(country, account) == check_digits,
            _restore_separators(replaced, value),
        )

    return bind(_strip_separators(value), replace)


def _pseudonymise_national_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a ten-digit North American number, preserving the country code if present."""
    digits = _strip_separators(value)
    number = cipher.characters(right(digits, lit(10)), lit("phone"))
    return _restore_separators(
        concat(left(digits, F.length(digits) - 10), number), value
    )


def _pseudonymise_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a number of 8 to 15 digits, preserving the first two (country or region)."""
    digits = _strip_separators(value)
    country = substring(digits, 1, 2)
    replaced = concat(country, cipher.characters(substr(digits, lit(3)), country))
    return when(F.length(digits).between(8, 15), _restore_separators(replaced, value))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a valid SSN: no field is zero, and the area is neither 666 nor above 899."""

    def format_ssn(digits: Column) -> Column:
        area = digits[0] + when(digits[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    permuted = cipher.digits(digits, lit([898, 99, 9999]), lit("social security"))
    return when(is_valid, bind(permuted, format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address. Each octet keeps its digit count and is at most 255."""

    def lookup_by_length(octets: Column, choices: list[int]) -> Column:
        return transform(
            octets, lambda octet: lit(choices)[F.length(octet.cast("string")) - 1]
        )

    def replace(octets: Column) -> Column:
        lower_bounds = lookup_by_length(octets, [0, 10, 100])
        radices = lookup_by_length(octets, [10, 90, 156])
        digits = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = cipher.digits(digits, radices, lit("address"))
        replaced = zip_with(
            permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return when(array_max(octets) <= 255, concat_ws(".", replaced))

    return bind(split(value, r"\.").cast("array<int>"), replace)


def _pseudonymise_date(value: Column, cipher: FeistelCipher, layout: str) -> Column:
    """Pseudonymise a calendar date. The replacement date is the same for every ``layout``."""
    high_radix, low_radix = _DAY_RADICES

    def replace(day_offset: Column) -> Column:
        digits = array(floor(day_offset / low_radix), day_offset % low_radix)
        permuted = cipher.digits(digits, lit([high_radix, low_radix]), lit("date"))
        new_offset = bind(
            permuted, lambda pair: (pair[0] * low_radix + pair[1]).cast("int")
        )
        formatted = date_format(date_add(lit(_FIRST_DAY), new_offset), layout)
        return when(day_offset.between(0, high_radix * low_radix - 1), formatted)

    unpadded_layout = (
        layout if "MMMM" in layout else layout.replace("dd", "d").replace("MM", "M")
    )
    return bind(datediff(try_to_date(value, unpadded_layout), lit(_FIRST_DAY)), replace)


# If a value matches several formats, the first one in which it is valid takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}._%+-])[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z][A-Z]\d)(?:{_FULL_GROUP_IBAN_PATTERN})"
        r"|[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        rf"\d{{13,19}}|(?!{_YEAR_BEFORE_CARD_PATTERN})"
        r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        partial(_pseudonymise_luhn_number, passes_luhn=True),
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    PiiFormat(
        "phone",
        r"\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_national_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "date", r"\d{4}-\d\d-\d\d", partial(_pseudonymise_date, layout="yyyy-MM-dd")
    ),
    PiiFormat(
        "date", r"\d\d?\.\d\d?\.\d{4}", partial(_pseudonymise_date, layout="dd.MM.yyyy")
    ),
    PiiFormat(
        "date", r"\d\d?/\d\d?/\d{4}", partial(_pseudonymise_date, layout="MM/dd/yyyy")
    ),
    PiiFormat(
        "date", r"\d\d/\d\d?/\d{4}", partial(_pseudonymise_date, layout="dd/MM/yyyy")
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
        partial(_pseudonymise_date, layout="MMMM d, yyyy"),
    ),
    PiiFormat(
        "date",
        rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
        partial(_pseudonymise_date, layout="d MMMM yyyy"),
    ),
    PiiFormat(
        "mistyped_card",
        r"\d{16}",
        partial(_pseudonymise_luhn_number, passes_luhn=False),
    ),
)

ALL_PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

# A 16-digit number that fails the Luhn check is more likely an order number, so it is opt-in.
DEFAULT_PII_KINDS = tuple(kind for kind in ALL_PII_KINDS if kind != "mistyped_card")


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = DEFAULT_PII_KINDS
) -> DataFrame:
    """Replace valid PII values of the given ``kinds`` in the ``text`` column with pseudonyms.

    Adds ``pseudonyms``: the ``kind`` and the new ``value`` of each replacement, in text order. A
    digest of the key appears in query plans; to redact it, set Spark's
    ``spark.sql.redaction.string.regex`` to ``feistel-key-[0-9a-f]+``.

    Only ``text`` is read, without truncation, so other columns may be null. Null or empty text is
    returned unchanged with no pseudonyms. Duplicate rows produce identical results. An existing
    ``pseudonyms`` column is overwritten, and other columns are preserved. Empty input produces
    empty output.
    """
    return _apply_cipher(docs, FeistelCipher(key), kinds)


def depseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = DEFAULT_PII_KINDS
) -> DataFrame:
    """Restore the original values replaced by ``pseudonymise``.

    Leading zeros are normalised: numeric dates are zero-padded and IP addresses are not. A
    dd/MM/yyyy date cannot be recovered if its pseudonym also parses as MM/dd/yyyy.
    """
    return _apply_cipher(docs, FeistelCipher(key, inverse=True), kinds).drop(
        "pseudonyms"
    )


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if not kinds or not set(kinds) <= set(ALL_PII_KINDS):
        raise ValueError(f"choose kinds among {', '.join(ALL_PII_KINDS)}")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    pii_pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}"

    def build_finding(kind: str | None, value: Column) -> Column:
        finding = struct(lit(kind).cast("string").alias("kind"), value.alias("value"))
        return when(value.isNotNull(), finding)

    def replace(value: Column) -> Column:
        candidates = (
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                bind(fmt.pseudonym(value, cipher), partial(build_finding, fmt.kind)),
            )
            for fmt in formats
        )
        return coalesce(*candidates, build_finding(None, value))

    # Every format contains a digit or "@", and prefiltering on those is much cheaper.
    text = col("text").cast("string")
    search_text = when(text.rlike("[0-9@]"), text).otherwise("")
    findings = transform(regexp_extract_all(search_text, lit(pii_pattern), 0), replace)
    # The explode stops the optimiser from inlining this expression into downstream filters.
    rows = wrap_row(docs, text=text, findings=explode_outer(array(findings)))
    rewritten = _interleave(split("text", pii_pattern), col("findings")["value"])
    return unwrap_row(
        rows,
        text=when(size("findings") > 0, rewritten).otherwise(col("text")),
        pseudonyms=F.filter("findings", lambda finding: finding["kind"].isNotNull()),
    )


def _interleave(segments: Column, values: Column) -> Column:
    pairs = zip_with(
        segments, values, lambda segment, value: concat_ws("", segment, value)
    )
    return concat_ws("", pairs)


def _strip_separators(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Z]", "")


def _restore_separators(stripped: Column, template: Column) -> Column:
    """Insert the separators (spaces, dashes, brackets) from ``template`` into ``stripped``."""
    return _interleave(split(template, "[0-9A-Z]"), split(stripped, ""))


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the ISO 13616 check digits, mapping the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    characters = split(concat(account, country, lit("00")), "")
    return format_string("%02d", 98 - aggregate(characters, lit(0), update_remainder))
