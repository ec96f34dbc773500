"""A keyed, format-preserving permutation, implemented as a column expression.

A value is an array of mixed-radix digits. Each round of the Feistel network shifts alternate digits
by a keyed hash of the remaining digits. The output has the same radices as the input, so each
format maps one-to-one onto itself, and running the rounds in reverse inverts the mapping.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    conv,
    get,
    greatest,
    length,
    lit,
    pmod,
    position,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from txflow.llm.columns import bind

_NUM_ROUNDS = 10

# Each character is replaced by one from the same alphabet, preserving case.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


class FeistelCipher:
    """A keyed permutation or its inverse. Each ``tweak`` selects an independent permutation."""

    def __init__(self, key: str, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = f"feistel-key-{hashlib.sha256(key.encode()).hexdigest()}"
        self._direction = -1 if inverse else 1

    def digits(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of mixed-radix digits, where ``0 <= digits[i] < radices[i]``."""
        rounds = lit(list(range(_NUM_ROUNDS))[:: self._direction])
        return bind(
            radices,
            lambda bound_radices: aggregate(
                rounds,
                digits.cast("array<long>"),
                lambda state, round_index: self._shifted(
                    state, bound_radices, tweak, round_index
                ),
            ),
        )

    def characters(self, text: Column, tweak: Column) -> Column:
        """Permute the digits and letters in ``text``, preserving case and all other characters."""

        def encode_char(character: Column) -> Column:
            lower = F.lower(character)
            matches = F.filter(
                lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(lower)
            )
            alphabet = coalesce(get(matches, 0), character)
            return struct(
                when(lower == character, alphabet)
                .otherwise(upper(alphabet))
                .alias("alphabet"),
                greatest(position(lower, alphabet) - 1, lit(0)).alias("digit"),
                length(alphabet).alias("radix"),
            )

        def decode_char(encoded_char: Column, digit: Column) -> Column:
            return substr(encoded_char["alphabet"], digit + 1, lit(1))

        def permute_chars(encoded_chars: Column) -> Column:
            digits = self.digits(encoded_chars["digit"], encoded_chars["radix"], tweak)
            return concat_ws("", zip_with(encoded_chars, digits, decode_char))

        return bind(transform(split(text, ""), encode_char), permute_chars)

    def _shifted(
        self, state: Column, radices: Column, tweak: Column, round_index: Column
    ) -> Column:
        def is_active(pos: Column) -> Column:
            return (pos + round_index) % 2 == 0

        def shift_digit(digit: Column, pos: Column, seed: Column) -> Column:
            digest = sha2(concat_ws("|", seed, pos), 256)
            offset = (
                conv(substring(digest, 1, 15), 16, 10).cast("long") * self._direction
            )
            return when(is_active(pos), pmod(digit + offset, radices[pos])).otherwise(
                digit
            )

        fixed_digits = F.filter(state, lambda _, pos: ~is_active(pos))
        seed_parts = (
            part.cast("string") for part in (tweak, radices, round_index, fixed_digits)
        )
        return bind(
            concat_ws("|", lit(self._key), *seed_parts),
            lambda seed: transform(
                state, lambda digit, pos: shift_digit(digit, pos, seed)
            ),
        )
