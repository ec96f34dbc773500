"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txflow.llm.batches import to_binary_column, flatten_column, lengths_to_offsets

# Maximum number of words whose token ids an encoder reuses between batches.
_WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 200

# Control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_TRAILING_PUNCTUATION = f"{string.punctuation}\n".encode()


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file path and the end token id appended to each document.

    With ``parse_special``, special token strings in a text are encoded as those special tokens.
    """

    path: str
    end_id: int
    parse_special: bool = True

    @classmethod
    def named(cls, filename: str, end_id: int) -> TokenizerConfig:
        """Create a config for a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], filename), end_id)

    def shipped(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return a function that tasks call to get an encoder.

        Executors don't need access to the tokenizer file.
        """
        definition = Path(self.path).read_text(encoding="utf-8")
        tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

        def get_encoder() -> Encoder:
            # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
            worker_cache = tokenizer_broadcast.value
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(
                    worker_cache["definition"], self.end_id, self.parse_special
                )
            return worker_cache["encoder"]

        return get_encoder


class Encoder:
    """Batch text encoder whose output exactly matches the underlying tokenizer.

    A byte-level tokenizer always starts a new token at the space before a word and at the
    punctuation after it. Texts are split at those boundaries and each distinct word is tokenized
    only once, which is several times faster.
    """

    def __init__(
        self, definition: str, end_id: int, parse_special: bool = True
    ) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special
        self._end_id = end_id
        self._by_word = _can_split_before_spaces(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        start_bytes = set(range(256)) - set(_WHITESPACE_LEAD_BYTES)
        punctuation_bytes = set(_TRAILING_PUNCTUATION)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            start_bytes -= set(added_token.content.encode()[:1])
            punctuation_bytes -= set(added_token.content.encode())
        self._is_initial = _build_byte_lookup(start_bytes)
        self._is_mark = _build_byte_lookup(punctuation_bytes)
        self._is_letter = _build_byte_lookup(string.ascii_letters.encode())
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end token to each text."""
        token_ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encodings = (encode([text.as_py()], add_special_tokens=False) for text in texts)
        token_ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate([np.zeros(0, np.uint32), *token_ids]), lengths_to_offsets(
            list(map(len, token_ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_column(texts, "uint8")
        is_boundary = self._word_starts(data)
        is_boundary[1:-1] |= (
            _in_byte_set(data, self._is_letter)[:-1]
            & _in_byte_set(data, self._is_mark)[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = min(len(self._words), _WORD_CACHE_SIZE)
        words = pa.concat_arrays(
            [self._words[:num_cached], to_binary_column(data, word_offsets)]
        )
        dict_encoded = pc.dictionary_encode(words)
        new_token_ids = self._encode_words(dict_encoded.dictionary[num_cached:])
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids[:num_cached], new_token_ids])
        token_ids = self._word_ids.take(dict_encoded.indices[num_cached:])
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize concatenated words, then split the token ids per word using byte offsets."""
        data, offsets = flatten_column(words, "uint8")
        can_concat = self._word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        token_ids, _ = self._encode_each(
            to_binary_column(data, offsets[~can_concat]).cast(pa.string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, token_ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces that must start a token, with an extra end-of-data entry."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 0x20) & _in_byte_set(data, self._is_initial)[
            1:
        ]
        return is_word_start


def _build_byte_lookup(byte_values: Collection[int]) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


def _in_byte_set(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _can_split_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE"):
        return False
    incompatibilities = (
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        set(ByteLevel.alphabet()) - set(model["vocab"]),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition.get("added_tokens", [])
        ),
    )
    return not any(incompatibilities)
