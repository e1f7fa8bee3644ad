"""Batched byte-level BPE encoding that produces exactly the same token ids as the ``tokenizers`` library.

A byte-level BPE tokenizer splits text into pre-tokens (roughly words) and encodes each independently. Here
pre-tokenization is vectorized, and the library only encodes pre-tokens that are missing from the worker's cache.
"""

import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from rentscope.llm.byte_arrays import CharacterClassifier, to_binary_array, flat_bytes

# Token ids are serialized as consecutive little-endian uint32 values in a binary column.
ID_BYTES = 4

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHE_ENTRIES = 400_000
_MAX_CACHED_BYTES = 64

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# A byte-level vocabulary maps bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(0x100)
]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and validate a byte-level BPE tokenizer. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or tokenizer.model.dropout
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


class Encoder:
    """Pre-tokenizes and encodes texts. Added tokens in the text, such as ``<|endoftext|>``, map to their own ids."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]) -> None:
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._cache = cache
        self._added = {
            token.content.encode(): idx
            for idx, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._classes = CharacterClassifier(self._class_of)

    def token_ids(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token ids of each text."""
        data, offsets = flat_bytes(texts)
        pre_token_offsets = self.split(data, offsets)
        ids, id_offsets = flat_bytes(
            self.encode_pre_tokens(to_binary_array(data, pre_token_offsets))
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(pre_token_offsets, offsets)]
        )

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token in the texts, followed by the end offset of the last one."""
        raw = data.tobytes()
        added_spans = self._added_spans(raw, offsets)
        hard_bounds = np.union1d(offsets, added_spans)
        classes = self._classes.of_bytes(data)

        # Split off the last character of a whitespace run that precedes other text. A space becomes the prefix of
        # the next pre-token; any other whitespace character becomes its own pre-token.
        run_ends = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] != _SPACE))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[hard_bounds] = True
        run_ends = run_ends[~is_boundary[run_ends + 1]]
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        for _ in range(2):
            run_ends -= data[run_ends] & 0xC0 == 0x80
        is_boundary[run_ends] = True

        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        apostrophes = np.setdiff1d(
            np.flatnonzero(is_boundary[:-1] & (data == ord("'"))),
            added_spans[:, 0],
            assume_unique=True,
        )
        for start, limit in zip(
            apostrophes,
            hard_bounds[np.searchsorted(hard_bounds, apostrophes, "right")],
            strict=True,
        ):
            if contraction := _CONTRACTION.match(raw, start, limit):
                is_boundary[start + 1], is_boundary[contraction.end()] = False, True
        return np.flatnonzero(is_boundary)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the serialized token ids of each pre-token."""
        dict_encoded = pre_tokens.dictionary_encode()
        cache_get = self._cache.get
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            cache_get(pre_token) or self._encode(pre_token) for pre_token in distinct
        ]
        return pa.array(ids, pa.large_binary()).take(dict_encoded.indices)

    def _encode(self, pre_token: bytes) -> bytes:
        if pre_token in self._added:
            ids = [self._added[pre_token]]
        else:
            ids = [
                token.id
                for token in self._model.tokenize(
                    pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._cache) >= _CACHE_ENTRIES:
            self._cache.clear()
        if len(pre_token) <= _MAX_CACHED_BYTES:
            self._cache[pre_token] = packed_ids
        return packed_ids

    def _added_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            zip(offsets[:-1], offsets[1:], strict=True)
            if any(token in raw for token in self._added)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, because its Unicode tables may differ from Python's."""
        for char_class, probe in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, ".")):
            if len(self._splitter.pre_tokenize_str(probe + character)) == 1:
                return char_class
        return _SPACE


def encoder_factory(spark: SparkSession, tokenizer: Tokenizer) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a factory that tasks call to create an encoder.

    Python workers reuse broadcast values across tasks, so the empty dict acts as a per-worker cache.
    """
    broadcast = spark.sparkContext.broadcast((tokenizer, {}))
    return lambda: Encoder(*broadcast.value)
