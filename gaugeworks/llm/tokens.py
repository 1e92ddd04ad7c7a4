"""Apply a pretrained tokenizer to a text column."""

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugeworks.llm.batches import Batches, coalesce_batches, map_texts, split_batches
from gaugeworks.llm.corpus import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4

# Memory used per cached word, and per byte of input text during encoding.
_BYTES_PER_CHUNK = 160
_BYTES_PER_TEXT_BYTE = 12
_MAX_CACHED_LENGTH = 32
_ASCII_SPACE = string.whitespace.encode()
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps non-printing bytes to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


class Vocabulary:
    """A tokenizer definition loaded from a ``tokenizers`` file. Only the driver reads the file.

    Each Python worker uses about ``memory_mb`` to speed up encoding: 80% for the word cache and the
    rest for batching texts. This setting does not affect the token ids.
    """

    def __init__(self, path: str | None = None, memory_mb: float = 200):
        self._most_chunks = int(0.8e6 * memory_mb / _BYTES_PER_CHUNK)
        self._text_bytes = int(0.2e6 * memory_mb / _BYTES_PER_TEXT_BYTE)
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Tokenize each row's full text and return ``passthrough_cols`` and the token ``ids``.

        Ids are packed as little-endian unsigned 32-bit integers. No special tokens are added, and
        null text yields no tokens.
        """
        # Workers retain broadcast values between tasks, so the word cache is reused too.
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (self._definition, {})
        )
        max_cache_size = self._most_chunks
        batch_bytes = self._text_bytes

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            encoder = _CachingEncoder(*broadcast_state.value, max_cache_size)
            for batch in coalesce_batches(split_batches(batches), batch_bytes):
                yield batch.select(passthrough_cols).append_column(
                    "ids", encoder.encode(batch["text"])
                )

        schema = docs.select(
            *passthrough_cols, lit(None).cast("binary").alias("ids")
        ).schema
        return map_texts(
            docs.select(*passthrough_cols, text_or_empty()), encode_batches, schema
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids to avoid re-encoding repeated words."""

    def __init__(
        self, definition: str, cache: dict[bytes, bytes], max_cache_size: int = 10**6
    ):
        self._most_chunks = max_cache_size
        self._definition = definition
        self._remembered = cache
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._chunks_are_independent = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
        split_mask = _find_safe_split_offsets(data) & self._chunks_are_independent
        for token in self._added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                split_mask[text_offsets[row] : text_offsets[row + 1]] = False
        # Do not treat trailing whitespace as a prefix of the next text's first word.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        chunks = _split_at_offsets(
            pa.py_buffer(data), chunk_offsets
        ).dictionary_encode()
        get_cached = self._remembered.get
        encoded = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in chunks.dictionary.to_pylist()
        ]
        ids = pa.array(encoded, pa.binary()).take(chunks.indices)
        id_offsets = np.append(0, np.cumsum(pc.binary_length(ids)))
        return _split_at_offsets(
            ids.buffers()[2], id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _learn(self, chunk: bytes) -> bytes:
        if self._chunks_are_independent and _LATIN_WORD.fullmatch(chunk.decode()):
            # A single word needs no further splitting, and calling the model directly is 3x faster.
            byte_level_text = chunk.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            ids = [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        else:
            ids = self._tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._remembered) >= self._most_chunks:
            # Common words tend to be cached early, so evict the newest entries first.
            while len(self._remembered) > self._most_chunks * 3 // 4:
                self._remembered.popitem()
        if len(chunk) <= _MAX_CACHED_LENGTH:
            self._remembered[chunk] = packed
        return packed

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of offsets in UTF-8 text where a byte-level tokenizer always splits.

    Splits occur before the whitespace character directly preceding a word, also after it unless it
    is a plain space, and between a letter and a following comma or period.
    """

    def is_in(characters: bytes) -> np.ndarray:
        table = bytes(byte in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    before_word = (
        is_in(_ASCII_SPACE)[:-1] & ~is_in(_ASCII_SPACE + _UNICODE_SPACE_LEAD_BYTES)[1:]
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = before_word
    split_mask[1:-1] |= before_word & (data[:-1] != ord(" "))
    split_mask[1:-1] |= is_in(string.ascii_letters.encode())[:-1] & is_in(b",.")[1:]
    return split_mask


def _split_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )
