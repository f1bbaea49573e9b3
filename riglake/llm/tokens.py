"""Tokenize documents and split them into chunks that fit a training sequence."""

import functools
import json
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riglake.llm.arrays import (
    flatten_bytes,
    counts_to_group_ids,
    concat_ranges,
    iter_text_slices,
)
from riglake.llm.runtime import prepare, sanitize_utf8

ID_BYTES = 4

_WORD_CACHE_SIZE = 1_200_000
_LAST_LATIN_LETTER = "ɏ"

# Pipeline config of a lowercasing, word-level BPE tokenizer, as serialized in its JSON file.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` token offset in the document, its ``length``, and
    the token ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one chunk with only the
    EOS token. Every row is tokenized, including duplicates and rows with a null id. The tokenizer file is read on
    the driver and broadcast to the executors.
    """
    sc = prepare(docs.sparkSession).sparkContext
    definition_broadcast = sc.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_encoder(definition_broadcast.value)
        eos_bytes = _pack_ids([eos_id])
        for batch in batches:
            encoded = [
                ids + eos_bytes
                for texts in iter_text_slices(batch["text"])
                for ids in encoder.encode(texts)
            ]
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded], np.int64)
            chunk_counts = -(-token_counts // capacity)
            row_indices = counts_to_group_ids(chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_bytes = capacity * ID_BYTES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.minimum(
                        token_counts[row_indices] - chunk_indices * capacity, capacity
                    ),
                    "ids": pa.array(
                        [
                            ids[i : i + chunk_bytes]
                            for ids in encoded
                            for i in range(0, len(ids), chunk_bytes)
                        ],
                        pa.binary(),
                    ),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitize_utf8().alias("text")).mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _TextEncoder:
    """Encodes whole texts without caching. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (
            _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        )


class _CachedWordEncoder(dict):
    """Caches token ids per word. Gives the same ids several times faster if words are tokenized independently."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        raw, offsets = flatten_bytes(texts)
        # The tokenizer splits off trailing punctuation anyway; doing it first reduces the number of cache keys.
        is_letter = (raw | 32) - np.uint8(ord("a")) < 26
        split_positions = (
            np.flatnonzero(is_letter[:-1] & (~is_letter & (raw > 32) & (raw < 64))[1:])
            + 1
        )
        data = np.insert(raw, split_positions, ord(" ")).tobytes()
        for start, stop in pairwise(
            (offsets + np.searchsorted(split_positions, offsets)).tolist()
        ):
            text = data[start:stop]
            yield b"".join(
                map(self.__getitem__, (text if b"<|" in text else text.lower()).split())
            )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            ids = [token.id for token in self._model.tokenize(text.lower())]
        elif max(text) <= _LAST_LATIN_LETTER and text.lower().isalpha():
            ids = [
                token.id
                for token in self._model.tokenize(
                    self._byte_level.pre_tokenize_str(text.lower())[0][0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        if len(word) > 64:
            return _pack_ids(ids)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        return self.setdefault(word, _pack_ids(ids))


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> _TextEncoder | _CachedWordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_word_level = all(
        config[name] == step for name, step in _WORD_LEVEL_STEPS.items()
    )
    if is_word_level and all(
        token == f"<|{token[2:-2]}|>" and token[2:-2].isalpha()
        for token in added_tokens
    ):
        return _CachedWordEncoder(tokenizer)
    return _TextEncoder(tokenizer)
