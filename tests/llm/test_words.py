"""Compare vectorised token hashing with a pure-Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riglake.llm.arrays import (
    HashIndex,
    distinct_per_group,
    splitmix64_mix,
    iter_text_slices,
)
from riglake.llm.words import hash_alphanumeric_tokens, hash_whitespace_tokens

TEXTS = st.lists(
    st.lists(
        st.sampled_from(
            ["a", "A", "É", "é", " ", "\n", "\x0b", "\x00", "\xa0", "b" * 7, "b" * 31]
        )
    ).map("".join)
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    hashes, counts = hash_whitespace_tokens(pa.array(["skipped", *texts])[1:])
    tokens = [token for doc_tokens in expected for token in doc_tokens]
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes.tolist())))
        == len(set(tokens))
        == len(set(hashes.tolist()))
    )


def test_alphanumeric_token_hashes_ignore_case_and_punctuation():
    hashes, counts = hash_alphanumeric_tokens(
        pa.array(["«Été», DEUX—trois!", "été deux\ntrois", "", "?!"])
    )
    assert counts.tolist() == [3, 3, 0, 0]
    assert hashes[:3].tolist() == hashes[3:].tolist()


def test_slicing_keeps_every_text_intact():
    texts = pa.array(["a" * size for size in (0, 3, 50, 0, 4, 4, 4)])
    assert pa.concat_arrays(list(iter_text_slices(texts, 8))) == texts
    assert [len(text_slice) for text_slice in iter_text_slices(texts[:0])] == [0]


def test_deduplicates_values_within_each_group():
    values, counts = distinct_per_group(
        np.array([2, 1, 2, 2, 2]), np.array([0, 3, 0, 2, 0])
    )
    assert (values.tolist(), counts.tolist()) == ([1, 2, 2], [0, 2, 0, 1, 0])


def test_hash_index_finds_exactly_the_indexed_keys():
    hashes = splitmix64_mix(np.arange(100_000, dtype=np.uint64))
    index = HashIndex(np.sort(hashes[::7]))
    query_positions, key_positions = index.find(hashes)
    assert query_positions.tolist() == list(range(0, 100_000, 7))
    assert (index.keys[key_positions] == hashes[query_positions]).all()
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])
