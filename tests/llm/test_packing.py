"""Test tokenization and sequence packing with exact round trips and known optimal packings."""

import os
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riglake.llm.genetic import Island, bin_count_lower_bound
from riglake.llm.packing import assemble_sequences, pack_pieces
from riglake.llm.tokens import tokenize_and_chunk
from riglake.operators.rows import create_local_df
from tests.llm.corpus import make_documents_df, random_text
from tests.support import collect_dicts

# Best-fit decreasing needs 11 bins of capacity 100 for these lengths; the optimum is 9.
ADVERSARIAL_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *" \n\t\x1c\xa0'.,!<|>7sSTéÉàíßİΣǅª語😀̸́",
        "'ll",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "x" * 70,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(1500)
    ]
    texts += [
        None,
        random_text(1, 30_000),
        " ".join(f"a{chr(code_point)}b" for code_point in range(0x300)),
    ]
    chunks = collect_dicts(
        tokenize_and_chunk(
            make_documents_df(spark, enumerate(texts)),
            tokenizer_file(name),
            capacity=16,
        ).orderBy("doc_id", "piece")
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [
        (*list(chunk.values())[:4], unpack_token_ids(chunk["ids"])) for chunk in chunks
    ] == [
        (
            doc_id,
            start // 16,
            start,
            len(token_ids[start : start + 16]),
            token_ids[start : start + 16],
        )
        for doc_id, token_ids in enumerate(expected_ids)
        for start in range(0, len(token_ids), 16)
    ]


def test_packs_each_chunk_once_into_nearly_full_sequences(spark):
    rows = [(doc_id, random_text(doc_id, doc_id % 70)) for doc_id in range(600)] + [
        (1, "twice"),
        (1, "twice"),
        (None, None),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows), tokenizer_file(), capacity=128
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"offset": lit("replaced"), "number": lit("kept")}),
        capacity=128,
        shard_pieces=300,
    )
    packed_rows = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert Counter(
        tuple(row[name] for name in chunks_df.columns) for row in packed_rows
    ) == Counter(tuple(row.values()) for row in collect_dicts(chunks_df))
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in packed_rows
    )
    assert {row["number"] for row in packed_rows} == {"kept"}
    total_tokens = sum(row["length"] for row in packed_rows)
    assert (
        sum(map(len, sequences.values())) == 4 * total_tokens
        and max(map(len, sequences.values())) <= 4 * 128
    )
    assert len(sequences) <= 1.02 * bin_count_lower_bound(
        np.array([row["length"] for row in packed_rows]), 128
    )


def test_genetic_algorithm_beats_best_fit_and_leaves_invalid_chunks_unassigned(spark):
    island = Island(np.array(ADVERSARIAL_LENGTHS), 100, [0])
    assert island.cost(island.evolve([], 1, children=0)[0])[0] == 11
    chunks_df = create_local_df(
        spark,
        [(length,) for length in [*ADVERSARIAL_LENGTHS, None, 0, 101]],
        "length int",
    )
    packed_rows = collect_dicts(pack_pieces(chunks_df, capacity=100))
    assert (
        len({row["sequence_id"] for row in packed_rows} - {None})
        == bin_count_lower_bound(np.array(ADVERSARIAL_LENGTHS), 100)
        == 9
    )
    assert {row["length"] for row in packed_rows if row["sequence_id"] is None} == {
        None,
        0,
        101,
    }


def test_crossover_always_produces_valid_packing():
    lengths = np.sort(np.random.default_rng(0).integers(20, 60, 200))[::-1]
    island = Island(lengths, 100, [1])
    population = island.evolve([], 4, children=4)
    for i in range(100):
        population.append(island.crossover(population[-1], population[i]))
        assert np.bincount(population[-1], lengths).max() <= 100


def test_handles_empty_input(spark):
    assert (
        collect_dicts(
            pack_pieces(
                tokenize_and_chunk(make_documents_df(spark, []), tokenizer_file())
            )
        )
        == []
    )
