"""Compare the jobs with pure-Python references on the sample tables, using production parameters."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riglake.llm import queries
from riglake.llm.__main__ import main
from tests.llm.test_jaccard import shingles
from tests.support import sample_data_dir, collect_tuples


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.01")


def read_texts_by_id(data_dir: str, table_name: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def test_near_duplicate_groups_match_inverted_index_reference(spark, data):
    shingle_sets = {
        doc_id: shingles(text)
        for doc_id, text in sorted(read_texts_by_id(data, "documents").items())
    }
    postings, groups = defaultdict(list), {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged_group, merged_group)
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    expected = [
        (doc_id, len(doc_shingles), min(groups[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert collect_tuples(queries.near_duplicate_groups(spark, data)) == expected


def test_packing_plan_has_correct_checksum_for_each_chunk(spark, data):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in sorted(read_texts_by_id(data, "documents").items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    assert (
        collect_tuples(
            queries.packed_sequences(spark, data),
            "doc_id",
            "start",
            "length",
            "ids_crc32",
        )
        == expected
    )


def test_flags_all_verbatim_leaks_with_few_extra_matches(spark, data):
    items = read_texts_by_id(data, "benchmark").values()
    verbatim_ids = {
        doc_id
        for doc_id, text in read_texts_by_id(data, "documents").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            queries.benchmark_leaks(spark, data).filter("contaminated"), "doc_id"
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_cli_writes_job_output(spark, data, tmp_path):
    main(["secret_spans", "--data", data, "--output", str(tmp_path / "found")])
    texts = sorted(read_texts_by_id(data, "documents").items())
    expected = [
        (doc_id, sum(len(run) >= 16 for run in re.findall("[0-9a-f]+", text)))
        for doc_id, text in texts
    ]
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "found")), "doc_id", "n_hex")
        == expected
    )
