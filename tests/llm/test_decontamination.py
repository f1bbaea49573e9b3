"""Test benchmark contamination detection against a reference edit distance implementation."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from riglake.llm import decontamination
from riglake.llm.cgk import substring_distance
from riglake.llm.decontamination import MatchConfig, decontaminate, find_contamination
from riglake.operators.rows import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    clashing_columns_preserved,
    random_text,
)
from tests.support import physical_plan, collect_dicts


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for position, word in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (word != pattern_word),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 3)))
def test_bit_vector_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_detects_edited_copies_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(0)
    items = [
        random_text(("item", size), size)
        for size in (5, 6, 9, 14, 15, 22, 30, 33, 47, 58, 64, 65, 200)
    ]
    texts = []
    for seed in range(520):
        item = items[seed % len(items)]
        edited_item = apply_random_edits(
            item, rng.randint(0, len(item.split()) * 3 // 10), seed
        )
        texts.append(
            " ".join(
                [
                    random_text(seed, rng.choice([0, 1, 40])),
                    edited_item,
                    random_text(-seed, rng.choice([0, 30])),
                ]
            )
        )
    distances = (
        (doc_id, item_id, substring_distance(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= len(items[item_id].split()) // 5
    }

    rows = collect_dicts(
        find_contamination(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, enumerate(items)),
            MatchConfig(index_chars=2000),
        )
    )
    actual = {
        (row["doc_id"], leak["item_id"], leak["edits"])
        for row in rows
        for leak in row["leaks"]
    }
    assert clashing_columns_preserved(rows)
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = random_text("item", 30)
    long_text = random_text("long", 400_000)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "too short"),
            (None, random_text("unnamed", 20)),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "too short"),
        (3, long_text),
        (4, item[: len(item) // 2]),
        (5, item[len(item) // 2 :]),
    ]
    contaminated_rows = [
        (6, f"{long_text} {item}"),
        (7, item.upper().replace(" ", ",\n")),
        (None, item),
        (8, random_text("unnamed", 20)),
    ]
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    result_df = decontaminate(docs, benchmark_df)
    assert result_df.columns == docs.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_dicts(result_df)), key=str
    ) == sorted(clean_rows, key=str)


def test_index_shards_are_built_on_executors_and_broadcast_one_at_a_time(
    spark, monkeypatch
):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    # Disable signature computation on the driver. Executors re-import the module, so they are unaffected.
    monkeypatch.setattr(decontamination, "_SizeClass", None)
    items = [random_text(("item", item_id), 20) for item_id in range(12)]
    clean_rows = [(1, random_text("clean", 20)), (2, None), (2, None)]
    docs = make_documents_df(spark, [*clean_rows, *enumerate(items), *enumerate(items)])
    result_df = decontaminate(
        docs, make_benchmark_df(spark, enumerate(items)), MatchConfig(index_chars=400)
    )
    assert len(broadcasts) > 1
    assert result_df.columns == docs.columns
    assert (
        sorted(
            ((row["doc_id"], row["text"]) for row in collect_dicts(result_df)), key=str
        )
        == clean_rows
    )


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    docs = create_local_df(spark, [(1, "some text")], "doc_id bigint, text string")
    result_df = decontaminate(docs, make_benchmark_df(spark, []))
    assert "Exchange" not in physical_plan(result_df)
    assert result_df.count() == 1
    assert (
        collect_dicts(
            find_contamination(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, random_text(1, 9))]),
            )
        )
        == []
    )


def test_flags_long_benchmark_line_as_partial_leak(spark):
    lines = [
        random_text("first", 12),
        random_text("middle", 30),
        random_text("last", 6),
    ]
    docs = make_documents_df(
        spark,
        [
            (1, " ".join(lines)),
            (2, f"{random_text(2, 20)} {lines[0]}\n{lines[2]}"),
            (3, lines[2]),
        ],
    )
    rows = collect_dicts(
        find_contamination(
            docs, make_benchmark_df(spark, [(7, "\n".join(lines))])
        ).orderBy("doc_id")
    )
    assert [[tuple(leak.values()) for leak in row["leaks"]] for row in rows] == [
        [(7, False, 0)],
        [(7, True, 0)],
        [],
    ]
