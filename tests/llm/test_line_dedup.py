"""Test line deduplication, and check suffix array repeat detection against a brute-force search."""

import random
from itertools import takewhile

import pytest

from riglake.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from riglake.llm.suffix_array import find_repeated_runs
from riglake.operators.rows import create_local_df
from tests.llm.corpus import make_documents_df, clashing_columns_preserved
from tests.support import collect_dicts, collect_tuples


def runs_by_brute_force(sequences: list[list]) -> list[tuple[int, int, int]]:
    seen_suffixes, run_starts = [], {}
    for doc_id, symbols in enumerate(sequences):
        for position in range(len(symbols)):
            common_prefix_lengths = (
                sum(
                    1
                    for _ in takewhile(
                        lambda pair: pair[0] == pair[1], zip(symbols[position:], suffix)
                    )
                )
                for suffix in seen_suffixes
            )
            if max_length := max(common_prefix_lengths, default=0):
                run_starts.setdefault((doc_id, position + max_length), position)
            seen_suffixes.append(symbols[position:])
    return sorted((doc_id, start, end) for (doc_id, end), start in run_starts.items())


@pytest.mark.parametrize("doublings, block_ranks", [(1, 1024), (2, 12)])
def test_maximal_repeats_match_brute_force(spark, doublings, block_ranks):
    rng = random.Random(doublings)
    sequences = [
        rng.choices(range(rng.choice([2, 3, 200])), k=rng.randint(0, 14))
        for _ in range(60)
    ]
    sequences += [
        [7] * 15,
        [1, 2] * 7,
        *rng.sample(sequences, 8),
        *(sequence[2:] + [0] for sequence in sequences[:8]),
    ]
    rng.shuffle(sequences)
    rows = [
        (doc_id, position, symbol)
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    symbols_df = create_local_df(spark, rows, "doc int, place int, symbol int")
    assert collect_tuples(
        find_repeated_runs(symbols_df, doublings=doublings, block_ranks=block_ranks)
    ) == runs_by_brute_force(sequences)


def test_removes_later_duplicates_and_preserves_edge_case_rows(spark):
    long_line = "x" * 2_000_000
    cases = [
        (1, "first line\nok\nsecond line", "first line\nok\nsecond line"),
        (2, "new\nfirst line\nok\nend", "new\nend"),
        (3, "ok\nother\nok", "ok\nother\nok"),
        (4, "first line\nok\nsecond line", ""),
        (5, "\n".join(["again and again"] * 60), "again and again"),
        (6, "a repeated row", "a repeated row"),
        (6, "a repeated row", "a repeated row"),
        (6, "the same id\nsecond line", "the same id"),
        (7, None, None),
        (8, "", ""),
        (9, "", ""),
        (None, f"no id\n{long_line}", f"no id\n{long_line}"),
        (10, f"{long_line}\nlast", "last"),
    ]
    rows = collect_dicts(
        remove_repeated_lines(
            make_documents_df(spark, [case[:2] for case in cases]), min_chars=10
        )
    )
    assert clashing_columns_preserved(rows)
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=str) == sorted(
        (case[::2] for case in cases), key=str
    )
    removed = {
        row["doc_id"]: (row["removed_lines"], row["removed_runs"]) for row in rows
    }
    assert (removed[2], removed[5][0], removed[7]) == (
        (2, [{"start": 1, "end": 3}]),
        59,
        (0, []),
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_documents_df(
        spark, [(1, "some line"), (2, "some line"), (3, ""), (4, None)]
    )
    deduplicated_df = deduplicate_lines(docs, min_chars=5)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "some line"),
        (3, ""),
        (4, None),
    ]


def test_removes_short_lines_with_high_document_frequency(spark):
    texts = [f"Home\nLog in\nbody {i}\n\nend {i}\nShare this page" for i in range(20)]
    expected_texts = [texts[0], *(f"body {i}\n\nend {i}" for i in range(1, 20))]
    # Including the last two, 19 documents contain "ok". That is below the threshold, however often each repeats it.
    rare_line_texts = [f"ok\nnote {i}\nok" for i in range(17)]
    texts += [*rare_line_texts, "Home\nok", "Home\nok"]
    result_df = remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
    rows = sorted(collect_dicts(result_df), key=lambda row: row["doc_id"])
    assert [row["text"] for row in rows] == [
        *expected_texts,
        *rare_line_texts,
        "ok",
        "ok",
    ]
    assert (rows[1]["removed_lines"], rows[1]["removed_runs"]) == (
        3,
        [{"start": 0, "end": 2}, {"start": 5, "end": 6}],
    )


def test_handles_empty_input(spark):
    assert collect_dicts(remove_repeated_lines(make_documents_df(spark, []))) == []
