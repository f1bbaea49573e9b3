"""End-to-end pipeline test on a synthetic corpus with one injected case per stage."""

from pyspark.sql.functions import length

import corpus_pipeline
from riglake.operators.rows import create_local_df
from tests.llm.corpus import make_documents_df, apply_random_edits, random_text
from tests.support import collect_dicts


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    benchmark_text = random_text("item", 25)
    shared_text = random_text("shared", 60)
    texts = {
        doc_id: random_text(doc_id, 100) + " zonk" * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: f"{random_text(100, 50)} zonk",
        101: texts[30],
        102: apply_random_edits(texts[31], 1, 1),
        103: f"{random_text(103, 50)} {apply_random_edits(benchmark_text, 2, 1)}",
        104: f"{shared_text}\n{random_text(104, 50)}",
        105: f"{random_text(105, 50)}\n{shared_text}",
        106: None,
        107: "",
    }
    tables = {
        "documents": make_documents_df(spark, texts.items()).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": create_local_df(
            spark,
            [(doc_id, 1, int(doc_id < 20)) for doc_id in range(90)],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.dtypes == tables["documents"].dtypes
            stage_inputs.append({row["doc_id"]: row for row in collect_dicts(docs_df)})
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))

    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [{*range(20), 100}, {101}, {102}, {103}]
    assert {
        doc_id: row["text"]
        for doc_id, row in stage_inputs[-1].items()
        if row["text"] != texts[doc_id]
    } == {105: random_text(105, 50)}
    assert stage_inputs[-1][105]["n_chars"] == len(random_text(105, 50))
    assert sorted(row["doc_id"] for row in packed_rows) == sorted(stage_inputs[-1])
