"""End-to-end tests for the corpus pipeline. The documents and the benchmark item are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import as_tuples

ITEM = generate_text(15, "item")
PASSAGE = generate_text(60, "passage")
TEXTS = {
    **{doc_id: generate_text(80, doc_id) for doc_id in range(10)},
    10: generate_text(50_000, "long"),
    11: None,
    12: "",
    13: "buy now " * 40,
    14: generate_text(80, 0),
    15: generate_text(80, 1) + " and more",
    16: f"{generate_text(80, 16)} {PASSAGE}",
    17: f"{PASSAGE}|{generate_text(80, 17)}",
    18: f"{generate_text(80, 18)} {ITEM.title()}.",
}


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on rows and returns each stage's input texts and the final mix."""
    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, folder):
            stage_inputs.append(dict(as_tuples(docs.select("doc_id", "text"))))
            assert docs.filter("n_chars <> length(text) OR block <> 'block'").isEmpty()
            return stage(spark, docs, folder)

        return wrapper

    def run_pipeline(rows):
        tables = {
            "documents": with_conflicting_columns(
                table(
                    spark, "doc_id long, text string, source string, n_chars long", rows
                )
            ),
            "labels": table(
                spark, "doc_id long, quality int", [(0, 1), (1, None), (13, 0)]
            ),
            "benchmark": table(spark, "item_id long, text string", [(1, ITEM)]),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path)).collect()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return run_pipeline


def test_applies_each_stage_and_preserves_clean_documents(run_on):
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    (raw, filtered, doc_deduped, substring_deduped, decontaminated), mixed = run_on(
        [*rows, rows[2], (None, generate_text(80, "no id"), None, None)]
    )
    assert raw.keys() - filtered.keys() == {11, 12, 13}
    assert filtered.keys() - doc_deduped.keys() == {14, 15}
    assert substring_deduped == doc_deduped | {17: f"|{generate_text(80, 17)}"}
    assert substring_deduped.keys() - decontaminated.keys() == {18}
    assert {row.doc_id: row.text for row in mixed} == decontaminated
    assert max(Counter(row.doc_id for row in mixed if row.doc_id != 2).values()) == 2


def test_empty_corpus_produces_empty_mix(run_on):
    assert run_on([]) == ([{}] * 5, [])
