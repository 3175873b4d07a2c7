"""Tests for the quality and toxicity classifiers on held-out labels and edge cases. The insults are synthetic."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fundloom.llm import compression_quality, queries, toxicity
from fundloom.llm.examples import sample_labels
from fundloom.llm.toxicity_features import (
    FEATURES,
    EXAMPLE_COUNT_SCALE,
    Lexicon,
    extract_features,
    learn_lexicon,
)
from tests.llm.corpus import (
    make_documents,
    generate_text,
    query_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows, data_dir

REPORTS = {
    "quality": (queries.quality_scores, 3, 1, 0.5),
    "toxic": (queries.toxicity_scores, 4, 2, 0.3),
}


def labels(spark, rows):
    return table(spark, "doc_id long, label int", rows)


def make_labeled_text(classifier, label, seed):
    base_text = generate_text(60, seed)
    if classifier is toxicity:
        return f"{base_text} you zorg{generate_text(1, seed)}" if label else base_text
    return base_text if label else base_text.upper().replace(" ", "$$$ ")


@pytest.mark.parametrize("column", REPORTS)
def test_predicts_held_out_labels_with_calibrated_scores(spark, column):
    report, num_folds, holdout_fold, threshold = REPORTS[column]
    predictions = {
        row[0]: row[1:] for row in as_tuples(report(spark, data_dir("sf0.1")))
    }
    assert (
        len(predictions)
        == query_sample_rows("sf0.1", "SELECT count(*) FROM documents")[0][0]
    )
    for doc_id, (is_held_out, score, predicted) in predictions.items():
        assert is_held_out == (crc32(str(doc_id).encode()) % num_folds == holdout_fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    holdout_labels = [
        row
        for row in query_sample_rows("sf0.1", f"SELECT doc_id, {column} FROM labels")
        if predictions[row[0]][0]
    ]
    confusion_matrix = Counter(
        (label, predictions[doc_id][2]) for doc_id, label in holdout_labels
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] > 0.97 * len(holdout_labels)
    assert (
        confusion_matrix[0, 0] > 4 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
    )
    assert np.mean(
        [predictions[doc_id][1] - label for doc_id, label in holdout_labels]
    ) == pytest.approx(0, abs=0.02)


@pytest.mark.parametrize("column", REPORTS)
def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, tmp_path, column
):
    report, num_folds, holdout_fold, _ = REPORTS[column]
    sample_dir = data_dir("sf0.001")
    flipped_label = expr(
        f"IF(crc32(string(doc_id)) % {num_folds} = {holdout_fold}, 1 - {column}, {column})"
    )
    queries.read(spark, sample_dir, "labels").withColumn(
        column, flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    text_only_docs = queries.read(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(report(spark, str(tmp_path)), report(spark, sample_dir))


@pytest.mark.parametrize("classifier", [compression_quality, toxicity])
def test_handles_edge_case_rows(spark, classifier):
    training_rows = [
        (doc_id, make_labeled_text(classifier, doc_id % 2, doc_id))
        for doc_id in range(160)
    ]
    edge_case_labels = [(0, 0), (2, None), (4, 7), (None, 1), (999, 1), (500, 0)]
    model = classifier.train(
        with_conflicting_columns(
            make_documents(
                spark, [*training_rows, training_rows[0], (500, None), (None, "x")]
            )
        ),
        with_conflicting_columns(
            labels(
                spark,
                [
                    *((doc_id, doc_id % 2) for doc_id, _ in training_rows),
                    *edge_case_labels,
                ],
            ),
            "text",
        ),
    )
    # The long text is mostly positive-class but starts with negative-class text.
    long_text = " ".join(
        make_labeled_text(classifier, part >= 200, f"long {part}")
        for part in range(1500)
    )
    texts = [
        make_labeled_text(classifier, 0, "new"),
        make_labeled_text(classifier, 1, "new"),
        long_text,
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*enumerate([*texts, None, ""]), (None, texts[1]), (1, texts[1])]
        ),
        "score",
    )
    scored = model.score(docs)
    assert_same_rows(scored.drop("score"), docs.drop("score"))
    scores = dict(as_tuples(scored.select("doc_id", "score")))
    assert scores[0] < 0.2 and scores[2] > 0.8 and scores[1] == scores[None] > 0.8
    assert 0 <= scores[3] == scores[4] <= 1
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("classifier", "given", "expected"),
    [
        (compression_quality, [], 0.5),
        (toxicity, [], 0.0),
        (toxicity, [(1, 1), (2, 1)], 1.0),
    ],
)
def test_insufficient_labels_produce_constant_score(spark, classifier, given, expected):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    scored = classifier.train(docs, labels(spark, given)).score(docs)
    assert_same_rows(scored.select("score"), [(expected,)] * 2)


def test_label_sample_size_is_capped(spark):
    docs = make_documents(spark, [(doc_id, "") for doc_id in range(50)])
    assert (
        sample_labels(
            docs, labels(spark, [(doc_id, 1) for doc_id in range(500)]), 20
        ).count()
        == 20
    )


def test_toxicity_features():
    lexicon = Lexicon(
        pa.array(["zorg", "blat "]),
        np.array([27, 2]) * EXAMPLE_COUNT_SCALE,
        np.array([29, 4]) * EXAMPLE_COUNT_SCALE,
    )
    texts = [
        "YOU 1d10t! zorgling blat",
        "blatant zorg a b c d e f",
        "you",
        "blat",
        None,
    ]
    rows = extract_features(
        pa.array(texts), pa.array([None, None, None, 1, None], pa.int32()), lexicon
    )
    targeted, untargeted, _, leave_one_out, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in rows
    )
    rate_features = (
        "insult_density",
        "medium_density",
        "strong_density",
        "second_person_density",
        "capital_rate",
    )
    assert targeted == dict.fromkeys(
        (*rate_features, "punctuation_rate", "obfuscation_rate"), 0.25
    ) | {
        "weak_density": 0.5,
        "top_weight": 0.9,
        "second_weight": 0.4,
        "third_weight": 0,
        "second_person_proximity": 0.5,
        "log_words": np.log1p(4),
    }
    assert (untargeted["weak_density"], untargeted["second_person_proximity"]) == (
        1 / 8,
        0,
    )
    assert leave_one_out["top_weight"] == empty["top_weight"] == 0


def test_lexicon_excludes_incidental_words_in_long_examples(spark):
    toxic_rows = [
        (f"{'a ' * (2000 + extra_words)} {'zorg ' * 30} quux", 1)
        for extra_words in range(5)
    ]
    clean_rows = [
        (f"{'a ' * (1899 + extra_words)} zorg", 0) for extra_words in range(20)
    ]
    lexicon = learn_lexicon(
        table(spark, "text string, label int", toxic_rows + clean_rows)
    )
    assert sorted(lexicon.terms.to_pylist()) == ["zor", "zorg", "zorg "]
    assert set(zip(lexicon.toxic, lexicon.examples, strict=True)) == {
        (5000, 5000 + 50 + 19 * 49)
    }
