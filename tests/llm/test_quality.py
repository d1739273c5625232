import numpy as np
import pyarrow as pa
import pytest

from daymark.llm.boosting import BoostedTrees
from daymark.llm.quality import QualityClassifier
from daymark.llm.text_statistics import STATISTICS, text_statistics
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def made_up_text(number: int) -> str:
    """Generate clean text if `number` is even and corrupted text if it is odd."""
    text = random_text(number, 20 + number % 90)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        " | ".join(text.split()),
        text[:25] * 20,
    ]
    return corrupted_texts[number % 3] if number % 2 else text


def fit(spark, rows: list[tuple], labels: list[tuple], **options) -> QualityClassifier:
    labels = with_clashing_columns(
        create_small_dataframe(spark, labels, "doc_id long, quality int")
    )
    return QualityClassifier.fit(documents(spark, rows), labels, **options)


def scores(spark, classifier: QualityClassifier, rows: list[tuple]) -> list[tuple]:
    return values(documents(spark, rows).select("doc_id", classifier.score()))


def test_text_statistics_match_hand_computed_values():
    (row,) = text_statistics(pa.array(["Go go go on!\n\n 7 |\n7 |"]))
    assert dict(zip(STATISTICS, row, strict=True)) == pytest.approx(
        {
            "upper_case_share": 1 / 22,
            "digit_share": 2 / 22,
            "space_share": 6 / 22,
            "line_break_share": 3 / 22,
            "punctuation_share": 0,
            "exclamation_share": 1 / 22,
            "symbol_share": 2 / 22,
            "plain_letter_share": 7 / 22,
            "words": 8,
            "mean_word_bytes": 13 / 8,
            "word_bytes_spread": np.std([2, 2, 2, 3, 1, 1, 1, 1]),
            "short_word_share": 1,
            "long_word_share": 0,
            "stutter_share": 1 / 8,
            "repeated_word_share": 3 / 8,
            "repeated_pair_share": 1 / 7,
            "repeated_phrase_share": 0,
            "words_per_line": 8 / 3,
            "repeated_line_share": 1 / 3,
            "sentence_line_share": 1 / 3,
        }
    )


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], *map(made_up_text, range(12)), ""]
    unbatched_stats = np.vstack([text_statistics(pa.array([text])) for text in texts])
    assert np.array_equal(
        text_statistics(pa.array(["first", *texts])[1:]), unbatched_stats
    )
    assert not unbatched_stats[-1].any()


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(1).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    probabilities = model.predict(features[3000:])
    assert np.mean((probabilities >= 0.5) == labels[3000:]) > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= len(model.features[tree]):
            return model.leaf_values[tree, node - len(model.features[tree])]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + 2 if goes_right else 2 * node + 1)

    for row, probability in zip(features[3000:3020], probabilities):
        log_odds = model.base_log_odds + sum(
            get_leaf_value(t, row) for t in range(len(model.features))
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_classifies_unseen_texts_despite_noisy_training_data(spark):
    rows = [(doc_id, made_up_text(doc_id)) for doc_id in range(100, 500)]
    labels = [
        (doc_id, int(doc_id % 2 == 0) ^ (doc_id % 41 == 0)) for doc_id, _ in rows[:300]
    ]
    labels += [(None, 1), (3, None), (0, 0), (5, 0), (5, 1), (9999, 1), *labels[:5]]
    classifier = fit(spark, rows[:300] + edge_case_rows(), labels, sample_rows=250)
    held_out_scores = scores(spark, classifier, rows[300:])
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in held_out_scores]
        )
        >= 0.97
    )

    edge_case_scores = scores(spark, classifier, edge_case_rows())
    assert len(edge_case_scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert dict(edge_case_scores)[0] == dict(edge_case_scores)[1]
    refit_classifier = fit(
        spark, edge_case_rows() + rows[299::-1], labels[::-1], sample_rows=250
    )
    assert scores(spark, refit_classifier, edge_case_rows()) == edge_case_scores


def test_scores_are_defined_for_empty_or_single_class_training_set(spark):
    rows = [(1, "one"), (2, None)]
    assert scores(spark, fit(spark, [], [(1, 1)]), rows) == [(1, 0.5), (2, 0.5)]
    assert all(
        score > 0.5 for _, score in scores(spark, fit(spark, rows, [(1, 1)]), rows)
    )
    assert scores(spark, fit(spark, rows, []), []) == []
