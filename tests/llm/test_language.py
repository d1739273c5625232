"""Language identification tests using synthetic languages, each with its own syllable set."""

import pytest

from daymark.llm.language import LanguageIdentifier
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "th er on an in ed st ou",
    "bb": "sch ung ei ch en ge ü tz",
    "cc": "ка ло ми не ро ту жи вы",
}


def fit(spark, rows: list[tuple], **options) -> LanguageIdentifier:
    rows = with_clashing_columns(
        create_small_dataframe(spark, rows, "lang string, text string")
    )
    return LanguageIdentifier.fit(rows, **options)


def predict_languages(spark, identifier, texts: list, **options) -> list[tuple]:
    prediction_col = identifier.identify(**options).alias("found")
    predictions_df = documents(spark, enumerate(texts)).select("doc_id", prediction_col)
    return [tuple(prediction) for _, prediction in values(predictions_df)]


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rows = [
        (lang, random_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(1, 40)
    ]
    mislabelled = ("bb", random_text(99, 80, SYLLABLES["aa"]))
    return [
        *rows,
        rows[-1],
        mislabelled,
        (None, "unlabelled"),
        ("bb", None),
        ("dd", "1 + 2"),
    ]


@pytest.fixture(scope="module")
def identifier(spark, training_rows) -> LanguageIdentifier:
    return fit(spark, training_rows)


def test_identifies_language_of_unseen_texts_of_any_length(spark, identifier):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (3, 10, 100, 5000)
    ]
    texts = [
        random_text(1000 + num_words, num_words, SYLLABLES[lang]).upper()
        for lang, num_words in cases
    ]
    for (lang, _), (predicted_lang, score, rejected) in zip(
        cases, predict_languages(spark, identifier, texts)
    ):
        assert predicted_lang == lang and 0 < score < 1 and not rejected


def test_scores_full_text_and_rejects_low_margin_predictions(spark, identifier):
    aa_text = random_text(500, 3000, SYLLABLES["aa"])
    bb_text = random_text(500, 3000, SYLLABLES["bb"])
    texts = [f"{aa_text[:4000]} {bb_text}", f"{aa_text} {bb_text}", "qqq xxx"]
    mostly_bb, ambiguous, unknown = predict_languages(
        spark, identifier, texts, min_margin=0.1
    )
    assert mostly_bb[0] == "bb" and not mostly_bb[2]
    assert ambiguous[0] in ("aa", "bb") and ambiguous[2]
    assert unknown == ("bb", 0.0, True)


def test_handles_edge_cases_and_empty_input(spark, identifier):
    texts = [text for _, text in edge_case_rows()] + ["123 ... 😀 —"]
    for text, (predicted_lang, score, rejected) in zip(
        texts, predict_languages(spark, identifier, texts)
    ):
        if any(character.isalpha() for character in text or ""):
            assert predicted_lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (predicted_lang, score, rejected) == ("und", 0.0, True)
    assert predict_languages(spark, identifier, []) == []


def test_dictionaries_respect_size_limit_and_are_independent_of_row_order(
    spark, training_rows
):
    options = {"sample_rows": 20, "dictionary_bytes": 600}
    dictionaries = fit(spark, training_rows, **options).dictionaries
    assert list(dictionaries) == ["bb", "cc", "aa"]
    assert all(500 < len(content) <= 600 for content in dictionaries.values())
    assert fit(spark, training_rows[::-1], **options).dictionaries == dictionaries


def test_handles_single_language_or_empty_training_set(spark, training_rows):
    texts = [random_text(700, 30), random_text(700, 30, SYLLABLES["cc"])]
    known, unknown = predict_languages(spark, fit(spark, training_rows[:30]), texts)
    assert (known[0], known[2], unknown[0], unknown[2]) == ("aa", False, "aa", True)
    assert predict_languages(spark, fit(spark, [("aa", "a")]), texts)[0][0] == "aa"
    assert predict_languages(spark, fit(spark, []), texts) == [("und", 0.0, True)] * 2


def test_spurious_label_does_not_change_existing_language_dictionary(
    spark, training_rows
):
    rows = training_rows[:30]
    noisy_identifier = fit(spark, [*rows, ("zz", random_text(800, 500))])
    assert noisy_identifier.dictionaries["aa"] == fit(spark, rows).dictionaries["aa"]
