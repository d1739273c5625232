import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from daymark.llm.lattice import Vocabulary
from daymark.llm.segmentation import decode_pieces, sample_segmentations
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import documents, edge_case_rows, get_physical_plan, random_text


def probabilities(log_weights: dict[tuple, float], alpha: float) -> dict[tuple, float]:
    log_total = np.logaddexp.reduce([alpha * weight for weight in log_weights.values()])
    return {
        pieces: math.exp(alpha * weight - log_total)
        for pieces, weight in log_weights.items()
    }


def unigram_model(piece_probs: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf containing <unk> followed by the given pieces."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    unknown_type, score_tag = b"\x18\x02", b"\x15"
    pieces = [encode_field(1, b"<unk>") + unknown_type] + [
        encode_field(1, piece.encode()) + score_tag + struct.pack("<f", math.log(prob))
        for piece, prob in piece_probs.items()
    ]
    return b"".join(encode_field(1, piece) for piece in pieces)


def test_unigram_samples_and_probabilities_match_sentencepiece(spark, tmp_path):
    piece_probs = {
        "▁": 0.1,
        "a": 0.2,
        "b": 0.25,
        "ab": 0.2,
        "▁a": 0.14,
        "ba": 0.07,
        "▁abab": 0.04,
    }
    path = tmp_path / "unigram.model"
    text = "abab bab"
    alpha = 0.5
    path.write_bytes(unigram_model(piece_probs))
    model = sentencepiece.SentencePieceProcessor(str(path))
    vocabulary = Vocabulary.from_file(path)
    rows = sample_segmentations(
        documents(spark, [(1, text)]), vocabulary, 100, alpha
    ).collect()
    assert sorted(row.ids for row in rows) == sorted(
        model.nbest_encode_as_ids(text, 100)
    )
    draws = model.encode(
        [text] * 40_000, enable_sampling=True, alpha=alpha, nbest_size=-1
    )
    frequencies = {
        ids: count / len(draws) for ids, count in Counter(map(tuple, draws)).items()
    }
    actual_probs = {tuple(row.ids): math.exp(row.log_prob) for row in rows}
    assert actual_probs == pytest.approx(frequencies, abs=0.012)


def test_long_text_without_whitespace_is_sampled_in_full(spark, vocabulary):
    text = "".join(random.Random(0).choices("acgt", k=200_000))
    rows = sample_segmentations(documents(spark, [(1, text)]), vocabulary).collect()
    assert len({tuple(row.ids) for row in rows}) == 3 and all(
        row.round_trip for row in rows
    )


def test_large_sample_size_enumerates_each_segmentation_once(
    spark, vocabulary, segmentations
):
    texts = [None, "", "a", "there", "on  it\n", "né 🦜▁"]
    rows = sample_segmentations(
        documents(spark, enumerate(texts)), vocabulary, 500
    ).collect()
    for doc_id, text in enumerate(texts):
        expected = probabilities(segmentations(text), alpha=1)
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.sample for row in doc_rows] == list(range(1, len(expected) + 1))
        assert {
            tuple(row.ids): math.exp(row.log_prob) for row in doc_rows
        } == pytest.approx(expected)
        assert {row.log_inclusion for row in doc_rows} == {0.0}


def test_samples_without_replacement_with_unbiased_weights(
    spark, vocabulary, segmentations
):
    text, alpha, num_trials = "on it", 0.1, 20_000
    probs = probabilities(segmentations(text), alpha)
    df = spark.range(num_trials).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    draw_counts = Counter()
    estimated_probs = defaultdict(float)
    for row in sample_segmentations(df, vocabulary, 3, alpha).collect():
        draw_counts[row.sample, tuple(row.ids)] += 1
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )

    expected = defaultdict(float)

    def accumulate_expected(drawn: tuple, prefix_prob: float) -> None:
        remaining_mass = 1 - sum(probs[pieces] for pieces in drawn)
        for pieces in probs.keys() - set(drawn):
            expected[len(drawn) + 1, pieces] += (
                prefix_prob * probs[pieces] / remaining_mass
            )
            if len(drawn) < 2:
                accumulate_expected(
                    (*drawn, pieces), prefix_prob * probs[pieces] / remaining_mass
                )

    accumulate_expected((), 1.0)
    for outcome, prob in expected.items():
        assert abs(draw_counts[outcome] - num_trials * prob) < 4.5 * math.sqrt(
            num_trials * prob
        )
    assert estimated_probs == pytest.approx(probs, abs=0.006)


def test_edge_case_texts_round_trip(spark, vocabulary, tokenizer_dir):
    rows = edge_case_rows()
    sampled_df = sample_segmentations(documents(spark, rows), vocabulary, samples=2)
    decoded = sampled_df.withColumn("text", decode_pieces("ids", vocabulary)).collect()
    assert Counter(
        (row.doc_id, row.text) for row in decoded if row.sample == 1
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    assert all(
        row.round_trip and row.log_prob <= 0 >= row.log_inclusion for row in decoded
    )
    assert len({(row.doc_id, *row.ids) for row in decoded}) == len(decoded) - 2

    model = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    assert all(model.decode(row.ids) == row.text for row in decoded)


def test_samples_depend_only_on_seed_id_and_text(spark, vocabulary):
    df = documents(
        spark, [(doc_id, random_text(doc_id % 5, 60)) for doc_id in range(20)]
    )
    baseline = values(sample_segmentations(df, vocabulary))
    assert values(sample_segmentations(df.repartition(7), vocabulary)) == baseline
    assert (
        values(sample_segmentations(df.where("doc_id = 0"), vocabulary)) == baseline[:3]
    )
    assert values(sample_segmentations(df, vocabulary, seed=1)) != baseline
    assert len({tuple(row[2]) for row in baseline}) == 60


def test_invalid_bytes_are_encoded_as_replacement_characters(spark, vocabulary):
    df = spark.sql("SELECT 'key' AS name, CAST(X'61FF62' AS string) AS body")
    sampled_df = sample_segmentations(
        df, vocabulary, 1, id_column="name", text_column="body"
    )
    assert values(sampled_df.select("name", decode_pieces("ids", vocabulary))) == [
        ("key", "a\ufffdb")
    ]
    assert "Exchange" not in get_physical_plan(sampled_df)


def test_decoding_skips_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.surfaces.index(b" the")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [None, -1, word_id, 10**6],
        [lead_byte_id],
    ]
    df = create_small_dataframe(
        spark, enumerate(id_lists), "number int, ids array<int>"
    )
    decoded = values(df.select("number", decode_pieces("ids", vocabulary)))
    assert [text for _, text in decoded] == [None, "", "the the", "the", "\ufffd"]


def test_empty_input_returns_no_samples(spark, vocabulary):
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []
