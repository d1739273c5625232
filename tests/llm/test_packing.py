import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from daymark.llm import corpus
from daymark.llm.packing import DocumentEncoder, pack_documents
from tests.datasets import values
from tests.llm.samples import documents, edge_case_rows, get_physical_plan, random_text


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_splits_documents_into_power_of_two_chunks(spark, tokenizer_dir, file, by_word):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    expected = Counter()
    for doc_id, text in edge_case_rows():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        start = 0
        while start < len(token_ids):
            length = min(256, 1 << (len(token_ids) - start).bit_length() - 1)
            chunk = np.array(token_ids[start : start + length], "<u4").tobytes()
            expected[
                doc_id, start, length, len(token_ids), chunk, zlib.crc32(chunk)
            ] += 1
            start += length

    encoder = DocumentEncoder.from_file(tokenizer_dir / file, end_id=7, by_word=by_word)
    packed_df = pack_documents(
        documents(spark, edge_case_rows()), encoder, max_length=256
    )
    sequences = sorted(packed_df.collect(), key=lambda row: row.sequence_id)
    assert Counter(row[:6] for row in sequences) == expected
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [(row.length, row.bucket_position, row.offset) for row in sequences] == [
        (length, position, 0)
        for length, bucket_size in sorted(
            Counter(row.length for row in sequences).items(), reverse=True
        )
        for position in range(bucket_size)
    ]
    assert "SinglePartition" not in get_physical_plan(packed_df)


def test_order_depends_on_seed_not_partitioning(spark, set_conf):
    df = documents(
        spark, [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)]
    )
    encoder = corpus.load_document_encoder()
    baseline = values(pack_documents(df, encoder))
    assert values(pack_documents(df, encoder, seed=1)) != baseline
    set_conf("spark.sql.shuffle.partitions", "1")
    assert values(pack_documents(df.repartition(5), encoder)) == baseline


def test_handles_empty_input_and_null_text_and_rejects_invalid_max_length(spark):
    encoder = corpus.load_document_encoder()
    assert pack_documents(documents(spark, []), encoder).collect() == []
    packed_df = pack_documents(documents(spark, [(1, None)]), encoder)
    assert values(packed_df, "length", "ids", "sequence_id") == [(1, b"\1\0\0\0", 0)]
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), encoder, max_length=1000)
