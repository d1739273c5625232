import os
from pathlib import Path

import pytest

from daymark.llm import corpus
from daymark.llm.lattice import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return corpus.load_piece_vocabulary(tokenizer_dir)


@pytest.fixture(scope="session")
def segmentations(vocabulary):
    """Return a function that maps every segmentation of a text to its total log probability."""
    piece_ids = {
        surface.decode(): piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces)
        if vocabulary.is_ordinary[piece_id]
    }

    def enumerate_segmentations(suffix: str) -> list[tuple]:
        if not suffix:
            return [()]
        heads = {
            n: (piece_ids[suffix[:n]],)
            for n in range(1, len(suffix) + 1)
            if suffix[:n] in piece_ids
        }
        heads.setdefault(
            1, tuple(vocabulary.byte_ids[list(suffix[0].encode())].tolist())
        )
        return [
            head + tail
            for n, head in heads.items()
            for tail in enumerate_segmentations(suffix[n:])
        ]

    def score_segmentations(text: str | None) -> dict[tuple, float]:
        candidates = enumerate_segmentations(f" {text}" if text else "")
        return {
            pieces: sum(vocabulary.log_probs[piece] for piece in pieces)
            for pieces in candidates
        }

    return score_segmentations


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")
