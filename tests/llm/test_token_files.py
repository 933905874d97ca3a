"""Token files against the tokenizer itself, and against plain arrays."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import token_files as t

#: Made up for the test: white space in odd places, special tokens, contractions.
ODD = [" lead", "a  b", " ", "<|endoftext|> x <|endoftext|>", "it's 'll\n\n x\t y  z  ", "\x1c a \x85 b", "漢字 \U0001f600 a", "\r\n x"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("top", [1, 2, 700, 70_000])
def test_wavelet_matrix_answers_like_an_array(monkeypatch, top):
    monkeypatch.setattr(t, "BLOCK_BITS", 64)
    draw = np.random.default_rng(top)
    for size in (0, 1, 64, 1000):
        ids = draw.integers(0, top, size, np.uint32)
        shard = t.TokenShard(t.TokenShard.pack(ids, pa.table({"key": [1], "end": [size]})))
        assert (shard.all_tokens() == ids).all()
        places = draw.integers(0, max(size, 1), 50 * bool(size))
        assert (shard.tokens(places) == ids[places]).all()
        for token in {*ids[:20].tolist(), 0, top, 1 << 20}:
            assert shard.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert shard.count(token) == (ids == token).sum()
