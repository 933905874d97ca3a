import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

sys.path.insert(0, str(Path(__file__).parent))

from clickwise.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Made up for the test: white space in odd places, rare characters, long runs.
ODD = ["\n", "\n a", " lead", "trail  ", "a  b\n\n   c", "\u2581x", "\u6f22\u5b57 \U0001f600\x00b", "a" * 3000, "MERCHANTABILITY " * 3, " " * 40 + "x"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(MODEL)


def test_long_words_are_cut_and_encoded_as_a_whole(vocabulary):
    """Words of many characters, made up for the test, equal the reference encoder's."""
    draw = random.Random(3)
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for letters in ("abcdefgh/_-+XYZ0123", "the quick \u6f22\u5b57\u0416\u0434".replace(" ", ""), "=-"):
        word = "".join(draw.choices(letters, k=50_000))
        got = [r for a in pieces.Encoder(vocabulary).encode([word, "a " + word]) for r in a.to_pylist()]
        assert got == [model.encode(word), model.encode("a " + word)]
    parts = pieces.cut_long_word("".join(draw.choices("abcdefgh/_-+XYZ0123", k=50_000)), vocabulary.neighbours)
    assert max(map(len, parts)) < 2 * pieces.LONG + 2
