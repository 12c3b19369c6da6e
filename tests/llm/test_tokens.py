"""Token ids put together from pieces against encoding each text whole."""

from __future__ import annotations

import os
import random

import pytest

from credscore.llm import tokens

PARTS = [
    "a", "B", " ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "'", "ñ", "e\u0301", "日", "1", "²", "<|endoftext|>", "\0", "\x01", ".", "!!", "_", "\xa0", " word", " word,%%%\nNext",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(monkeypatch, name):
    # small limits, so that pieces are forgotten, texts are cut and several rounds are needed
    monkeypatch.setattr(tokens, "PIECES_KEPT", 500)
    monkeypatch.setattr(tokens, "CHARS", 5000)
    monkeypatch.setattr(tokens, "STRETCH", 300)
    made = random.Random(4)
    texts = ["", " ", "\n", "  B"] + ["".join(made.choices(PARTS, k=made.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(made.choices(PARTS, k=3000)), "x" * 2000, "word " * 1000]
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == whole
