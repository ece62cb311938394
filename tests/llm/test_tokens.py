"""Token ids of whole batches, against the tokenizer itself."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm import tokens
from orderlake.llm.tokens import WordEncoder, default_tokenizer

ODD = ["It's a Über-test,\tisn't it?\n\nYes   é <|endoftext|> 42", None, "", " \n", "A1²3 ÀÉÎ ß İi ſ ǅ x\x0by\x0c z é '' \"'s don'tell", "你好 Привет x<|startoftext|>y \x00 a\x1cb",
       "q" * 300, "...!!!?? --- a_b C++ 3.14 ½ x", "word list " * 50, " ".join(f"n{i}" for i in range(9000))]


def _encoded(encoder, texts):
    return [ids[a:b].tolist() for ids, ends in encoder.encode(pa.array(texts, pa.string())) for a, b in zip(ends[:-1], ends[1:])]


@pytest.mark.parametrize("remembered", [tokens._REMEMBERED, 5_000])
def test_ids_equal_the_tokenizers(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "_REMEMBERED", remembered)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 20_000)
    draw = random.Random(1)
    letters = [chr(code) for code in (*range(9, 14), *range(28, 127), *range(0x80, 0x300), 0x301, 0x3A3, 0x410, 0x4E00, 0x1F600, 0x2028, 0x3000)]
    texts = ODD + ["".join(draw.choice(letters if draw.random() < 0.2 else "abcdefgh tion'é1.") for _ in range(draw.randrange(90))) for _ in range(3000)]
    encoder, plain = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    wanted = [encoding.ids for encoding in plain.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert _encoded(encoder, texts) == wanted
    assert _encoded(encoder, texts[::-1]) == wanted[::-1]
    encoder.merges_here = False
    encoder._forget()
    assert _encoded(encoder, texts[:200]) == wanted[:200]
