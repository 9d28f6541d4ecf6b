"""Encoders give the ids of the tokenizer files themselves."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlewise.llm.tokenizing import TextEncoder, read_definition


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tool, encoder = Tokenizer.from_file(path), TextEncoder(read_definition(path))
    tool.encode_special_tokens = True
    assert encoder.vocabulary == tool.get_vocab_size(with_added_tokens=True)
    rng = random.Random(2)
    pieces = ["don't", "They'LL", "<|endoftext|>", "été", "Straße.", "ⅷ½", "中文字", "👩‍👩‍👧", " ", "  ", "\n\n", "\t", "\x85", "\x1c", "　", "12,5", "!?", "İx", "\x00", "word", "a" * 70]
    texts = [None, "", "x" * 20_000, " " * 20_000, *("".join(rng.choices(pieces, k=60)) for _ in range(300))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tool.encode(text or "", add_special_tokens=False).ids, text


def test_words_are_encoded_by_ranks_and_newer_characters_by_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tool, encoder = Tokenizer.from_file(path), TextEncoder(read_definition(path))
    tool.encode_special_tokens = True
    by_tokenizer, encoder._plain = encoder._plain, None
    marks = "".join(map(chr, [*range(0x300, 0x345), 0x1DF6, 0x5A8, 0x64B]))
    rng = random.Random(3)
    known = ["ΟΔΟΣ ΣΑΣ.", "'tis the dogs' don't''s 5's", "a b 'll", *("".join(rng.choices("aeo 'ÉΣ1." + marks, k=80)) for _ in range(300)),
             *(f"a{chr(c)}b {chr(c)}s'{chr(c)} 1{chr(c)}" for c in range(0x3000))]
    known = [x for x in known if not any(unicodedata.category(c) == "Cn" for c in x)]

    def check(texts):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == tool.encode(text, add_special_tokens=False).ids, text

    check(known)
    encoder._plain = by_tokenizer
    check(["plain", "new Ƛ letter", "Ᲊ", "x\U000323b0y"])
