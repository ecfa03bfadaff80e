"""Ids put together from those of words equal the tokenizer's on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from fraudscope.llm import word_ids
from fraudscope.llm.packing import TOKENIZER_FILE as WORDS_FILE
from fraudscope.llm.token_files import TOKENIZER_FILE as BYTES_FILE


@pytest.mark.parametrize("name", [WORDS_FILE, BYTES_FILE])
@pytest.mark.parametrize("cached", [50, 500_000])
def test_ids_equal_the_tokenizers(monkeypatch, name, cached):
    monkeypatch.setattr(word_ids, "CACHED", cached)
    monkeypatch.setattr(word_ids, "GROUP_CHARS", 500)
    rng = random.Random(6)
    # Made-up texts of letters, digits, marks, combining accents and white space of all kinds.
    signs = ["a", "Be", "don", "'t", "'", "7", "12", ".", ",", "_", "-", "(", "€", "½", "é", "é", "́", "漢", "ß", "İ", "\u0958", "x" * 70]
    spaces = [" ", "  ", "\n", "\t ", "\r\n", "\xa0", "　", "\x1c", "\x85", "​"]
    texts = ["".join(rng.choices(signs + spaces, k=rng.randint(0, 60))) for _ in range(3000)] + ["", " ", "a<|endoftext|>b [UNK]"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    whole, words = Tokenizer.from_str(definition), word_ids.WordIds(definition)
    for text, ids in zip(texts, words.encode_all(texts), strict=True):
        assert list(memoryview(ids).cast("I")) == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert len(words) <= cached
