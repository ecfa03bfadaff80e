"""Token ids of texts, put together from those of their words.

Byte-pair encoders never merge across the step from a word to the white space
behind it, so a text's ids are those of its pieces, each a word with the white
space before it.  Pieces met before are looked up; new ones are encoded together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizers see it; unlike Python's, without the separators \x1c to \x1f.
SPACE = "\t-\r \x85\xa0  -     　"
ASCII_MARKS = r"!-/:-@\[-`{-~"
# Letters and digits are a piece of their own before an ASCII mark, where encoders always start a new token.
# Not so \u0130 and some letters from \u0900 on: normalisation splits off an accent that joins the mark.
PIECE = re.compile(f"[{SPACE}]*+(?:[^\\W_\u0130\u0900-\U0010ffff]++(?=[{ASCII_MARKS}{SPACE}]|\\Z)|[^{SPACE}]+)|[{SPACE}]+")
CACHED = 500_000
GROUP_CHARS = 1 << 20


class WordIds(dict):
    """Piece to its ids as little-endian unsigned 32-bit integers; the first ``CACHED`` short pieces are kept."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.passing: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        return self.passing[piece]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one call; those that are not kept stay known until the next call."""
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1))).tolist()
        self.passing = {}
        for piece, start, end in zip(pieces, ends, ends[1:]):
            kept = self if len(piece) <= 64 and len(self) < CACHED else self.passing
            kept[piece] = ids[start:end]

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        # A text that holds a special token's string goes to the tokenizer as it is.
        cut = [None if any(s in t for s in self.special) else PIECE.findall(t) for t in texts]
        new = [p for p in set().union(*filter(None, cut)) if p not in self]
        if new:
            self._learn(new)
        for text, pieces in zip(texts, cut):
            if pieces is None:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.__getitem__, pieces))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each whole text; about ``GROUP_CHARS`` characters are held as pieces at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The worker's cached ids for a tokenizer, kept from task to task."""
    return WordIds(definition)
