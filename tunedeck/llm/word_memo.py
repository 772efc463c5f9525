"""Remembers the token ids of words, so that a corpus is tokenised once per distinct word.

In the split patterns of byte-level BPE vocabularies white space only ever leads
a match. A text can therefore be cut before any space or newline that follows a
visible character, and its encoding is the concatenation of its parts' encodings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

_MARK = "\x1f"
_TEXTS_AT_ONCE = 256
_WORDS_AT_ONCE = 64
_WORD = re.compile(r"\s*\S+|\s+\Z")
# Characters that Python counts as white space and tokenisers do not.
_UNSURE = re.compile("[\x1c-\x1f]")


class WordMemo:
    """Turns texts into little-endian unsigned 32-bit ids, packed as bytes.

    ``encode_many`` maps a list of strings to a list of id lists, and
    ``token_bytes[id]`` is the number of bytes that a token stands for. At most
    ``limit`` words are remembered; the memo then starts afresh.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], Sequence[Sequence[int]]],
        token_bytes: np.ndarray,
        limit: int = 1_000_000,
    ):
        self._encode_many = encode_many
        self._token_bytes = token_bytes
        self._limit = limit
        self._memo: dict[str, bytes] = {}

    @staticmethod
    def words(text: str) -> list[str]:
        """Parts whose encodings, joined, are the encoding of the text."""
        if _UNSURE.search(text):
            return [text]
        parts = text.replace(" ", _MARK + " ").replace("\n", _MARK + "\n").split(_MARK)
        if _has_odd_space(text) or any(map(str.isspace, parts)):
            return _WORD.findall(text)
        return parts

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        done: list[bytes] = []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            done += self._encode(texts[i : i + _TEXTS_AT_ONCE])
        return done

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        split = [self.words(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self._memo)
        if len(self._memo) + len(new) > self._limit:
            self._memo = {}
            new = set(chain.from_iterable(split))
        if new:
            self._learn(new)
        find = self._memo.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Encodes new words: those that can stand side by side in groups, others alone."""
        joined = [w for w in new if w and w[0] in " \n" and not w[-1].isspace() and not _UNSURE.search(w)]
        alone = list(new.difference(joined))
        for word, ids in zip(alone, self._encode_many(alone)):
            self._memo[word] = np.asarray(ids, "<u4").tobytes()
        groups = [joined[i : i + _WORDS_AT_ONCE] for i in range(0, len(joined), _WORDS_AT_ONCE)]
        for words, ids in zip(groups, self._encode_many(["".join(g) for g in groups])):
            flat = np.asarray(ids, "<u4")
            word_ends = np.cumsum([len(w.encode()) for w in words])
            ends = (np.searchsorted(np.cumsum(self._token_bytes[flat]), word_ends) + 1) * 4
            data, start = flat.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self._memo[word] = data[start:end]
                start = end


def _has_odd_space(text: str, _search=re.compile(r"[^\S \n]").search) -> bool:
    """Whether the text holds white space besides spaces and newlines."""
    return any(c in text for c in "\t\r\v\f") or not text.isascii() and _search(text) is not None
