"""Token ids of whole texts by a public word-level BPE vocabulary, with each distinct word encoded about once a worker."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import numpy as np

#: Once a worker knows the ids of so many words (about 170 bytes each), it keeps those of its latest texts.
KNOWN_WORDS = 900_000
_JOINED_WORDS = 500
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _split(word: bytes) -> tuple[bytes, bytes]:
    """A word's letters and the symbols after them, which pre-tokenizers part anyway; ASCII letters in lower case."""
    core = word.rstrip(_SYMBOLS)
    if core.isalpha():
        return core.lower(), word[len(core) :]
    if core and b"<|" not in word and (core[-1] < 128 or core.decode("utf-8", "replace")[-1].isalpha()):
        return core, word[len(core) :]
    return word, b""


class WordEncoder:
    """Encodes texts word by word, which gives the ids of the whole text if no token spans white space.

    That holds for vocabularies that lower-case, drop white space and part letters from symbols
    before they look for tokens. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._known: dict[bytes, bytes] = {}

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """One call for many words: a call costs far more than a word."""
        for at in range(0, len(words), _JOINED_WORDS):
            part = [w.decode("utf-8", "replace") for w in words[at : at + _JOINED_WORDS]]
            starts = np.cumsum([0, *(len(w) + 1 for w in part)])
            found = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            edges = 4 * np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts)
            data = ids.tobytes()
            yield from (data[a:b] for a, b in zip(edges[:-1], edges[1:]))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; texts are taken in small groups so that memory follows the longest ones."""
        group, size = [], 0
        for text in texts:
            group.append(text.encode("utf-8", "replace").split())
            size += len(group[-1])
            if size > 1_000_000:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[bytes]]) -> Iterator[bytes]:
        known, words = self._known, set().union(*group)
        new = list(words - known.keys())
        cores, tails = map(list, zip(*map(_split, new))) if new else ([], [])
        parts = list({*cores, *tails} - known.keys())
        known.update(zip(parts, self._encode_words(parts)))
        known.update(zip(new, map(add, map(known.__getitem__, cores), map(known.__getitem__, tails))))
        for text in group:
            yield b"".join(map(known.__getitem__, text))
        if len(known) > KNOWN_WORDS:  # common words are in every group, so they stay
            self._known = {w: known[w] for w in words}


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder a worker process, so that its known words serve later tasks too."""
    return WordEncoder(vocabulary)
