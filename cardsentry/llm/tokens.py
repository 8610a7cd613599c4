"""Token ids of whole documents, from the file of a public tokenizer."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
WORD_END = "</w>"  # ends the last token of a word in the vocabulary
ENDINGS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # never join the letters before them; an apostrophe can


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Words repeat, so each distinct word is encoded once and remembered.  When
    ``CACHED_WORDS`` are known, those not seen again until as many new ones are known
    get forgotten.  The ids equal those of encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        """Free the remembered words."""
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        # Bytes split at ASCII white space alone, which the tokenizer drops as well.
        words = [(t or "").encode().split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        known = self.known
        apart, others, letters = [], set(), set()
        for word in self._unknown(set().union(*words)):
            stem = word.rstrip(ENDINGS)
            if stem.isalpha() or not stem.isascii() and _letters_only(stem.decode()):
                lower, end = stem.lower(), word[len(stem):]
                letters.add(lower)
                others.add(end)
                apart.append((word, lower, end))
            else:
                others.add(word)
        self._learn_letters(self._unknown(letters))
        self._learn(self._unknown(others))
        for word, stem, end in apart:
            known[word] = known[stem] + known[end]
        return [np.frombuffer(b"".join(map(known.__getitem__, ws)), dtype="<u4") for ws in words]

    def _unknown(self, words: set[bytes]) -> list[bytes]:
        """The words to encode; those known from before are taken over."""
        new = words.difference(self.known)
        if self.older:
            again = {word: self.older[word] for word in new if word in self.older}
            self.known.update(again)
            new.difference_update(again)
        return list(new)

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode many words of letters as one text, and cut the ids where words end."""
        for first in range(0, len(words), 5000):
            part = words[first : first + 5000]
            text = b" ".join(part).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) != len(part):  # a letter that the tokenizer takes apart
                self._learn(part)
                continue
            data, begin = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist()):
                self.known[word] = data[begin:end]
                begin = end

    def _learn(self, words: list[bytes]) -> None:
        codes = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        for word, code in zip(words, codes):
            self.known[word] = array("I", code.ids).tobytes()


def _letters_only(text: str) -> bool:
    """Whether a word has letters alone, in lower case too (a dotted capital I becomes two characters)."""
    return text.isalpha() and text.lower().isalpha()


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(definition)
