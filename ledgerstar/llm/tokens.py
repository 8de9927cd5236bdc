"""Encoding texts with a tokenizer file, quickly and without loss."""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4
MARKS = ".,;:!?%*#$&()|\""


class TextEncoder(dict):
    """Encodes whole texts to token ids, as little-endian unsigned 32-bit integers.

    Many tokenizers drop white space, lower the case and never join letters
    with the marks after them.  For those a text's ids are the ids of its
    words in order, so words and their letters are encoded once and
    remembered (at most ``max_words`` of each).  Whether a tokenizer is of
    this kind is tried out first; any other encodes each text as a whole.
    """

    LONGEST_KEPT = 48

    def __init__(self, tokenizer_file: str, max_words: int = 600_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._max_words = max_words
        self._letters: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        # Byte-level vocabularies write each byte as one character.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._symbols = {ord(b): byte_level.pre_tokenize_str(a)[0][0][i]
                         for lead in range(0xC2, 0xE0) for a in (bytes((lead, 0x80 + x)).decode()
                                                                 for x in range(64))
                         for i, b in enumerate(a.encode().decode("latin-1"))}
        ids, model = self._ids, self._model_ids
        self._by_word = ids(" Word\n pair, ") == ids("Word") + ids("pair,") and ids(" \n") == b""
        self._by_letters = (self._by_word and ids("Word,%") == ids("word") + ids(",%")
                            and all(ids(x) == model(x) for x in ("word", "übermäßig", "événement")))

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()

    def _model_ids(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._symbols)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _letter_ids(self, letters: str) -> bytes:
        ids = self._letters.get(letters)
        if ids is None:
            plain = letters.isalpha() and max(letters) < "\u0800" \
                and unicodedata.is_normalized("NFC", letters)
            ids = self._model_ids(letters) if plain else self._ids(letters)
            if len(letters) <= self.LONGEST_KEPT and len(self._letters) < self._max_words:
                self._letters[letters] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        lower = letters.lower()
        # The lower case of a capital sigma depends on its place in the word, and that of some letters
        # ends in a mark which belongs with what follows.
        if self._by_letters and letters.isalpha() and lower.isalpha() and "Σ" not in letters:
            ids = self._letter_ids(lower)
            if len(letters) < len(word):
                ids += self[word[len(letters):]]
        else:
            ids = self._ids(word)
        if len(word) <= self.LONGEST_KEPT and len(self) < self._max_words:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if not self._by_word:
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
