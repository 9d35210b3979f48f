"""Encode texts with a tokenizer file, each distinct word once.

A tokenizer that drops white space encodes every word by itself, so a text's ids
are those of its words, and most words of a text are known from earlier ones.
"""

import os
import re
from array import array
from functools import lru_cache

import numpy as np

KEPT_WORDS = 200_000  # and those of one text more, in each of two generations
PART_LENGTH = 1 << 18
# Letters that a tokenizer's first steps may be skipped for, if they turn each into
# the same characters whatever stands beside it: those of most European languages.
_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_MARKS = ".,;:!?"
# Blanks to Python, but not to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BLANKS = re.compile("[^\\S\x1c-\x1f]+")


class TextEncoder:
    """Token ids of texts as little-endian numbers of ``width`` bytes.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Every worker has its own core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._type, self._item = ("<u2", "H") if self.width == 2 else ("<u4", "I")
        whole, word, marked = self._ids([" ab\t, \n ab,", "ab", ","])
        self._by_word = np.array_equal(whole, np.concatenate((word, marked, word, marked)))
        self._ignores_case = np.array_equal(*self._ids(["AZ", "az"]))
        pieces = {ord(letter): self._first_steps(letter) for letter in _LETTERS}
        self._letters = {code: found[0] for code, found in pieces.items() if len(found) == 1}
        letters = "".join(map(chr, self._letters))
        if self._first_steps(letters) != [letters.translate(self._letters)]:
            letters = ""
        self._plain_word = re.compile("([{0}]+)([{1}]?)".format(letters, _MARKS)) if letters else None
        self._marks = {mark: ids.tobytes() for mark, ids in zip(_MARKS, self._ids(list(_MARKS)))}
        # Words seen lately, and those seen before them.
        self._words, self._older = {}, {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype=self._type) for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _first_steps(self, text: str) -> list[str]:
        """The pieces of a text that the model gets."""
        normal = self._tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new words."""
        if len(self._words) >= KEPT_WORDS:
            self._words, self._older = {}, self._words
        older, tokenize, others = self._older, self._tokenizer.model.tokenize, []
        for word in words:
            ids = older.get(word)
            if ids is None:
                plain = self._plain_word.fullmatch(word) if self._plain_word else None
                if plain is None:
                    others.append(word)
                    continue
                stem, mark = plain.groups()
                ids = array(self._item, [token.id for token in tokenize(stem.translate(self._letters))]).tobytes()
                if mark:
                    ids += self._marks[mark]
            self._words[word] = ids
        self._words.update((word, ids.tobytes()) for word, ids in zip(others, self._ids(others)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text counts as empty."""
        text = text or ""
        if not self._by_word:
            return self._ids([text])[0].tobytes()
        return b"".join([self._encode_words(text[i:j]) for i, j in _parts(text)])

    def _encode_words(self, text: str) -> bytes:
        if self._ignores_case and text.isascii():
            text = text.lower()
        words = text.split() if _SEPARATORS.search(text) is None else [word for word in _BLANKS.split(text) if word]
        known = self._words
        ids = list(map(known.get, words))
        if None in ids:
            self._learn({word for word, found in zip(words, ids) if found is None})
            new = self._words
            ids = [new[word] if found is None else found for word, found in zip(words, ids)]
        return b"".join(ids)


def _parts(text: str) -> list[tuple[int, int]]:
    """A long text in parts that end at blanks."""
    borders = [0]
    while len(text) - borders[-1] > PART_LENGTH:
        end = text.find(" ", borders[-1] + PART_LENGTH)
        if end < 0:
            break
        borders.append(end)
    return list(zip(borders, borders[1:] + [len(text)]))


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a worker."""
    return TextEncoder(tokenizer_json)
