"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string there is exactly one token that its encoding
can end with.  Storing that token for each prefix encodes the string from left
to right without merging: the token ending at a place is the one whose
neighbour, the stored token where it starts, would not merge with any part of
it.  Bytes can be appended exactly, and after a change in the middle only the
places near it are computed again.

Texts are first cut by the split pattern, and each piece is encoded alone.
"""

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.shipping import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What a worker keeps, some 100 bytes each; pieces in each of two generations.
KEPT_PIECES = 150_000
KEPT_HEADS = 50_000
KEPT_PAIRS = 300_000
KEPT_PIECE_LENGTH = 40
HEAD_BYTES = 6  # pieces that begin alike share the tokens of these prefixes
_NEVER = 1 << 40


class Vocabulary:
    """Token ranks with what is needed to tell which tokens can be
    neighbours.  Single bytes must have the lowest ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._merged = {}
        self._halves = {}
        self._known = {}
        # Every ending of a token, with the token's rank if it is one itself.
        self._endings = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1 and not self._find_halves(token, rank):
                continue  # merging never arrives at this token
            for start in range(1, len(token)):
                self._endings.setdefault(token[start:], None)
            self._endings[token] = rank
        self._known.clear()  # answers from before all merges were known
        # Encoded pieces: those seen lately, and those seen before them.
        self._pieces, self._older_pieces = {}, {}
        self._heads = {}

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def _find_halves(self, token: bytes, rank: int) -> bool:
        for cut in range(1, len(token)):
            left, right = self._endings.get(token[:cut]), self._endings.get(token[cut:])
            if left is not None and right is not None and self.can_follow(left, right):
                self._merged[left, right] = rank
                self._halves[rank] = left, right
                return True
        return False

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens keeps them apart.

        Undoes the merges that made the tokens, latest first, and looks for a
        merge across the border that would have come before them.
        """
        pair = left, right
        known = self._known.get(pair)
        if known is not None:
            return known
        left_until = right_until = _NEVER
        apart = True
        while True:
            across = self._merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                apart = False
                break
            if left > right:
                if left not in self._halves:
                    break
                left_until, left = left, self._halves[left][1]
            else:
                if right not in self._halves:
                    break
                right_until, right = right, self._halves[right][0]
        if len(self._known) >= KEPT_PAIRS:
            self._known.clear()
        self._known[pair] = apart
        return apart

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that the encoding of ``data[:end]`` ends with, given
        those of all shorter prefixes."""
        endings, known = self._endings, self._known
        for start in range(end - 1, -1, -1):
            token = endings.get(data[start:end], -1)
            if token == -1:
                break
            if token is not None:
                apart = start == 0 or known.get((last[start], token))
                if apart or apart is None and self.can_follow(last[start], token):
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def last_tokens(self, data: bytes) -> list[int]:
        """The last token of every prefix, the empty one first."""
        head = data[:HEAD_BYTES]
        if len(data) > HEAD_BYTES:
            last = self._heads.get(head)
            if last is None:
                if len(self._heads) >= KEPT_HEADS:
                    self._heads.clear()
                last = self._heads[head] = self.last_tokens(head)
            last = last.copy()
        else:
            last = [-1]
        ending, known = self._endings.get, self._known.get
        for end in range(len(last), len(data) + 1):
            start = end - 1
            token = ending(data[start:end])
            while start:
                if token is not None:
                    pair = last[start], token
                    apart = known(pair)
                    if apart or apart is None and self.can_follow(*pair):
                        break
                start -= 1
                token = ending(data[start:end])
            last.append(token)
        return last

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as little-endian unsigned 32-bit integers."""
        found = self._older_pieces.get(piece)
        if found is None:
            data = piece.encode("utf-8")
            whole = self.ranks.get(data)
            ids = PrefixTokens(self, data).ids() if whole is None else [whole]
            found = struct.pack("<%dI" % len(ids), *ids)
        if len(piece) <= KEPT_PIECE_LENGTH:
            if len(self._pieces) >= KEPT_PIECES:
                self._pieces, self._older_pieces = {}, self._pieces
            self._pieces[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text; a null text counts as empty."""
        return self.join_pieces(split_text(text or ""))

    def join_pieces(self, pieces: list[str]) -> bytes:
        known = self._pieces
        return b"".join([known.get(piece) or self.encode_piece(piece) for piece in pieces])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_SPLIT = regex.compile(SPLIT_PATTERN)


def _tiktoken_finds(pattern: str, text: str) -> set[str]:
    """The characters of ``text`` that tiktoken matches."""
    single_bytes = {bytes([i]): i for i in range(256)}
    found = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
    return set(bytes(found.encode_ordinary(text)).decode())


@lru_cache(maxsize=1)
def _judged_apart() -> tuple[re.Pattern, re.Pattern, dict[str, str]]:
    """Characters that ``regex`` takes for letters or digits and tiktoken does
    not, or the other way, as the two know different versions of Unicode.

    Patterns for any character that may be one and for exactly these, and for each
    a character that both judge as tiktoken does.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    stand_ins = {}
    known = {kind: _tiktoken_finds(kind, every) for kind in (r"\p{L}", r"\p{N}")}
    for kind, found in known.items():
        for character in found ^ set(regex.findall(kind, every)):
            stand_ins[character] = "é" if character in known[r"\p{L}"] else "²" if character in known[r"\p{N}"] else "§"
    runs = []
    for code in sorted(map(ord, stand_ins)):
        if runs and runs[-1][1] == code - 1:
            runs[-1][1] = code
        else:
            runs.append([code, code])
    if not runs:
        never = re.compile("(?!)")
        return never, never, stand_ins
    exactly = "".join("{0}-{1}".format(chr(first), chr(last)) for first, last in runs)
    return re.compile("[{0}-\U0010ffff]".format(chr(runs[0][0]))), re.compile("[" + exactly + "]"), stand_ins


def _to_split(text: str) -> str:
    """A text of the same length that ``_SPLIT`` splits as tiktoken would split
    ``text``."""
    if text.isascii():
        return text
    possible, apart, stand_ins = _judged_apart()
    if possible.search(text) is None:
        return text
    return apart.sub(lambda found: stand_ins[found.group()], text)


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded alone."""
    same = _to_split(text)
    return _SPLIT.findall(text) if same is text or same == text else [text[m.start() : m.end()] for m in _SPLIT.finditer(same)]


class PrefixTokens:
    """The last token of every prefix of a byte string that is not split."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = data
        self._last = vocabulary.last_tokens(data)

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self._last[end])
            end -= len(self._vocabulary.tokens[found[-1]])
        return found[::-1]

    def append(self, data: bytes) -> None:
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``.

        Returns how many prefixes were computed: once as many neighbouring
        ones as the longest token has bytes agree with the old ones, all later
        ones do.
        """
        old, moved = self._last, start + len(data) - end
        self.data = self.data[:start] + data + self.data[end:]
        last = self._last = old[: start + 1]
        agree = 0
        for place in range(start + 1, len(self.data) + 1):
            last.append(self._vocabulary.last_token(self.data, place, last))
            if place > start + len(data):
                agree = agree + 1 if last[place] == old[place - moved] else 0
                if agree >= self._vocabulary.longest:
                    last.extend(old[place - moved + 1 :])
                    return place - start
        return len(self.data) - start


class EncodedText:
    """A text and its token ids, piece by piece, that can be edited."""

    # The split pattern looks at most this many characters past a piece.
    _AHEAD = 3

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self._vocabulary = vocabulary
        self.text = text
        self._pieces = split_text(text)

    def ids(self) -> bytes:
        return self._vocabulary.join_pieces(self._pieces)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``
        and split again only from the piece before them to the first old
        border after them."""
        first, begin = 0, 0
        while first < len(self._pieces) and begin + len(self._pieces[first]) + self._AHEAD <= start:
            begin += len(self._pieces[first])
            first += 1
        moved = start + len(text) - end
        borders, place = {}, begin
        for i in range(first, len(self._pieces)):
            if place >= end:
                borders[place + moved] = i
            place += len(self._pieces[i])
        self.text = self.text[:start] + text + self.text[end:]
        renewed, rest = [], len(self._pieces)
        for match in _SPLIT.finditer(_to_split(self.text), begin):
            if match.start() in borders:
                rest = borders[match.start()]
                break
            renewed.append(self.text[match.start() : match.end()])
        self._pieces[first:rest] = renewed


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``base64-token rank``, on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the text's token ids, as little-endian unsigned 32-bit
    integers.  Null and empty texts give no ids."""
    ship_package(docs.sparkSession)
    # The size of a vocabulary, whatever the number of documents.
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(vocabulary.value.encode)

    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", data: str = "bytes"
) -> DataFrame:
    """Add what ``encode_texts`` and ``decode_texts`` after it would add.  One
    worker does both, so that a task does not keep two of them in memory."""
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.pandas_udf("ids binary, data binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = texts.map(vocabulary.value.encode)
            yield pd.DataFrame({"ids": found, "data": found.map(vocabulary.value.decode)})

    both = docs.withColumn("_both", encode(F.coalesce(F.col(text), F.lit(""))))
    return both.withColumns({ids: F.col("_both.ids"), data: F.col("_both.data")}).drop("_both")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "bytes") -> DataFrame:
    """Add ``data``: the bytes that the token ids stand for; null for null."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            token_of = tokens.value.__getitem__
            yield found.map(
                lambda value: b"".join(map(token_of, np.frombuffer(value, dtype="<u4").tolist())),
                na_action="ignore",
            )

    return encoded.withColumn(data, decode(F.col(ids)))
