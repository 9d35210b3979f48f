"""Words and word shingles of texts as 64-bit hashes, computed with numpy.

Texts are hashed many at a time.  Two words hash alike with a chance of about
2**-64, so sets of hashes stand for sets of words.
"""

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SHINGLE_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_powers = {}


def byte_table(separators: bytes) -> np.ndarray:
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    return in_word


BLANKS = byte_table(b" \t\n\x0b\x0c\r")
BLANKS_AND_PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 with A-Z in lower case, about a megabyte at a time;
    null texts as empty ones."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def _hash_words(data: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=bool)
    inside[1:-1] = in_word[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _power_table(_BASE, len(codes)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(codes))[starts])


def _pieces(data: bytes, in_word: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Long data in parts that end outside words, each with its start."""
    start = 0
    while len(data) - start > 2 * CHUNK_BYTES:
        end = start + CHUNK_BYTES
        while end < len(data) and in_word[data[end]]:
            end += 1
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def word_spans(data: bytes, in_word: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of ``data``, in order."""
    found = []
    for start, part in _pieces(data, in_word):
        starts, ends, hashes = _hash_words(part, in_word)
        found.append((start + starts, start + ends, hashes))
    return tuple(np.concatenate(arrays) for arrays in zip(*found))


def word_hashes(texts: list[bytes], in_word: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin in
    them, with the total number at the end."""
    starts, _, hashes = word_spans(b"\n".join(texts), in_word)
    borders = np.cumsum([0] + [len(text) + 1 for text in texts])
    return hashes, np.searchsorted(starts, borders)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every run of ``width`` words, per text.

    A text of fewer words is one shingle; a text of none has none.
    """
    words, begins = word_hashes(texts)
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        total += words[i : i + len(total)] * _SHINGLE_FACTORS[i]
    total = mix(total)
    sets = []
    for begin, end in zip(begins.tolist(), begins[1:].tolist()):
        if end - begin >= width:
            own = np.sort(total[begin : end - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > begin:
            short = (words[begin:end] * _SHINGLE_FACTORS[: end - begin]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64)))
        else:
            sets.append(words[:0])
    return sets
