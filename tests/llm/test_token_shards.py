"""Token files against the tokenizer itself, text by text."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from adrecon.llm import perfect_hash, token_shards, word_tokens

WORDS = ["Hello", "hello,", "wörld", "ÜBER", "don't", "it's", "a1b20", "0", "10 0", "é", "é", "Σ", "ΑΣ", "日本語", "…", "x" * 50]
WORDS += [" ", " ", "\x1c", "\n", "\t\t", "<|endoftext|>", "ß", "İ", "!?", "(ok)", "end.", "\U0001f600", "ŉ", "ǆ", "ª", "​"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache
def plain_tokenizer(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected_ids(tokenizer_json, text):
    return plain_tokenizer(tokenizer_json).encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer_json, monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT_WORDS", 10)
    monkeypatch.setattr(word_tokens, "PART_LENGTH", 100)
    encoder = word_tokens.TextEncoder(tokenizer_json)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(80))) for _ in range(100)] + WORDS
    texts += [letter + other for letter in word_tokens._LETTERS[::7] for other in word_tokens._LETTERS[::11]]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == expected_ids(tokenizer_json, text), repr(text)


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    found = perfect_hash.PerfectHash.from_bytes(perfect_hash.PerfectHash.build(keys).to_bytes())
    assert sorted(found.numbers(keys).tolist()) == list(range(len(keys)))


@pytest.mark.parametrize("small", [False, True])
def test_files_give_back_all_documents(spark, tmp_path, tokenizer_json, monkeypatch, small):
    if small:
        monkeypatch.setattr(token_shards, "TEXT_PER_SHARD", 2000)
        monkeypatch.setattr(token_shards, "KEYS_PER_BUCKET", 20)
        monkeypatch.setattr(token_shards, "DOCUMENTS_PER_READ", 3)
    rng = random.Random(4)
    rows = [(i * 7 % 200, " ".join(rng.choices(WORDS, k=rng.randrange(40)))) for i in range(200)]
    rows += [(None, "no key"), (None, None), (50, "shares a key"), (50, ""), (-3, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = "file://" + str(tmp_path / "tokens")
    os.makedirs(tmp_path / "tokens")
    token_shards.write_shards(docs, folder, tokenizer_json, end_id=2)
    asked = docs.select("doc_id").union(spark.range(1000, 1100))
    found = [(row[0], row[1], np.frombuffer(row[2], "<u4").tolist()) for row in token_shards.read_documents(spark, folder, asked).collect()]
    found.sort(key=lambda row: row[1])
    assert sorted((str(key), ids) for key, _, ids in found) == sorted((str(key), expected_ids(tokenizer_json, text) + [2]) for key, text in rows)
    before = 0
    for _, start, ids in found:
        assert start == before
        before += len(ids)
    keys = [key for key, _, _ in found]
    assert keys == sorted(keys, key=lambda key: (key is not None, key or 0))


def test_empty_table(spark, tmp_path, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write_shards(docs, "file://" + str(tmp_path), tokenizer_json, end_id=2)
    assert token_shards.read_documents(spark, "file://" + str(tmp_path), docs).count() == 0
