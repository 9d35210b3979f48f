import os
import random

import numpy as np
import pytest
import tiktoken

from adrecon.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def reference(ranks):
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(own.encode_ordinary(text), dtype="<u4").tobytes()


PARTS = ["a", "b", " ", "  ", "'", "'s", "th", "e", "é", "1", "\n", "\t", "\x1c", "\x85", "中", "́", "!", "ing", "\U0001f600", "ab" * 9]


def made_up(rng, most):
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, most)))


def test_encodes_like_merging_by_rank(vocabulary, reference):
    rng = random.Random(1)
    texts = [made_up(rng, 30) for _ in range(3000)]
    for text in texts + ["a" * 9000, " " * 9000, "abc" * 5000, "<|endoftext|>"]:
        ids = vocabulary.encode(text)
        assert ids == reference(text)
        assert vocabulary.decode(ids) == text.encode()


def test_splits_every_character_like_the_reference(vocabulary, reference):
    """Each character before an ending that is only cut off after letters and
    digits."""
    for first in range(0, 0x110000, 0x400):
        codes = [code for code in range(first, first + 0x400) if not 0xD800 <= code < 0xE000]
        text = "\n".join(chr(code) + "'s" for code in codes)
        assert vocabulary.encode(text) == reference(text), hex(first)


def test_edited_text_equals_fresh_encoding(vocabulary, reference):
    rng = random.Random(2)
    edited = byte_bpe.EncodedText(vocabulary, made_up(rng, 200))
    for _ in range(300):
        start = rng.randint(0, len(edited.text))
        end = min(len(edited.text), start + rng.randint(0, 5))
        edited.replace(start, end, made_up(rng, 5))
        edited.append(rng.choice(PARTS))
        assert edited.ids() == reference(edited.text)


def test_prefix_tokens_recompute_only_near_an_edit(vocabulary):
    rng = random.Random(3)
    data = "".join(rng.choice("abcdethin") for _ in range(5000)).encode()
    tokens = byte_bpe.PrefixTokens(vocabulary, data)
    computed = tokens.replace(100, 103, b"xyz")
    changed = data[:100] + b"xyz" + data[103:]
    assert computed < 500
    assert tokens.ids() == byte_bpe.PrefixTokens(vocabulary, changed).ids()
    tokens.append(b"ing")
    assert tokens.ids() == byte_bpe.PrefixTokens(vocabulary, changed + b"ing").ids()


def test_round_trip_through_tables(spark, ranks, reference):
    texts = [None, "", "one two", "one two", "\x00 é\n", "long text " * 20000]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, bytes binary")
    for row in byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert bytes(row["token_ids"]) == reference(text)
        assert bytes(row["bytes"]) == text.encode()
    assert byte_bpe.encode_texts(docs.where("false"), ranks).count() == 0


def test_one_worker_encodes_and_decodes(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257}
    docs = spark.createDataFrame([("abc ab é",), ("",), (None,)], "text string")
    both = byte_bpe.encode_and_decode(docs, ranks)
    apart = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks)
    assert both.collect() == apart.collect()
    plan = both.selectExpr("sha2(token_ids, 256)", "length(token_ids)", "sha2(bytes, 256)")._jdf.queryExecution()
    assert plan.executedPlan().toString().count("ArrowEvalPython") == 1
