import hashlib
import os
import random

import numpy as np
import pytest

from tunedeck.llm.bpe import SPLIT_PATTERN, TreeCodec, token_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Pieces that meet in made-up texts: words, contractions, digits, odd white space, long runs, emoji.
PIECES = ["the", " The", "'s", "'", "tuff", "  ", "\n", "\n\n", "\t", " ", "é", "über", "123", " 4", "!!", "。", "漢字", " ", " ", "\x1c", "\x1f", "\r\n", "🙂", "x" * 50, " " * 40, "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain():
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("leaf", [1, 7, 64, 8192])
def test_tree_gives_the_tokens_of_a_single_pass(plain, leaf):
    codec = TreeCodec(open(RANKS, "rb").read(), leaf_chars=leaf)
    rng = random.Random(leaf)
    for _ in range(400):
        text = "".join(rng.choices(PIECES, k=rng.randrange(60)))
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_digests_of_null_empty_long_and_repeated_texts(spark, plain):
    texts = [None, "", "word " * 30_000, "z" * 50_000, "same text", "same text"]
    rows = [(i, t, "kept apart", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")
    got = {r.doc_id: r for r in token_digests(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert token_digests(docs.limit(0), RANKS).count() == 0


def test_no_tokens_decode_to_nothing():
    codec = TreeCodec(open(RANKS, "rb").read())
    assert codec.decode(np.array([], "<u4")) == b""
