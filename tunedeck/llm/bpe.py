"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

Concatenation of encoded texts is a monoid once the join repairs the seam: a
long text is halved until its parts are short, the parts are encoded, and
neighbours are joined by encoding a window around the seam again. The window
grows until both its ends lie where a word ends and white space begins. The
split pattern always separates there and never looks further back, so tokens
outside the window are final.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.llm.word_memo import WordMemo
from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
FIRST_WINDOW = 32
WORDS_HELD = 300_000  # by each Python worker: about 60 MB
_SEAM = re.compile(r"(?<=\S)(?=[ \n])")


class TreeCodec:
    """Encodes and decodes one text at a time with the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._leaf = leaf_chars
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._length = np.zeros(max(self._bytes_of) + 1, np.int64)
        for rank, token in self._bytes_of.items():
            self._length[rank] = len(token)
        plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._memo = WordMemo(lambda words: [plain.encode_ordinary(w) for w in words], self._length, WORDS_HELD)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._node(text, 0, len(text)), "<u4")

    def _node(self, text: str, lo: int, hi: int) -> bytes:
        if hi - lo <= self._leaf:
            return self._memo.encode([text[lo:hi]])[0]
        mid = (lo + hi) // 2
        return self._join(text, lo, mid, hi, self._node(text, lo, mid), self._node(text, mid, hi))

    def _join(self, text: str, lo: int, mid: int, hi: int, left: bytes, right: bytes) -> bytes:
        reach, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            if start is None:
                start = self._last_seam(text, max(lo, mid - reach), mid, lo)
            if end is None:
                found = _SEAM.search(text, mid, min(hi, mid + reach))
                end = found.start() if found else hi if mid + reach >= hi else None
            reach *= 2
        keep = len(left) - 4 * self._tokens_over(np.frombuffer(left, "<u4")[::-1], len(text[start:mid].encode()))
        skip = 4 * self._tokens_over(np.frombuffer(right, "<u4"), len(text[mid:end].encode()))
        return left[:keep] + self._memo.encode([text[start:end]])[0] + right[skip:]

    @staticmethod
    def _last_seam(text: str, begin: int, mid: int, lo: int) -> int | None:
        """The last seam before ``mid``; the node's own start once the window covers it."""
        last = None
        for found in _SEAM.finditer(text, begin, mid):
            if found.start() > lo:
                last = found.start()
        return lo if last is None and begin == lo else last

    def _tokens_over(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many leading ids hold exactly ``n_bytes`` bytes."""
        if not n_bytes:
            return 0
        return int(np.searchsorted(np.cumsum(self._length[ids[:n_bytes]]), n_bytes)) + 1

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes_of.__getitem__, ids.tolist()))
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> TreeCodec:
    return TreeCodec(rank_file)


def _rank_file(spark: SparkSession, path: str):
    """The rank file, under a megabyte, sent once to every executor."""
    ship_package(spark)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_text(df: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the text's token ids as an array of ints; other columns stay.

    A null text counts as empty and has no tokens. A column already named like
    ``ids`` is replaced. Rows are encoded where they lie, without a shuffle.
    """
    ranks = _rank_file(df.sparkSession, rank_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        found = [codec.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        flat = np.concatenate(found) if found else np.empty(0)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))

    return df.withColumn(ids, encode(F.col(text)))


def decode_tokens(df: DataFrame, rank_path: str, ids: str = "token_ids", data: str = "data") -> DataFrame:
    """Adds the bytes that an array of token ids stands for; null ids give no bytes."""
    ranks = _rank_file(df.sparkSession, rank_path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists], pa.binary())

    return df.withColumn(data, decode(F.col(ids)))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the token count and SHA-256 digests of its ids and of the decoded bytes."""
    encoded = encode_text(docs.select("doc_id", "text"), rank_path).select("doc_id", "token_ids")
    decoded = decode_tokens(encoded, rank_path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document with the multilingual byte-level vocabulary and decodes it again."""
    import os

    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read_input(spark, folder, "documents"), ranks)
