"""Token-id files: documents as separately compressed frames that share one dictionary.

A store is a folder with

* ``*.ids`` files: one zstandard frame per document, end to end. A frame holds
  the document's ids as little-endian unsigned 16-bit integers (32-bit for a
  vocabulary over 65,536 ids);
* ``dictionary.zstd``: the zstandard dictionary all frames need, trained on
  serialised id arrays, so that short documents compress as well as long ones;
* ``index``: a Parquet table with, per document, its file, byte offset and
  length, token count, tokens before it in that file, and the SHA-256 of the
  dictionary, by which a reader refuses a wrong one.

Files follow ascending ``doc_id``. Any document can be read alone.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedeck.llm.stores import open_store
from tunedeck.llm.word_memo import WordMemo
from tunedeck.session import new_run_dir, ship_package
from tunedeck.sources.inputs import read_input

INDEX_SCHEMA = (
    "doc_id long, file string, file_start long, n_tokens long, byte_offset long, byte_length int, "
    "id_bytes int, dictionary_sha256 string"
)
SAMPLE_DOCS = 500
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
# About as much of a file is fetched in one request.
READ_BYTES = 8 << 20


@lru_cache(maxsize=2)
def _memo(tokenizer_json: str) -> tuple[WordMemo, int]:
    """A memo over the tokenizer, and the bytes that one id takes in a file."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_many(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    # A byte-level vocabulary writes each byte of a token as one character.
    token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = len(token)
    return WordMemo(encode_many, token_bytes), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def _serialised(tokenizer_json: str, texts: list[str | None], end_id: int) -> list[bytes]:
    memo, width = _memo(tokenizer_json)
    end = np.asarray([end_id], "<u4").tobytes()
    return [np.frombuffer(x + end, "<u4").astype(f"<u{width}").tobytes() for x in memo.encode([t or "" for t in texts])]


def _train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, sample_docs: int) -> bytes:
    """A dictionary from at most ``sample_docs`` documents, chosen by a hash of their id.

    The sample shapes only how well frames compress. Too little text to train on
    gives an empty dictionary.
    """
    import zstandard

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = docs.where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id", "left_semi").select("text").collect()
    arrays = _serialised(tokenizer_json, [r.text for r in sample], end_id)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, arrays)) // 8), arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, sample_docs: int = SAMPLE_DOCS
) -> None:
    """Writes the token ids of every (doc_id, text) row of ``docs`` to a new store.

    Each document ends with ``end_id``; a null or empty text holds just that id.
    Rows with the same doc_id lie side by side, ordered by text. A task that is
    run again writes a file of its own, and the index names only the files of
    tasks whose rows it took, so a lost executor leaves no wrong entry.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    docs = docs.select("doc_id", "text")
    dictionary = _train_dictionary(docs, tokenizer.value, end_id, sample_docs)
    digest = hashlib.sha256(dictionary).hexdigest()
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary.zstd") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, path = open_store(folder)
        pack = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        width = _memo(tokenizer.value)[1]
        name, out, tokens, offset = f"{uuid.uuid4().hex}.ids", None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{path}/{name}")
            arrays = _serialised(tokenizer.value, batch.column(1).to_pylist(), end_id)
            frames = [pack(a) for a in arrays]
            counts = np.array([len(a) // width for a in arrays], np.int64)
            sizes = np.array([len(x) for x in frames], np.int64)
            out.write(b"".join(frames))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([name] * n),
                    pa.array(tokens + np.cumsum(counts) - counts),
                    pa.array(counts),
                    pa.array(offset + np.cumsum(sizes) - sizes),
                    pa.array(sizes.astype(np.int32)),
                    pa.array([width] * n, pa.int32()),
                    pa.array([digest] * n),
                ],
                names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")],
            )
            tokens, offset = tokens + int(counts.sum()), offset + int(sizes.sum())
        if out:
            out.close()

    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _frames(store, path: str, rows: list[dict]) -> Iterator[bytes]:
    """The compressed frame of each index row. Frames that follow one another are fetched in one request."""
    first, opened, data = 0, None, None
    while first < len(rows):
        last, name, begin = first, rows[first]["file"], rows[first]["byte_offset"]
        end = begin + rows[first]["byte_length"]
        while last + 1 < len(rows) and (rows[last + 1]["file"], rows[last + 1]["byte_offset"]) == (name, end) and end - begin < READ_BYTES:
            last += 1
            end += rows[last]["byte_length"]
        if name != opened:
            opened, data = name, store.open_input_file(f"{path}/{name}")
        fetched = data.read_at(end - begin, begin)
        for row in rows[first : last + 1]:
            at = row["byte_offset"] - begin
            yield fetched[at : at + row["byte_length"]]
        first = last + 1


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens and their ids as packed 32-bit integers.

    ``start`` counts the tokens of all documents before it in the whole store.
    ``wanted`` (doc_id) limits the read to those documents; only their frames
    are fetched.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_tokens"), F.max("file_start").alias("_last"))
    # One row per file, and so at most one per write task (spark.sql.shuffle.partitions): safe to broadcast.
    before = Window.orderBy(F.asc_nulls_first("_first"), "_last", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_base"))
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, path = open_store(folder)
        with store.open_input_stream(f"{path}/dictionary.zstd") as f:
            dictionary = f.read()
        digest = hashlib.sha256(dictionary).hexdigest()
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            rows = batch.select(["file", "byte_offset", "byte_length", "id_bytes", "dictionary_sha256"]).to_pylist()
            if other := next((r["file"] for r in rows if r["dictionary_sha256"] != digest), None):
                raise ValueError(f"{other} was written with another dictionary")
            frames = map(unpack, _frames(store, path, rows))
            ids = [np.frombuffer(frame, f"<u{row['id_bytes']}").astype("<u4").tobytes() for row, frame in zip(rows, frames)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("file_start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                names=["doc_id", "file", "file_start", "n_tokens", "ids"],
            )

    rows = index.mapInArrow(read, "doc_id long, file string, file_start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("_base") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Stores every document's token ids and reads them back, with a checksum per document."""
    store = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_input(spark, folder, "documents"), store, tokenizer)
    return read_token_files(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
