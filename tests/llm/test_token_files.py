import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunedeck.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _rows():
    texts = [None, "", "hello  world\n\n it's\ta test", "<|endoftext|> as text", "same", "same", "long " * 30_000]
    texts += [f"document {i} with über {i * i} words\n" * (i % 7) for i in range(300)]
    return [(3 * i - 5, t, "x", 1) for i, t in enumerate(texts)]


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start int").repartition(5)
    store = f"file://{tmp_path}/store"
    write_token_files(docs, store, TOKENIZER)
    got = {r.doc_id: r for r in read_token_files(spark, store).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want = np.asarray(ids, "<u4").tobytes()
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[doc_id].ids) == zlib.crc32(want)
        start += len(ids)
    assert len(got) == len(rows)
    one = read_token_files(spark, store, spark.createDataFrame([(1,)], "doc_id long")).collect()
    assert [r.doc_id for r in one] == [1] and one[0].start == got[1].start


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", TOKENIZER)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_a_wrong_dictionary_is_refused(spark, tmp_path):
    write_token_files(spark.createDataFrame(_rows()[:40], "doc_id long, text string, a string, b int"), f"{tmp_path}/s", TOKENIZER)
    (tmp_path / "s" / "dictionary.zstd").write_bytes(b"not the one")
    with pytest.raises(Exception, match="another dictionary"):
        read_token_files(spark, f"{tmp_path}/s").collect()
