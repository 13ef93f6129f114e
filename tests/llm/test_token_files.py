"""Token files against the tokenizer's own output, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from kegline.llm import token_files

DDL = "doc_id BIGINT, text STRING, start STRING, _text INT, ids STRING"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "files")


def expected(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_files_hold_every_text_in_order_of_ids(spark, folder):
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "naïve 東京 \U0001f600 <|endoftext|>", "x" * 20000, " ".join(str(rng.random()) for _ in range(3000))]
    texts += [" ".join(rng.choices(texts[3:5], k=5)) for _ in range(40)]
    rows = [(i * 7, t, "s", 1, "i") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    token_files.write_tokens(spark.createDataFrame(rows, DDL).repartition(5), folder)
    got = sorted(token_files.read_tokens(spark, folder).collect())
    ids = expected(texts)
    assert [r["doc_id"] for r in got] == [i * 7 for i in range(len(texts))]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == ids
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert [r["n_tokens"] for r in got] == [len(x) for x in ids]


def test_repeated_rows_and_null_ids_are_kept(spark, folder):
    rows = [(None, "no id", "", 0, ""), *[(5, "same", "", 0, "")] * 300, (5, "other", "", 0, "")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_tokens(spark.createDataFrame(rows, DDL), folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = token_files.read_tokens(spark, folder).collect()
    assert len(got) == 302 and len({r["start"] for r in got}) == 302
    assert min(got, key=lambda r: r["start"])["doc_id"] is None
    assert token_files.shards(spark, folder).count() > 1  # one id does not mean one task


def test_unlisted_files_of_a_lost_task_are_ignored(spark, folder):
    token_files.write_tokens(spark.createDataFrame([(1, "text", "", 0, "")], DDL), folder)
    with open(f"{folder}/000000-lost.ids", "wb") as f:
        f.write(b"\1\2")
    assert token_files.read_tokens(spark, folder).count() == 1


def test_large_vocabularies_take_32_bits(spark, folder):
    token_files.write_tokens(spark.createDataFrame([(1, "text", "", 0, "")], DDL), folder, end_id=70000)
    assert np.frombuffer(token_files.read_tokens(spark, folder).first()["ids"], "<u4")[-1] == 70000


def test_empty_table(spark, folder):
    token_files.write_tokens(spark.createDataFrame([], DDL), folder)
    assert token_files.read_tokens(spark, folder).count() == 0
