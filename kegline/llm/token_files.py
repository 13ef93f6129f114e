"""Token ids of a corpus in flat binary files that training code can map into memory.

A folder of token files holds, for every shard, three flat little-endian files:

* ``.ids``: the token ids of its documents one after the other, as unsigned
  integers of 16 bits where the vocabulary fits them, else of 32 bits;
* ``.offsets``: 64-bit positions in ``.ids`` at which the documents start, and the
  end of the last one;
* ``.docs``: the 64-bit ids of the documents.

The table ``shards`` beside them lists the files and counts. Documents are in order of
their ids within and across shards. A shard's base, the number of token ids before it,
is the prefix sum of the shards' counts, so shards are written independently.

Every task writes its shard under a name of its own and reports it in ``shards``, which
Spark commits as a whole. Files of a task that was lost or repeated are never listed.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.llm.packing import SPECIAL_TOKENS, SPLIT_PATTERN, load_ranks
from kegline.runtime import run_dir

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS_DDL = "shard INT, width INT, documents BIGINT, tokens BIGINT, files STRING"
TOKENS_DDL = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

# Stands for a null document id in ``.docs``.
NO_ID = -(2**63)
# Token ids handed on at a time when files are read.
READ_TOGETHER = 1 << 20


def open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and the path there. Files of a mounted folder are mapped into memory."""
    if "://" in path and not path.startswith("file:"):
        return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return arrow_fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", path)


def write_tokens(docs: DataFrame, folder: str, ranks_file: str | None = None, end_id: int = 0) -> None:
    """Writes the token ids of every document, each followed by ``end_id``, to ``folder``.

    ``docs`` needs doc_id and text; other columns are ignored. Whole texts are encoded.
    Null and empty texts give ``end_id`` alone. Null ids come first. Repeated rows are
    written as often as they occur. An empty table gives a folder without shards.
    ``folder`` must be new and reachable from all executors.
    """
    spark = docs.sparkSession
    ranks = load_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    largest = max(end_id, *ranks.values(), *SPECIAL_TOKENS.values())
    width = 2 if largest < 1 << 16 else 4
    vocabulary = spark.sparkContext.broadcast(ranks)  # one vocabulary, a few MB

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens=SPECIAL_TOKENS)
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:8]}"
        offsets, names = [0], []
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    offsets.append(offsets[-1] + len(ids))
                    names.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
        for kind, numbers in (("offsets", offsets), ("docs", names)):
            with files.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(np.array(numbers, dtype="<i8").tobytes())
        if names:
            row = {"shard": shard, "width": width, "documents": len(names), "tokens": offsets[-1], "files": name}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("files", pa.string())]))

    # The row number splits an id that very many rows share.
    order = ["doc_id", "_text", "_row"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_text"), F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(write_shard, SHARDS_DDL).write.parquet(f"{folder}/shards")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder in order, with ``base``, the number of token ids before each."""
    listed = spark.read.schema(SHARDS_DDL).parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    return listed.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files, one row each.

    Returns doc_id, start (number of token ids before it in the corpus), n_tokens and
    ids, its token ids as little-endian unsigned 32-bit integers.
    """

    def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)

        def numbers(file: pa.NativeFile, kind: str, first: int, count: int) -> np.ndarray:
            size = np.dtype(kind).itemsize
            file.seek(first * size)
            return np.frombuffer(file.read_buffer(count * size), dtype=kind)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            opened = {k: files.open_input_file(f"{root}/{shard['files']}.{k}") for k in ("ids", "offsets", "docs")}
            n = shard["documents"]
            offsets, names = numbers(opened["offsets"], "<i8", 0, n + 1), numbers(opened["docs"], "<i8", 0, n)
            at = 0
            while at < n:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOGETHER, "right")) - 1)
                ids = numbers(opened["ids"], f"<u{shard['width']}", int(offsets[at]), int(offsets[to] - offsets[at])).astype("<u4")
                parts = np.split(ids, offsets[at + 1:to] - offsets[at])
                yield pa.record_batch([
                    pa.array(names[at:to], pa.int64(), mask=names[at:to] == NO_ID), pa.array(offsets[at:to] + shard["base"]),
                    pa.array(np.diff(offsets[at:to + 1])), pa.array([p.tobytes() for p in parts], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])
                at = to
            for file in opened.values():
                file.close()

    listed = shards(spark, folder)
    return listed.repartitionByRange(max(1, listed.count()), "shard").mapInArrow(read_shard, TOKENS_DDL)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of the corpus."""
    folder = f"{run_dir(spark, 'tokens')}/files"
    write_tokens(corpus.documents(spark, data_dir), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
