"""Packing of tokenised documents into training sequences of fixed length.

Every document becomes its token ids followed by an end-of-text id. Documents
longer than a sequence are cut into full pieces with the remainder in front.
The pieces then go into as few sequences as possible.

The number of ways to fill a sequence depends only on the lengths, and there
are at most ``capacity`` of those. So the pieces are counted by length, bin
completion solves the packing for the counts (``pack_lengths``), and Spark
numbers the pieces of each length and looks up the place of each number. The
solver's input is bounded by ``capacity`` however large the corpus is.

Bin completion fills one sequence at a time around the longest piece left. It
tries the fillings to which no further piece could be added, least waste
first, and gives up a branch once it has wasted more than a solution with one
sequence fewer than the best known could afford. Best fit supplies the first
solution. A filling is repeated as often as the counts allow, so the depth
follows the number of lengths rather than the number of pieces. The search
ends at the lower bound or after ``max_nodes`` fillings and keeps the best
solution found; every piece is packed in either case.
"""

from __future__ import annotations

import base64
import bisect
import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.runtime import cut_lineage

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Pieces numbered by one task at a time; a length with more is split.
NUMBERED_TOGETHER = 2000
# Documents whose token ids a task holds at a time.
ENCODED_TOGETHER = 1000

PIECES_DDL = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


# ---------------------------------------------------------------- the solver


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths: [(lengths in one sequence, times)]."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    order = [capacity]  # rooms in use, ascending
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect.bisect_left(order, size)
            while at < len(order) and not rooms[order[at]]:
                at += 1
            if at < len(order):
                room = order[at]
                filled, times = rooms[room].pop()
            else:
                room, filled, times = capacity, (), left
            each = min(room // size, left)
            used = min(times, left // each)
            if times > used and filled:
                rooms[room].append((filled, times - used))
            rest = room - each * size
            if rest not in rooms:
                rooms[rest] = []
                bisect.insort(order, rest)
            rooms[rest].append((filled + (size,) * each, used))
            left -= each * used
    return [group for groups in rooms.values() for group in groups]


def fillings(counts: dict[int, int], sizes: list[int], room: int, slack: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first, wasting at most ``slack``.

    A filling is dominated when a piece left over would still fit, or when one
    piece takes as much room as several together would. At most ``width``
    fillings are returned; the enumeration starts with the longest pieces.
    """
    found: list[tuple[int, ...]] = []
    steps = [0]

    def extend(frm: int, left: int, chosen: tuple[int, ...]) -> None:
        frm = max(frm, bisect.bisect_left(sizes, -left, key=lambda s: -s))
        fits = False
        for i in range(frm, len(sizes)):
            size = sizes[i]
            free = counts[size] - chosen.count(size)
            if not free:
                continue
            fits = True
            steps[0] += 1
            if len(found) >= width or steps[0] > 50 * width:
                return
            extend(i, left - size, chosen + (size,))
        if not fits and left <= slack:
            smallest = next((s for s in reversed(sizes) if counts[s] > chosen.count(s)), None)
            if smallest is None or smallest > left:
                found.append(chosen)

    extend(0, room, ())
    single = max((sum(f) for f in found if len(f) == 1), default=0)
    kept = [f for f in found if len(f) == 1 or sum(f) > single]
    return sorted(kept, key=lambda f: (-sum(f), len(f)))


def pack_lengths(
    counts: dict[int, int], capacity: int, max_nodes: int = 3000, width: int = 24
) -> list[tuple[tuple[int, ...], int]]:
    """As few sequences as the search finds: [(lengths in one sequence, times)]."""
    counts = {s: n for s, n in counts.items() if n}
    whole = [((capacity,), counts.pop(capacity))] if capacity in counts else []
    best = best_fit(counts, capacity)
    total = sum(s * n for s, n in counts.items())
    bound = max(-(-total // capacity), sum(n for s, n in counts.items() if 2 * s > capacity))
    nodes = 0
    while sum(t for _, t in best) > bound:
        target = sum(t for _, t in best) - 1
        better = None
        # One frame per filled group: counts before it, waste left, fillings not tried yet.
        stack: list[tuple[dict[int, int], int, list, list]] = [(counts, target * capacity - total, [], [None])]
        while stack and nodes < max_nodes:
            left, slack, done, untried = stack[-1]
            if untried == [None]:
                if not left:
                    better = done
                    break
                sizes = sorted(left, reverse=True)
                first = sizes[0]
                rest = left | {first: left[first] - 1}
                untried[:] = [(first, *f) for f in reversed(fillings(rest, sizes, capacity - first, slack, width))]
            if not untried:
                stack.pop()
                continue
            nodes += 1
            pattern = untried.pop()
            need = {s: pattern.count(s) for s in set(pattern)}
            waste = capacity - sum(pattern)
            times = min(left[s] // k for s, k in need.items())
            if waste:
                times = min(times, slack // waste)
            after = {s: n - times * need.get(s, 0) for s, n in left.items() if n > times * need.get(s, 0)}
            stack.append((after, slack - times * waste, [*done, (pattern, times)], [None]))
        if better is None:
            break
        best = better
    return whole + best


# ---------------------------------------------------------------- tokens


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def cut_points(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` ids: the remainder first, then full ones."""
    first = n % capacity or capacity
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def tokenised_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    Null text counts as empty. Whole texts are encoded, each text once.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))  # one vocabulary, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens=SPECIAL_TOKENS
        )
        for batch in (b.slice(at, ENCODED_TOGETHER) for b in batches for at in range(0, len(b), ENCODED_TOGETHER)):
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut_points(len(ids), capacity)):
                    part = ids[start:start + length]
                    row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), part if keep_ids else None)
                    for column, value in zip(columns, row):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            n = 6 if keep_ids else 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:n]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns[:n], types)], names=names)

    ddl = PIECES_DDL + (", ids ARRAY<INT>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ddl)


# ---------------------------------------------------------------- placement


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored ``pieces``.

    Offsets within a sequence run from 0 without gaps.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Segment: the pieces of one length numbered from `number` on go to
    # consecutive sequences from `sequence` on, all at the same offset.
    segments, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in pack_lengths(counts, capacity):
        offset = 0
        for length in pattern:
            segments.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    segments.sort()

    # Pieces are numbered within small groups of one length, so that a length
    # shared by many copies is spread over tasks.
    groups = F.element_at(
        F.array(*[F.lit(-(-counts.get(s, 1) // NUMBERED_TOGETHER)) for s in range(1, capacity + 1)]), F.col("length").cast("int")
    )
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), groups))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("_nth", F.row_number().over(within) - 1).join(firsts, ["length", "_group"])

    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def look_up(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        table = np.array(segments, dtype=np.int64).reshape(-1, 4)
        number, length = numbers.to_numpy(), lengths.to_numpy()
        at = np.zeros(len(number), dtype=np.int64)
        for s in np.unique(length):
            rows = length == s
            start, end = np.searchsorted(table[:, 0], [s, s + 1])
            at[rows] = start - 1 + np.searchsorted(table[start:end, 1], number[rows], "right")
        return pd.DataFrame({"sequence_id": table[at, 2] + number - table[at, 1], "offset": table[at, 3]})

    # Only lengths and numbers go through Python. Token ids stay where they are.
    found = numbered.withColumn("_place", look_up(F.col("length"), F.col("_first") + F.col("_nth")))
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, ranks_file: str | None = None, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts give a piece that holds only ``end_id``. Repeated rows are packed as
    often as they occur. An empty table gives no rows. With ``keep_ids`` the
    pieces carry their token ids.

    The pieces are stored in the checkpoint folder before they are numbered,
    so texts are encoded once even if executors are lost later.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return place(cut_lineage(tokenised_pieces(docs, path, capacity, end_id, keep_ids)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus.documents(spark, data_dir))
