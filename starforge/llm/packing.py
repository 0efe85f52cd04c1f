"""Documents packed into training sequences of one length with little padding.

A document's token ids are cut into full windows and a rest.  Rests are placed longest first,
each into the open window that it fills best.  Pieces of one length are interchangeable, so
the whole corpus is planned from the number of pieces of each length: the plan's size depends
on the window alone, and each piece finds its place from its rank among those of its length.
"""

from __future__ import annotations

import struct
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tokens import Encoder
from starforge.session import work_dir

PIECE = "start long, length long, ids binary, doc_tokens long"


class OpenWindows:
    """Open windows by remaining room, as ranges of window numbers, under a segment tree.

    A node of the tree tells whether any window below it is open, so the tightest one with
    enough room is found in steps that grow with the logarithm of the window length.
    """

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._ranges: dict[int, deque] = defaultdict(deque)

    def _change(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._open[at] += by
            at //= 2

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            self._ranges[room].append((first, n))
            self._change(room, 1)

    def take_tightest(self, least: int) -> tuple[int, int, int] | None:
        """(room, first window, number of windows) with the least room of at least ``least``."""
        at = least + self._leaves
        while at > 1 and not self._open[at]:
            while at > 1 and at % 2:
                at //= 2
            if at <= 1:
                return None
            at += 1
        if not self._open[at] or at <= 1:
            return None
        while at < self._leaves:
            at *= 2
            if not self._open[at]:
                at += 1
        room = at - self._leaves
        self._change(room, -1)
        return room, *self._ranges[room].popleft()


def plan_windows(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing placement of ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, pieces, first window, pieces per window, offset): the
    run's pieces go in order of rank to consecutive windows.  A window that still holds one
    more piece of the same length stays the tightest fit, so windows take such pieces in
    whole groups.
    """
    windows, runs, n_windows = OpenWindows(size), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            taken = windows.take_tightest(length)
            if taken is None:
                room, first, n = size, n_windows, -(-left // (size // length))
                n_windows += n
            else:
                room, first, n = taken
            each = room // length
            full = min(n, left // each)
            for k, per in ((full, each), (1, left % each if full < n else 0)):
                if k and per:
                    runs.append((length, rank, k * per, first, per, size - room))
                    windows.add(room - per * length, first, k)
                    rank, left, first, n = rank + k * per, left - k * per, first + k, n - k
            windows.add(room, first, n)
    return runs


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of each document, ended by ``end_id``, in pieces of at most ``size``.

    Rows are (id, start, length, ids, doc_tokens); ``ids`` holds little-endian unsigned
    32-bit numbers.  A null or empty text gives one piece with the end id alone.
    """
    definition = open(tokenizer, encoding="utf-8").read()
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = Encoder(definition), struct.pack("<I", end_id), 4 * size
        for batch in batches:
            at, start, length, ids, total = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = encoder.encode(text.as_py() or "") + end
                for i in range(0, len(whole), step):
                    at.append(row)
                    start.append(i // 4)
                    ids.append(whole[i : i + step])
                    length.append(len(ids[-1]) // 4)
                    total.append(len(whole) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                [id_col, "start", "length", "ids", "doc_tokens"],
            )

    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, {PIECE}")


def place_pieces(pieces: DataFrame, size: int = 2048, ranks_apart: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Each sequence is filled from offset 0 without gaps.  The input is stored once in the
    shared work folder, since ranks must be counted on fixed rows.  Many pieces may share a
    length, so each length is ranked in ``ranks_apart`` separate parts.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(ranks_apart)))
    counts = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # at most size times ranks_apart rows, whatever the corpus
    offsets = counts.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_windows(totals, size), "length long, _first long, _n long, _window long, _per long, _offset long"
    )
    ranked = stored.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")))
    ranked = ranked.join(F.broadcast(offsets), ["length", "_part"]).withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    run = F.broadcast(runs.withColumnRenamed("length", "_length"))
    at = F.col("_rank") - F.col("_first")
    return ranked.join(
        run, (F.col("length") == F.col("_length")) & (at >= 0) & (at < F.col("_n"))
    ).select(
        *pieces.columns,
        (F.col("_window") + F.floor(at / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.pmod(at, F.col("_per")) * F.col("length")).cast("long").alias("offset"),
    )
