"""Stretches of a text that repeat themselves, as generated or badly scraped texts do.

A run is a stretch of words that goes on with some period: words that far apart are the same.
Suffixes of the text are united into classes by the length of their common prefix, longest
first.  When two classes meet, positions that become neighbours and lie no further apart than
their common prefix is long start a run, and each run is found at its first position.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _joined(rank: np.ndarray, step: int) -> np.ndarray:
    """Ranks of stretches made of the ranked one at each place and the one ``step`` later."""
    after = np.zeros(len(rank), np.int64)
    after[: len(rank) - step] = rank[step:] + 1
    return np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]


def _repeats(words: np.ndarray, length: int) -> bool:
    """Whether some stretch of ``length`` words occurs twice."""
    rank, step = words, 1
    while 2 * step <= length:
        rank, step = _joined(rank, min(step, len(rank))), 2 * step
        if rank.max() == len(rank) - 1:
            return False
    return _joined(rank, min(length - step, len(rank))).max() < len(rank) - 1


def _suffixes(words: np.ndarray) -> tuple[list[int], list[int]]:
    """Suffixes in order, and the common prefix of each with the one before it."""
    n, rank, step = len(words), words, 1
    while rank.max() < n - 1:
        rank, step = _joined(rank, min(step, n)), 2 * step
    order = np.argsort(rank).tolist()
    rank, text, common, same = rank.tolist(), [*words.tolist(), -1], [0] * n, 0
    for i, r in enumerate(rank):
        if r == 0:
            same = 0
            continue
        j = order[r - 1]
        while text[i + same] == text[j + same]:
            same += 1
        common[r] = same
        same -= same > 0
    return order, common


def periodic_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, in order.

    The period is the smallest, the run holds it at least twice and has ``min_length`` words
    or more, and no neighbouring word continues it.
    """
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    n, least = len(words), max(1, (min_length + 1) // 2)  # a run's first and second period share this many words
    if n < min_length or len(numbers) == n:
        return []
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    if not _repeats(ids, least):
        return []
    order, common = _suffixes(ids)
    text, found = ids.tolist(), {}
    above, members = list(range(n)), {}

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    def meet(i: int, j: int, same: int) -> None:
        period = j - i
        if period <= same and period + same >= min_length and (i == 0 or text[i - 1] != text[j - 1]):
            # a multiple of the period spans the same words
            found[i, j + same] = min(period, found.get((i, j + same), period))

    lengths = np.array(common)
    for r in np.argsort(-lengths, kind="stable")[: int((lengths >= least).sum())].tolist():
        few, many = top(r - 1), top(r)
        some, rest = (members.pop(x, None) or [order[x]] for x in (few, many))
        if len(some) > len(rest):
            few, many, some, rest = many, few, rest, some
        for i in some:
            k = bisect_left(rest, i)
            if k:
                meet(rest[k - 1], i, common[r])
            if k < len(rest):
                meet(i, rest[k], common[r])
        for i in some:
            insort(rest, i)
        above[few], members[many] = many, rest
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run only repeats: its first period stays."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """One row per input row: id, ``runs`` in order of start, and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``collapsed`` is the text
    without the words that runs repeat, joined by single spaces.  A null or blank text has no
    runs and an empty ``collapsed``; repeated rows stay; other columns are left out.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, texts = [], []
            for text in b.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = periodic_runs(words, min_length)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                [id_col, "runs", "collapsed"],
            )

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(scan, f"`{id_col}` {dict(rows.dtypes)[id_col]}, runs array<{RUN}>, collapsed string")
