"""A text quality classifier: logistic regression on hashed word n-grams.

Words and runs of signs, and pairs of neighbours, are hashed into a fixed number of weights.
The weights are learnt with follow-the-regularised-leader updates, which keep rarely useful
ones at zero; a score is a sparse dot product, so every text is scored whole in one pass.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 18
RECURS = 6
MAX_KEPT = 1_000_000


class Hashes(dict):
    """A 32-bit hash of each token, kept after its first use."""

    def __missing__(self, token: str) -> int:
        if len(self) > MAX_KEPT:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def features(text: str | None, hashes: Hashes) -> np.ndarray:
    """Weight numbers of every token and every pair of neighbours in the whole text.

    A pair that recurs within ``RECURS`` places also counts as a recurrence, whatever its
    words are, so that repetitive text is known by words never seen before.
    """
    tokens = TOKEN.findall(text or "")
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint32, len(tokens))
    two = one[:-1] * np.uint32(0x9E3779B1) ^ one[1:]
    again = sum(np.count_nonzero(two[k:] == two[:-k]) for k in range(1, RECURS + 1))
    return np.concatenate([one, two, np.ones(again, np.uint32)]) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)


def train_ftrl(
    rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 0.2, beta: float = 1.0,
    l1: float = 0.05, l2: float = 0.1,
) -> np.ndarray:
    """Weights from (features, label) rows in the given order; the last weight is the bias."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i):
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0.0, w)

    for _ in range(epochs):
        for found, label in rows:
            i, count = np.unique(found, return_counts=True)
            i = np.append(i, size)
            x = np.append(count / np.sqrt(max(len(found), 1)), 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(slice(None)).astype(np.float32)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 16_000,
) -> np.ndarray:
    """Learn from the labelled rows whose crc32 of the id, as text, is not divisible by 5.

    About ``max_rows`` labelled rows are used, chosen by a hash of their ids; that bound is
    also what one task holds.  Null labels and texts are left out, an id labelled twice
    counts with its larger label, and without any label every weight is 0.
    """
    held_in = F.crc32(F.col(id_col).cast("string")) % 5 != 0
    known = labels.where(held_in & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(F.col(label_col)).cast("int").alias("_label")
    )
    share = min(1.0, max_rows / max(labels.count(), 1))
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    sample = texts.join(F.broadcast(known), F.col("_doc") == F.col("_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for b in batches:
            found = [features(t.as_py(), hashes).astype("<u4").tobytes() for t in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.binary())], ["key", "label", "found"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("label", "ascending")])
        rows = [(np.frombuffer(f.as_py(), "<u4"), y.as_py()) for f, y in zip(table["found"], table["label"])]
        return pa.table({"weights": [train_ftrl(rows).tobytes()]})

    encoded = sample.select(F.xxhash64("_id", F.lit(7)), "_label", "_text").mapInArrow(
        encode, "key long, label int, found binary"
    )
    fitted = encoded.groupBy(F.lit("model")).applyInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a score from 0 to 1; higher means better.

    A column that has the score's name already is replaced.  Null texts count as empty and
    get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c != score_col]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, hashes = shared.value, Hashes()
        for b in batches:
            out = np.empty(b.num_rows)
            for k, text in enumerate(b.column(at)):
                found = features(text.as_py(), hashes)
                out[k] = w[found].sum(dtype=np.float64) / np.sqrt(max(len(found), 1)) + w[-1]
            out = 1 / (1 + np.exp(-np.clip(out, -35, 35)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out)], [*kept, score_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(score, f"{schema}, `{score_col}` double")
