"""Texts that are copies of each other, exactly or nearly.

A text is compared as a multiset of runs of five words.  Its signature is the outcome of one
race per register: every run sends out arrivals at random times, at a rate that follows how
often it occurs, and the earliest arrival wins the register.  Two texts agree in a register
with the probability of their weighted Jaccard similarity.  Registers are grouped into bands;
texts that agree in a whole band share a bucket.  All members of a bucket are compared with its
leader first, which joins most copies at little cost, and then those still in different classes
with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.quality_model import Hashes
from starforge.operators.components import connected_components
from starforge.session import checkpoint_root

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers from any 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(text: str | None, hashes: Hashes, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words, as 64-bit hashes, and how often each occurs.

    A text with fewer words is one run; a text without words has none.
    """
    words = (text or "").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(len(h) - length + 1, min(len(h), 1))
    runs = np.zeros(n, np.uint64)
    for i in range(min(length, len(h))):
        runs = mix(runs + h[i : i + n] + _STEP)
    return np.unique(runs, return_counts=True)


def signature(runs: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The winner of each of ``size`` registers, for a multiset that is not empty.

    The counts are divided into the intervals up to 1, 2, 4, 8 and so on.  Each interval of
    a run has arrivals of its own at a rate of its width, each at a random height in it, and
    those above the run's count are void.  So a run that occurs often costs few intervals,
    and equal parts of two multisets send out equal arrivals.  An interval is left once its
    next arrival comes later than the winners of all registers.
    """
    n_levels = np.where(counts > 1, np.ceil(np.log2(counts)), 0).astype(np.int64) + 1
    row = np.repeat(np.arange(len(runs)), n_levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(n_levels) - n_levels, n_levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width, count = np.where(level > 0, low, 1.0), counts[row]
    state = mix(runs[row] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(row))
    best, winner = np.full(size, np.inf), np.zeros(size, np.uint64)
    while len(state):
        state = mix(state + _STEP)
        draw = mix(state ^ _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (width * size)
        register = ((draw >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        height = low + (draw & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32 * width
        wins = np.flatnonzero((height < count) & (time < best[register]))
        wins = wins[np.argsort(-time[wins], kind="stable")]  # the earliest is written last
        best[register[wins]], winner[register[wins]] = time[wins], state[wins]
        on = time < best.max()
        state, time, low, width, count = state[on], time[on], low[on], width[on], count[on]
    return winner


def band_keys(winners: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in winners.reshape(bands, -1).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets: their overlap over their union."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1))


def band_texts(texts: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """(node, digest, keys) from rows of (node, digest, text): a key for each band of the
    text's signature, none for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for b in batches:
            keys = []
            for text in b.column(2):
                runs, counts = word_runs(text.as_py(), hashes)
                keys.append(band_keys(signature(runs, counts, bands * rows_per_band), bands) if len(runs) else [])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(keys, pa.list_(pa.int64()))], ["node", "digest", "keys"]
            )

    return texts.select("node", "digest", "text").mapInArrow(sign, "node long, digest binary, keys array<long>")


def buckets(keys: DataFrame) -> DataFrame:
    """(key, node, leader) for nodes that share a band with others, from rows of (node, key).

    The leader is the member with the most company over all bands: of a text and its
    variants, that is the text they all come from.
    """
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).checkpoint()
    shared = keys.join(counts, "key").checkpoint()
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    leaders = shared.join(company, "node").groupBy("key").agg(
        F.max(F.struct(F.col("company"), (-F.col("node")).alias("least"))).alias("top")
    ).select("key", (-F.col("top.least")).alias("leader")).checkpoint()  # lets Spark split a large bucket in the join
    return shared.join(leaders, "key").select("key", "node", "leader")


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: float, together: int = 256) -> DataFrame:
    """The pairs whose texts are similar enough, as (leader, node, similarity).

    Each leader's text travels to its members, in several copies where there are more than
    ``together``.  A task reads its rows in order and holds one leader at a time.
    """
    pairs = pairs.checkpoint()
    parts = pairs.groupBy("leader").agg((F.floor(F.count(F.lit(1)) / together) + 1).alias("parts")).checkpoint()
    members = pairs.join(parts, "leader").select(
        "node", "leader", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"), F.lit(1).alias("role")
    )
    heads = parts.select(
        F.col("leader").alias("node"), "leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(0).alias("role"),
    )
    sent = members.union(heads).groupBy("node").agg(F.collect_set(F.struct("leader", "part", "role")).alias("to"))
    rows = texts.join(sent, "node").select("node", "text", F.explode("to").alias("to")).select("to.*", "node", "text")
    rows = rows.repartition("leader", "part").sortWithinPartitions("leader", "part", "role", "node")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, leader, head = Hashes(), None, None
        for b in batches:
            found = []
            for at, role, node, text in zip(*(b.column(c) for c in ("leader", "role", "node", "text"))):
                runs = word_runs(text.as_py(), hashes)
                if role.as_py() == 0:
                    leader, head = at.as_py(), runs
                elif leader == at.as_py() and (s := similarity(head, runs)) >= threshold:
                    found.append((leader, node.as_py(), s))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                ["leader", "node", "similarity"],
            )

    return rows.mapInArrow(verify, "leader long, node long, similarity double")


def close_pairs(
    sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, parts: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Places of similar multisets that link different classes; where there are two parts,
    only multisets of different parts are compared.

    Two similar multisets share so much that the rarest runs of one, those beyond
    ``threshold`` of its weight, cannot all be missing in the other.  So only holders of
    these runs are compared in full, and none that is similar is passed over.
    """
    owner = np.repeat(np.arange(len(sets)), [len(runs) for runs, _ in sets])
    held = np.concatenate([runs for runs, _ in sets])
    owner = owner[np.argsort(held, kind="stable")]
    distinct, holders = np.unique(held, return_counts=True)
    start = np.cumsum(holders) - holders
    weights = np.array([counts.sum() for _, counts in sets])
    classes, across = classes.copy(), len(set(parts.tolist())) > 1
    for i, (runs, counts) in enumerate(sets):
        at = np.searchsorted(distinct, runs)
        order = np.argsort(holders[at], kind="stable")
        left = np.cumsum(counts[order][::-1])[::-1]  # the weight of a run and all more common ones
        at = at[order[left >= threshold * weights[i] - 1e-6]]
        near = np.concatenate([owner[start[k] : start[k] + holders[k]] for k in at])
        near = np.unique(near[(near > i) & (classes[near] != classes[i])])
        near = near[np.minimum(weights[near], weights[i]) >= threshold * np.maximum(weights[near], weights[i]) - 1e-6]
        for j in near[parts[near] != parts[i]] if across else near:
            if classes[j] != classes[i] and similarity(sets[i], sets[j]) >= threshold:
                yield i, int(j)
                classes[classes == classes[j]] = classes[i]


def links_between_classes(
    members: DataFrame, texts: DataFrame, threshold: float, together: int = 500
) -> DataFrame:
    """(a, b) for classes that hold similar texts, from rows of (key, node, class): the members
    of each bucket.

    A bucket of more than ``together`` members is divided into parts, and each two parts
    meet in a task of their own.  Buckets with the same members are compared once.
    """
    mixed = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
        F.min("class").alias("low"), F.max("class").alias("high"),
    ).where("low != high").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    mixed = mixed.select("key", (F.floor(F.col("n") / together) + 1).alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct("key", F.least("part", other).alias("a"), F.greatest("part", other).alias("b"), "part"),
    )
    sent = members.join(mixed, "key").withColumn("part", part).select("node", "class", F.explode(meets).alias("to"))
    sent = sent.groupBy("node", "class").agg(F.collect_list("to").alias("to"))
    rows = texts.join(sent, "node").select("node", "class", "text", F.explode("to").alias("to")).select("to.*", "node", "class", "text")
    rows = rows.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        each = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(each, key=itemgetter(0, 1, 2)):
            parts, classes, sets = zip(*((part, name, word_runs(text, hashes)) for _, _, _, part, _, name, text in group))
            found = [(classes[i], classes[j]) for i, j in close_pairs(sets, np.array(classes), np.array(parts), threshold)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, bands: int = 20,
    rows_per_band: int = 5,
) -> DataFrame:
    """(id, class_id) for every row: texts in one class are linked by similar texts.

    A class is named by its smallest id.  Equal texts are collapsed first, so that only
    different texts are compared.  Texts without words, and null, are copies of nothing.
    Rows that share an id are judged each by its own text.  Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    digest = F.when(F.btrim(text, F.lit(" \t\n\x0b\f\r")) != "", F.unhex(F.md5(text)))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), digest.alias("digest"), text.alias("text"))
    signed = band_texts(texts, bands, rows_per_band).checkpoint()
    first = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("node").alias("first")).checkpoint()
    known = signed.join(first, "digest", "left").select(
        "node", F.coalesce("first", "node").alias("first"), "keys"
    ).checkpoint()
    keys = known.where("node = first").select("node", F.explode("keys").alias("key")).distinct()
    members = buckets(keys).where("leader != node").checkpoint()
    links = verified_links(members.select("leader", "node").distinct(), texts, threshold)
    classes = connected_components(links, "leader", "node")
    members = members.join(classes, "node", "left").select("key", "node", F.coalesce("component", "node").alias("class"))
    joined = connected_components(links_between_classes(members.checkpoint(), texts, threshold)).select(
        F.col("node").alias("class"), F.col("component").alias("whole")
    )
    return known.join(classes.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "class", F.coalesce("component", "first")
    ).join(joined, "class", "left").select(F.col("node").alias(id_col), F.coalesce("whole", "class").alias("class_id"))


def keep_one_copy(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` without the later documents of each class and without
    repeated rows.  Rows without an id stay, once for each text."""
    later = classes.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct()
    return docs.join(later, id_col, "left_anti").select(*docs.columns).dropDuplicates([id_col, text_col])
