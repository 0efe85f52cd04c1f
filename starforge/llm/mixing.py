"""Sources mixed to target weights by repeating or leaving out whole documents.

Each document should appear as often as its source's target over the source's size, mostly
not a whole number.  The fractions are settled in pairs: one document hands words to another
until one of the two has a whole number of copies, so the words taken from a source stay the
same throughout.  Every part of a source is settled on its own and leaves at most one document
open; those meet in further rounds until one is left for each source.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.quality_rules import words_of
from starforge.session import checkpoint_root

MAX_REPEAT = 3.0


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words to take from each source: a weighted share of all words, with a ceiling.

    Sources in order of name, null last, get ``weights`` in turn.  No target exceeds
    ``MAX_REPEAT`` times its source's size; what lies above is shared by weight among the
    others.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    open_, left = set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in names if s in open_)
        share = {s: left * weight[s] / total for s in names if s in open_}
        above = {s for s in open_ if share[s] > MAX_REPEAT * sizes[s]}
        if not above:
            return target | share
        target |= {s: MAX_REPEAT * sizes[s] for s in above}
        left -= sum(target[s] for s in sorted(above, key=str))
        open_ -= above
    return target


def settle(size: np.ndarray, part: np.ndarray, seed: int) -> np.ndarray:
    """Move words between documents until at most one has a fraction of a copy left.

    ``part`` is each document's fraction; every fraction keeps its expected value.  The
    documents come longest first, so that a long one finds many short ones to settle with.
    """
    part, chance = part.copy(), np.random.default_rng(seed).random(len(part))
    held = -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up = min(a * (1 - part[held]), b * part[i])
        down = min(a * part[held], b * (1 - part[i]))
        move = up if chance[i] * (up + down) < down else -down
        part[held] += move / a
        part[i] -= move / b
        for k in (held, i):
            if min(part[k], 1 - part[k]) < 1e-9:
                part[k] = round(part[k])
        held = held if 0 < part[held] < 1 else i if 0 < part[i] < 1 else -1
    return part


def close_gap(size: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Whole copies from fractions of which at most one is open, with nearly the same words.

    Rounding the open document leaves a gap of up to half its length; documents are added
    or left out, longest first, wherever that narrows the gap.
    """
    whole = np.round(part)
    gap = size @ (part - whole)
    for i in range(len(size)):
        change = size[i] * (1 - 2 * whole[i])
        if abs(gap - change) < abs(gap):
            whole[i], gap = 1 - whole[i], gap - change
    return whole


def _settle_groups(rows: DataFrame, level: int, last: bool) -> DataFrame:
    def group(table: pa.Table) -> pa.Table:
        size, part = table["size"].to_numpy(), table["part"].to_numpy()
        order = np.lexsort((table["order"].to_numpy(), -size))
        name = f"{table['source'][0].as_py()}/{table['chunk'][0].as_py()}/{level}"
        sorted_ = size[order].astype(float)
        settled = settle(sorted_, part[order], zlib.crc32(name.encode()))
        out = np.empty(len(part))
        out[order] = close_gap(sorted_, settled) if last else settled
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(out))

    return rows.groupBy("source", "chunk").applyInArrow(group, rows.schema)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), chunk_rows: int = 2000,
) -> DataFrame:
    """How often each document goes into the mix.

    One row per id and source: id, source, ``size`` in words, ``source_size``, ``target``
    of the source in words, and ``copies``.  Rows that repeat an id within a source count as
    one document.  Null and empty texts have size 0 and no copies.  Sources are a short
    list; a source's documents are dealt to chunks of about ``chunk_rows``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.size(words_of(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("size"),
    ).groupBy("id", "source").agg(F.sum("size").alias("size")).checkpoint()
    stats = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in stats}
    target = source_targets(sizes, weights)
    plan = []
    for r in stats:
        ratio = min(target[r["source"]] / r["size"], MAX_REPEAT) if r["size"] else 0.0
        ratio = round(ratio) if abs(ratio - round(ratio)) < 1e-12 else ratio
        chunks = max(1, math.ceil(r["n"] / chunk_rows))
        plan.append((r["source"], r["size"], float(target[r["source"]]), int(ratio), float(ratio % 1), chunks))
    sources = spark.createDataFrame(
        plan, "_source string, source_size long, target double, _whole long, part double, _chunks long"
    )
    rows = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "source", "size", "source_size", "target", "_whole",
        F.when(F.col("size") > 0, F.col("part")).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64("id"), F.col("_chunks")).alias("chunk"), F.xxhash64("id", F.lit(1)).alias("order"),
    )
    done, chunks, level = [], max((p[5] for p in plan), default=1), 0
    while True:
        last = chunks == 1
        rows = _settle_groups(rows, level, last).checkpoint()
        if last:
            done.append(rows)
            break
        whole = F.col("part").isin(0.0, 1.0)
        done.append(rows.where(whole))
        rows = rows.where(~whole).withColumn("chunk", F.floor(F.col("chunk") / chunk_rows).cast("long"))
        chunks, level = math.ceil(chunks / chunk_rows), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("_whole") + F.col("part").cast("long")).otherwise(0).alias("copies"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` says; columns stay as they are."""
    copies = mix.where(F.col("copies") > 0).select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col("copies").cast("int").alias("copies")
    )
    rows = docs.select(F.struct("*").alias("doc"))  # so that no column of the documents clashes with the mix's
    same = F.col("doc")[id_col].eqNullSafe(F.col("id")) & F.col("doc")[source_col].eqNullSafe(F.col("source"))
    return rows.join(copies, same).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
