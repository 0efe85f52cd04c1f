"""Words of a corpus that are spelling variants of each other.

Every word is written with an end mark and turned round to begin at each of its characters.
Two words that differ in one character share such a rotation up to its last character, and a
word that lacks a character shares one of its whole rotations with the longer word up to that
character.  So all rotations are sorted by what is left without the differing character, and
each group of equal ones holds neighbours only, at most one for each letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
END = "$"
#: Distinct words that a task counts before it hands them on.
MAX_HELD = 300_000


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all words of the texts that are long and frequent enough.

    A word is a longest run of Latin letters, with A to Z in lower case.  Null texts have none.
    """
    word = re.compile(f"[{LETTERS}]+")

    def rows(counts: Counter) -> pa.RecordBatch:
        held = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        words, numbers = zip(*held) if held else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column(0).drop_null().cast(pa.binary()):
                counts.update(word.findall(text.as_py().lower().decode()))  # bytes lower A to Z only
                if len(counts) > MAX_HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(key, word, n, kind) for every whole rotation and every rotation without its last letter.

    ``kind`` is 0 for whole rotations, 1 where the missing letter differs from the one before
    it in the word, else 2: leaving out any of several equal letters gives the same word, so
    only the first of them counts as a missing letter.
    """
    w, size = F.col("word"), F.length("word")

    def at(i, skipped: int) -> F.Column:
        return F.concat(F.substring(w, i + skipped + 1, size), F.lit(END), F.substring(w, F.lit(1), i))

    repeated = lambda i: (i > 0) & (F.substring(w, i + 1, F.lit(1)) == F.substring(w, i, F.lit(1)))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(at(i, 0).alias("key"), F.lit(0).alias("kind")))
    without = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        at(i, 1).alias("key"), F.when(repeated(i), 2).otherwise(1).alias("kind")
    ))
    return words.select("word", "n", F.explode(F.concat(whole, without)).alias("r")).select("r.key", "word", "n", "r.kind")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, nearest) for words with a neighbour, from distinct words and their counts.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced character,
    and ``nearest`` is the most frequent of them as (less, word), where ``less`` is minus its
    count; of equally frequent ones the first in order of code points.
    """
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    same, kind = F.count_if(F.col("kind") > 0).over(ranked), F.col("kind")
    grouped = rotations(words).select(
        "word", kind, entry.alias("_own"), F.first(entry).over(ranked).alias("_first"), F.nth_value(entry, 2).over(ranked).alias("_second"),
        F.when(kind == 0, F.count_if(kind == 1).over(ranked)).otherwise(
            same - 1 + F.when((kind == 1) & (F.count_if(kind == 0).over(ranked) > 0), 1).otherwise(0)
        ).alias("n_near"),
    ).where(F.col("_second").isNotNull())
    other = F.when(F.col("_first") == F.col("_own"), F.col("_second")).otherwise(F.col("_first"))
    return grouped.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(other).alias("nearest"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: where a word's ``form`` leads when forms are followed to the last.

    Each round doubles the steps taken.  A form is at least twice as frequent as its word, so
    no more than six or seven rounds are needed however many words there are.
    """
    steps = words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = steps.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")
        ).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for distinct words and their counts ``n``.

    ``form`` is the most frequent word one character away, if it is at least ``times`` as
    frequent, else null; ``root`` is the last of the forms that follow from it, or the word
    itself.  An empty table gives an empty one.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("nearest.less")
    taken = form_n >= times * F.col("n")
    formed = near.select(
        "word", F.when(taken, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, form_n).alias("form_n"),
    ).checkpoint()
    return follow_forms(formed).select("word", "form", "root", "n", "n_near", "form_n")
