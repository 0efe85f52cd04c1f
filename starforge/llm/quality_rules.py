"""Text quality from many weak rules whose reliability is learnt from the corpus itself.

Each rule looks at one property of a text and votes good, bad or not at all.  No labels are
needed: expectation-maximisation over the counts of vote patterns estimates how often each rule
approves of good and of bad texts, and a text is judged by the probability that follows from all
of its votes.  So a rule that contradicts the others in some corpus loses its say there.
There are at most three to the number of rules of such patterns, whatever the corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.spans import let
from starforge.session import checkpoint_root

SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Estimates keep away from 0 and 1 by this much, since no number of texts proves a rule infallible.
GUARD = 0.001
#: How often a rule approves of good and of bad texts, as a first guess.
GUESS = (0.95, 0.5)
#: Words that end as words of prose do: in two letters, with at most one punctuation mark.
PLAIN_END = r"""\p{L}{2}[.,;:!?)"']?(?=\s|$)"""
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """The words of a text that is not null: runs of anything but white space."""
    return let(F.btrim(text, F.lit(SPACE)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, WORD_GAP, -1)
    ))


def _repeated(words: Column) -> Column:
    """Number of words that lie in a three-word window occurring twice or more."""
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda acc, x: acc + x)

    def marked(sorted_: Column) -> Column:
        twice = F.filter(sorted_, lambda x, i: (
            (i > 0) & F.coalesce(F.get(sorted_, i - 1)["h"] == x["h"], F.lit(False))
        ) | F.coalesce(F.get(sorted_, i + 1)["h"] == x["h"], F.lit(False)))
        return let(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

    def counted(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(pairs), marked)
        )

    windows = F.transform(
        F.slice(words, F.lit(1), F.size(words) - 2),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, counted))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and the properties of its text that the rules look at.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``, lines
    with a word that repeat an earlier line; ``n_repeat_words``, words in repeated
    three-word windows; ``n_lines``, lines with a word; ``n_plain``, words that end in letters
    and at most one punctuation mark; ``n_shouts`` and ``n_stops``, exclamation marks and full
    stops.  A null text counts as empty, and all of these are then 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    split = docs.select(F.col(id_col), text.alias("_text"), words_of(text).alias("_words"), let(lines, lambda x: F.struct(
        F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")
    )).alias("_lines"))
    without = lambda c: F.length("_text") - F.length(F.replace("_text", F.lit(c), F.lit("")))
    columns = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.col("_lines.all") - F.col("_lines.distinct"),
        "n_repeat_words": _repeated(F.col("_words")),
        "n_lines": F.col("_lines.all"),
        "n_plain": F.regexp_count("_text", F.lit(PLAIN_END)),
        "n_shouts": without("!"),
        "n_stops": without("."),
    }
    return split.select(F.col(id_col), *(c.cast("bigint").alias(k) for k, c in columns.items()))


def _rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes good and when it votes bad."""
    words, stops = F.greatest("n_words", F.lit(1)), F.greatest("n_stops", F.lit(1))
    per_word = lambda c: F.col(c) / words
    length, sentence = per_word("word_chars"), F.col("n_words") / stops
    return {
        "length": (F.col("n_words") >= 100, F.col("n_words") < 20),
        "word_length": (length.between(4, 7), (length < 3) | (length > 12)),
        "symbols": (per_word("n_symbols") <= 0.01, per_word("n_symbols") > 0.1),
        "plain_words": (per_word("n_plain") >= 0.9, per_word("n_plain") < 0.7),
        "repeated_lines": ((F.col("n_dup_lines") == 0) & (F.col("n_lines") >= 5), F.col("n_dup_lines") > 0.2 * F.col("n_lines")),
        "repeated_words": ((F.col("n_repeat_words") == 0) & (F.col("n_words") >= 100), per_word("n_repeat_words") > 0.2),
        "shouting": (F.lit(False), per_word("n_shouts") > 0.1),
        "sentences": (sentence.between(5, 30), (sentence < 1) | (sentence > 100)),
    }


def _weights(prior: float, approval: dict[str, tuple[float, float]]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log odds that a text is good before any vote, and what a vote for or against adds."""
    return math.log(prior / (1 - prior)), {
        k: (math.log(good / bad), math.log((1 - good) / (1 - bad))) for k, (good, bad) in approval.items()
    }


def _good(prior: float, approval: dict[str, tuple[float, float]]) -> Column:
    """Probability that a text is good, given its ``votes`` of 1, 0 or -1 for each rule."""
    start, adds = _weights(prior, approval)
    odds = F.lit(start)
    for k, (up, down) in adds.items():
        odds = odds + F.when(F.col("votes")[k] > 0, up).when(F.col("votes")[k] < 0, down).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_approval(
    patterns: list[tuple[dict[str, int], int]], names: list[str], rounds: int = 100
) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good texts, and how often each rule approves of good texts and of bad ones.

    ``patterns`` has each combination of votes once, with the number of its texts.  The first
    guess counts as ten votes in every estimate.
    """
    prior, approval = 0.8, {k: GUESS for k in names}
    total = sum(n for _, n in patterns)
    guarded = lambda x: min(max(x, GUARD), 1 - GUARD)
    for _ in range(rounds if total else 0):
        start, adds = _weights(prior, approval)
        good = 0.0
        up = {k: [10 * guess for guess in GUESS] for k in names}
        voted = {k: [10.0, 10.0] for k in names}
        for votes, n in patterns:
            odds = start + sum(adds[k][v < 0] for k, v in votes.items() if v)
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for k, v in votes.items():
                for side, share in enumerate((p, 1 - p)):
                    voted[k][side] += n * share * (v != 0)
                    up[k][side] += n * share * (v > 0)
        before = [prior, *(x for k in names for x in approval[k])]
        prior = guarded(good / total)
        approval = {k: tuple(guarded(u / a) for u, a in zip(up[k], voted[k])) for k in names}
        if max(abs(a - b) for a, b in zip(before, [prior, *(x for k in names for x in approval[k])])) < 1e-4:
            break
    return prior, approval


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", settled: Column | None = None, min_good: float = 0.5
) -> DataFrame:
    """One row per input row: id, measured properties, votes, ``p_good`` and ``good``.

    ``good`` holds when ``p_good`` reaches ``min_good``.  Texts for which ``settled``, a
    condition on the measured properties, holds are judged too, but nothing is learnt from
    them: where a firm rule decides, the others need only be right about the rest.  Repeated
    rows stay; other columns are left out; an empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    rules = _rules()
    vote = F.struct(*(F.when(g, 1).when(b, -1).otherwise(0).alias(k) for k, (g, b) in rules.items()))
    measured = measure(docs, id_col, text_col).withColumn("votes", vote).checkpoint()
    open_ = measured if settled is None else measured.where(~settled)
    patterns = open_.groupBy("votes").count().collect()  # at most three to the number of rules
    prior, approval = learn_approval([(r["votes"].asDict(), r["count"]) for r in patterns], list(rules))
    return measured.withColumn("p_good", _good(prior, approval)).withColumn("good", F.col("p_good") >= min_good)
