"""Personal data in texts: known formats, and identifiers found through their context.

E-mail addresses, network addresses, payment cards and phone numbers have formats of their
own.  Other identifiers (membership, case or insurance numbers) look like any number; what
gives them away are the words before them.  Starting from the known findings, the words
before them become patterns, patterns are scored by the instances they introduce and
instances by their patterns, round by round, and patterns that end up trusted reveal the
identifiers that no format covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.spans import find_spans, label_spans, let
from starforge.session import checkpoint_root

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
AT_MOST_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Runs of capitals and digits with single separators, at least one digit in each run.
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Z]{0,6}[0-9])[A-Z0-9]++(?:[-./\x20](?=[A-Z]{0,6}[0-9])[A-Z0-9]++)*+"
KINDS = ["email", "ip", "card", "phone", "context"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others; every second digit from the right is doubled."""
    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), value)
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def formatted_spans(text: Column) -> list[Column]:
    """Matches of each known format in a text that is not null, in the order of ``KINDS``."""
    def card(s: Column) -> Column:
        return let(_digits(s["match"]), lambda d: F.when(F.length(d).between(12, 19), _passes_luhn(d)).otherwise(False))

    return [
        find_spans(text, EMAIL, "@"),
        F.filter(find_spans(text, IP), lambda s: s["match"].rlike(rf"^{AT_MOST_255}(?:\.{AT_MOST_255}){{3}}$")),
        F.filter(find_spans(text, CARD), card),
        F.filter(find_spans(text, PHONE, "+"), lambda s: F.length(_digits(s["match"])).between(9, 15)),
    ]


def _candidates(text: Column, known: Column) -> Column:
    """Known spans and other identifier-like ones, each with the two words before it."""
    def candidate(s: Column, is_known: bool) -> Column:
        start = s["start"].cast("int")
        before = F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))
        lead = F.regexp_extract(F.lower(before), r"(\S+\s+\S+)\s*$", 1)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.xxhash64(F.substring(text, start + 1, (s["end"] - s["start"]).cast("int"))).alias("value"),
            F.regexp_replace(lead, "[0-9]+", "0").alias("context"), F.lit(is_known).alias("known"),
        )

    def other(s: Column) -> Column:
        apart = ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.length(_digits(s["match"])).between(5, 30) & apart

    return F.filter(F.concat(
        F.transform(known, lambda s: candidate(s, True)),
        F.transform(F.filter(find_spans(text, IDENTIFIER), other), lambda s: candidate(s, False)),
    ), lambda c: c["context"] != "")


def trusted_contexts(
    findings: DataFrame, rounds: int = 2, min_values: int = 3, min_trust: float = 0.5
) -> DataFrame:
    """Contexts that mostly introduce personal data, from rows of (context, value, known).

    A context's trust is the mean trust of the distinct values after it, with one unknown
    value added so that rare contexts need more evidence.  A known value has trust 1, any
    other the trust of its best context.  Contexts with fewer than ``min_values`` values
    are never trusted.
    """
    pairs = findings.where(F.col("context") != "").groupBy("context", "value").agg(F.max("known").alias("known"))
    trust = F.col("known").cast("double")
    pairs = pairs.withColumn("trust", trust).checkpoint()
    for i in range(rounds):
        scored = pairs.groupBy("context").agg(
            (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("score"), F.count(F.lit(1)).alias("n_values")
        ).where(F.col("n_values") >= min_values)
        if i == rounds - 1:
            return scored.where(F.col("score") >= min_trust).select("context", "score")
        values = pairs.join(scored, "context").groupBy("value").agg(F.max("score").alias("best"))
        pairs = pairs.join(values, "value", "left").select(
            "context", "value", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("trust")
        )
    raise ValueError("rounds must be at least 1")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """One row per input row: its id, ``known`` and ``found``.

    ``known`` are the spans with a format of their own and ``found`` the identifiers that
    only their context reveals, each as (start, order, end, kind) in order of start.  A
    null or empty text has none; repeated rows stay; other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def labelled(found: Column) -> Column:
        return F.array_sort(F.concat(*(label_spans(found[k], k, i) for i, k in enumerate(KINDS[:4]))))

    formats = F.struct(*(s.alias(k) for k, s in zip(KINDS, formatted_spans(text))))
    scanned = docs.select(F.col(id_col), text.alias("_text"), let(formats, labelled).alias("known")).select(
        F.col(id_col), "known", _candidates(F.col("_text"), F.col("known")).alias("_candidates"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()  # fixes the row numbers, and the texts are searched only once
    each = scanned.select("_row", F.explode("_candidates").alias("c")).select("_row", "c.*")
    trusted = trusted_contexts(each, rounds)
    found = each.where(~F.col("known")).join(trusted, "context").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct(
            "start", F.lit(4).alias("order"), "end", F.lit("context").alias("kind")
        ))).alias("found")
    )
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return scanned.join(found, "_row", "left").select(
        F.col(id_col), "known", F.coalesce("found", none).alias("found")
    )
