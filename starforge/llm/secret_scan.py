"""Secrets in texts, with weak findings confirmed by the parts found around them.

Some secrets show by themselves: assignments to a telling name, access key identifiers and
long hexadecimal strings.  Others are only suspicious: another provider's key identifier, a
random-looking string, a service address.  A credential has several parts, so each suspicious
part is joined to the parts around it, and reported only when those that complete it stand
near enough: a value near a key identifier, an identifier near a value, an address near both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.spans import cut_spans, find_spans, label_spans, let, running

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KEY_ID = r"(?<![A-Za-z0-9])(?:A3T|ABIA|ACCA|AGPA|AIDA|AIPA|ANPA|ANVA|AROA|ASIA)[A-Z0-9]{12,}"
RANDOM_STRING = r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{32,}={0,2}"
ADDRESS = r"""https?://[^\s"'<>]+"""
KINDS = ["assign", "access", "hex", "key_id", "key_secret", "endpoint"]


def _looks_random(s: Column) -> Column:
    """Upper case, lower case and digits together."""
    return s.rlike("[A-Z]") & s.rlike("[a-z]") & s.rlike("[0-9]")


def _within(parts: Column, kinds: list[str], scope: int) -> Column:
    """For each of the parts, sorted by start, whether one of ``kinds`` lies at most ``scope`` away."""
    far = 2**40
    of_kind = lambda p: p["kind"].isin(kinds)
    before = let(F.transform(parts, lambda p: F.when(of_kind(p), p["end"]).otherwise(-far)),
                 lambda ends: running(ends, F.greatest, -far))
    after = let(F.reverse(F.transform(parts, lambda p: F.when(of_kind(p), p["start"]).otherwise(far))),
                lambda starts: F.reverse(running(starts, F.least, far)))
    return F.transform(F.arrays_zip(parts.alias("p"), before.alias("b"), after.alias("a")), lambda x: (
        (x["p"]["start"] - x["b"] <= scope) | (x["a"] - x["p"]["end"] <= scope)
    ))


def secret_spans(text: Column, scope: int = 400) -> Column:
    """All secrets of a text as (start, order, end, kind) in order of start, then of kind.

    ``scope`` is how many characters may lie between the parts of one credential.  A null or
    empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        find_spans(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 1)) >= 6
    )
    weak = F.struct(
        assigned.alias("assign"),
        find_spans(text, ACCESS_KEY, "AKIA").alias("access"),
        find_spans(text, LONG_HEX).alias("hex"),
        find_spans(text, KEY_ID).alias("key_id"),
        F.filter(find_spans(text, RANDOM_STRING), lambda s: _looks_random(s["match"])).alias("key_secret"),
        find_spans(text, ADDRESS, "://").alias("endpoint"),
    )

    def confirmed(parts: Column) -> Column:
        near = F.arrays_zip(
            parts.alias("part"), _within(parts, ["access", "key_id"], scope).alias("id"),
            _within(parts, ["assign", "hex", "key_secret"], scope).alias("value"),
        )
        complete = lambda x: F.when(x["part"]["kind"] == "key_id", x["value"]).when(
            x["part"]["kind"] == "key_secret", x["id"]).when(x["part"]["kind"] == "endpoint", x["id"] & x["value"]).otherwise(True)
        return F.transform(F.filter(near, complete), lambda x: x["part"])

    def linked(f: Column) -> Column:
        parts = F.array_sort(F.concat(*(label_spans(f[k], k, i) for i, k in enumerate(KINDS))))
        any_weak = F.size(f["key_id"]) + F.size(f["key_secret"]) + F.size(f["endpoint"]) > 0
        return let(parts, lambda p: F.when(any_weak, confirmed(p)).otherwise(p))

    return let(weak, linked)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 400) -> DataFrame:
    """One row per input row: its id and ``secrets``, the spans of :func:`secret_spans`.

    Repeated rows and ids stay as they are, other columns are left out, and an empty table
    gives an empty one.
    """
    return docs.select(F.col(id_col), secret_spans(F.col(text_col), scope).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", scope: int = 400) -> DataFrame:
    """The same rows and columns with each secret in the text replaced by ``mark``.

    A null text stays null.
    """
    return docs.withColumn(text_col, let(
        secret_spans(F.col(text_col), scope), lambda spans: cut_spans(F.col(text_col), spans, mark)
    ))
