"""Pattern matches with their positions, as built-in column expressions.

Positions are code points from 0; an end is exclusive.  Everything works inside one row,
so a column of whole texts is searched in the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,match:string,before:string>>"
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def running(values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b, start: int = 0) -> Column:
    """Running results of an array of long values, first element included; totals by default.

    ``combine`` joins two results and leaves any other than ``start`` as it is when joined
    with that.  Arrays are taken in blocks, since appending to one growing array would take
    time with the square of its length.
    """
    def fold(xs: Column) -> Column:
        return F.aggregate(
            xs,
            F.array().cast("array<bigint>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(start)), x))),
        )

    def joined(blocks: Column) -> Column:
        return let(
            fold(F.transform(blocks, lambda b: F.element_at(b, -1))),
            lambda tops: F.flatten(F.transform(
                blocks, lambda b, i: F.transform(b, lambda x: combine(x, F.coalesce(F.get(tops, i - 1), F.lit(start))))
            )),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    return F.when(F.size(values) <= _BLOCK, fold(values)).otherwise(
        let(F.transform(starts, lambda s: fold(F.slice(values, s, F.lit(_BLOCK)))), joined)
    )


def find_spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in a text that is not null.

    Each has ``start``, ``end``, ``match`` and ``before``, the text between it and the
    match before it.  ``needs`` is a substring without which no match is possible; texts
    without it are not searched.
    """
    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda g, m: (F.length(g) + F.length(m)).cast("bigint"))
        return let(gaps, lambda gs: F.transform(
            F.arrays_zip(found.alias("m"), let(steps, lambda x: running(x)).alias("e"), gs.alias("g")),
            lambda x: F.struct(
                (x["e"] - F.length(x["m"])).alias("start"), x["e"].alias("end"), x["m"].alias("match"), x["g"].alias("before")
            ),
        ))

    none = F.array().cast(SPAN)
    spans = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none),
    )
    return F.when(F.contains(text, F.lit(needs)), spans).otherwise(none) if needs else spans


def label_spans(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, order, end, kind), which sorts by start, then by order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def cut_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one mark."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        return F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"),
            F.concat(acc["parts"], F.array(
                F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mark)
            )).alias("parts"),
        )).otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts")))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
