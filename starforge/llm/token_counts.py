"""Token counts that follow edits without counting whole documents again.

A document is cut at spaces into segments whose counts stand in the leaves of a tree of sums.
An edit touches the segments around its place; only these are encoded again, with the
neighbours they grow together with, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tokens import Encoder

#: At least so many characters up to a space that begins the next segment.
SEGMENT = re.compile(r".{1,256}[^ ]*", re.S)
EDITS = "array<struct<at:bigint,removed:bigint,inserted:string>>"


class CountTree:
    """Token and character counts of one text's segments, with sums over powers of two."""

    def __init__(self, text: str, encoder: Encoder):
        self._encoder = encoder
        self.encoded = 0
        self._segments = SEGMENT.findall(text)
        self._build([self._count(s) for s in self._segments])

    def _count(self, segment: str) -> int:
        self.encoded += len(segment)
        return self._encoder.count(segment)

    def _build(self, tokens: list[int]) -> None:
        self._size = 1 << max(len(tokens) - 1, 0).bit_length()
        pad = [0] * (self._size - len(tokens))
        self._tokens = [0] * self._size + tokens + pad
        self._chars = [0] * self._size + [len(s) for s in self._segments] + pad
        for i in range(self._size - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self._tokens[i] = self._tokens[2 * i] + self._tokens[2 * i + 1]
        self._chars[i] = self._chars[2 * i] + self._chars[2 * i + 1]

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._segments)

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        i = 1
        while i < self._size:
            i *= 2
            if at >= self._chars[i] and self._chars[i + 1]:
                at -= self._chars[i]
                i += 1
        return i - self._size, at

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; places beyond the end mean the end."""
        total = self._chars[1]
        at = min(max(at, 0), total)
        removed = min(max(removed, 0), total - at)
        if not self._segments:
            self.__init__(inserted, self._encoder)
            return
        first, start = self._find(at)
        last, end = self._find(at + removed)
        new = self._segments[first][:start] + inserted + self._segments[last][end:]
        # a segment begins at a space or at the start of the text, or it belongs to the one before
        while first and not new.startswith(" "):
            first -= 1
            new = self._segments[first] + new
        while last + 1 < len(self._segments) and not new and not self._segments[last + 1].startswith(" "):
            last += 1
            new += self._segments[last]
        self._segments[first] = new
        self._set(first, self._count(new))
        for i in range(first + 1, last + 1):
            self._segments[i] = ""
            self._set(i, 0)

    def _set(self, segment: int, tokens: int) -> None:
        i = segment + self._size
        self._tokens[i], self._chars[i] = tokens, len(self._segments[segment])
        while i > 1:
            i //= 2
            self._sum(i)


def count_edited(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits"
) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``edits`` is an array of (at, removed, inserted), applied in order.  Returns the id,
    ``n_tokens_before``, ``n_tokens`` and ``n_encoded``, the characters encoded for the
    edits.  Null texts and null edits count as empty; repeated rows stay; other columns are
    left out.  The tokenizer has to drop white space.
    """
    definition = open(tokenizer, encoding="utf-8").read()
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(edits_col).cast(EDITS).alias("edits"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for b in batches:
            before, after, encoded = [], [], []
            for text, edits in zip(b.column(1), b.column(2)):
                tree = CountTree(text.as_py() or "", encoder)
                before.append(tree.n_tokens)
                tree.encoded = 0
                for e in edits.as_py() or []:
                    tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                after.append(tree.n_tokens)
                encoded.append(tree.encoded)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(x, pa.int64()) for x in (before, after, encoded))],
                [id_col, "n_tokens_before", "n_tokens", "n_encoded"],
            )

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_tokens_before long, n_tokens long, n_encoded long")
