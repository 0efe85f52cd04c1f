"""Token ids of whole texts, fast on long corpora.

A tokenizer that drops white space gives each stretch between spaces its own ids, so ids are
kept per stretch and a text is put together from them.  Stretches not seen before go through
the tokenizer; those of plain letters, digits and signs are taken apart the way the
tokenizer does and only their new parts are encoded.
"""

from __future__ import annotations

import os
import re
import struct

LETTERS = "a-zà-öø-ÿ"
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
#: Latin text without the sharp s, whose bytes merge differently.
PLAIN = re.compile(r"[!-~À-ÖØ-Þà-öø-ÿ]*\Z")
MAX_KEPT = 700_000


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    ``definition`` is the text of a tokenizer file in the ``tokenizers`` library's format
    whose pre-tokenizer drops white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(definition)
        self._model = self._whole.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in (*range(33, 127), *range(0xC0, 0x100))}
        self._parts: dict[str, bytes] = {}
        self._stretches: dict[str, bytes] = {}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        got = self._parts.get(part)
        if got is None:
            got = self._parts[part] = self._pack([t.id for t in self._model.tokenize(part.translate(self._letters))])
        return got

    def _stretch(self, stretch: str) -> bytes:
        if PLAIN.match(stretch) and "<|" not in stretch:
            return b"".join(map(self._part, PARTS.findall(stretch.lower())))
        return self._pack(self._whole.encode(stretch, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        stretches = text.replace("\n", " ").split(" ")
        kept = self._stretches
        if len(kept) + len(self._parts) > MAX_KEPT:
            kept.clear()
            self._parts.clear()
        for s in set(stretches).difference(kept):
            kept[s] = self._stretch(s)
        return b"".join(map(kept.__getitem__, stretches))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4
