"""Byte-level BPE of whole texts through a worker's cache of text units.

The tokenizer splits text before it merges bytes, and never across the start
of a run of non-space characters (with the one space before it).  Such a unit
therefore has the same tokens wherever it stands, and natural text repeats
its units, so each worker encodes a unit once and looks it up afterwards.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array
from collections.abc import Callable

from revlens.llm.batches import kept_in_worker

# Units of texts whose spaces stand next to other white space.
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python calls these four white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

# A word of Latin letters with ASCII marks behind it (no apostrophe): the tokenizer parts
# just these two.  Most units are of this kind and need no search for split points.
SIMPLE_UNIT = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-&(-/:-@\[-`{-~]*)")

MAX_UNITS = 600_000  # cached units per worker, about 120 MB
MAX_UNIT_CHARS = 64  # longer units hardly repeat and are not kept


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class UnitCache(dict):
    """Values by text, made by ``make`` when first looked up, in two halves.

    New entries go to the younger half.  Once that is full it becomes the older
    one, whose entries return when they are used again: what is frequent stays,
    and the rest is dropped after a while.  ``always`` holds values kept beside them.
    """

    def __init__(self, make: Callable[[str], object], limit: int):
        self.make, self.half = make, limit // 2
        self.older: dict[str, object] = {}
        self.always: dict[str, object] = {}

    def __missing__(self, text: str):
        value = self.older.get(text)
        if value is None:
            value = self.always.get(text)
        if value is None:
            value = self.make(text)
        if len(text) <= MAX_UNIT_CHARS:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class _Loose(Exception):
    """A space stands next to other white space, with which it may share a token."""


class UnitEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    ``value`` turns the ids of a unit into what is cached instead, and ``total``
    joins such values, which can also be added.
    """

    def __init__(self, path: str, value=packed, total=b"".join):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value, self.total = value, total
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.marks = functools.lru_cache(maxsize=10_000)(self.whole)
        self.newline = self.whole("\n")
        self.words = UnitCache(self.word, MAX_UNITS)  # after a space
        self.starts = UnitCache(self.line_start, MAX_UNITS // 8)
        self.runs = UnitCache(self.run, MAX_UNITS // 8)

    def whole(self, text: str):
        """Value of a text that is given to the tokenizer as it is."""
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def unit(self, text: str, space: str):
        """Value of a unit without white space, after a space or none."""
        simple = SIMPLE_UNIT.fullmatch(text)
        if not simple or not simple[1]:
            return self.whole(" " + text if space else text)
        word, marks = simple.groups()
        if marks:  # the word may be known without them
            return (self.words[word] if space else self.unit(word, space)) + self.marks(marks)
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return self.value([token.id for token in self.model.tokenize(space + letters)])

    def word(self, text: str):
        """Value of what follows a space, up to the next one."""
        if text.isascii() and text.isalpha():
            return self.value([token.id for token in self.model.tokenize("Ġ" + text)])
        return self.lines(text) if "\n" in text else self.unit(tight(text), "Ġ")

    def line_start(self, text: str):
        return self.unit(tight(text), "")

    def lines(self, text: str):
        first, *rest = text.split("\n")
        value = self.words[first]
        for line in rest:
            value = value + self.newline + self.starts[line]
        return value

    def run(self, text: str):
        """Value of a unit as the pattern cuts it: white space, or a word with the space before it."""
        if text.isspace():
            return self.whole(text)
        return self.unit(text[1:], "Ġ") if text[0] == " " else self.unit(text, "")

    def encode(self, text: str):
        """Value of a whole text."""
        if not any(special in text for special in self.specials):
            first, *rest = text.split(" ")
            try:
                start, *lines = first.split("\n")
                head = [self.starts[start]]
                for line in lines:
                    head += self.newline, self.starts[line]
                return self.total([*head, *map(self.words.__getitem__, rest)])
            except _Loose:
                if not _SEPARATORS.search(text):
                    return self.total(map(self.runs.__getitem__, _UNITS.findall(text)))
        return self.whole(text)


def tight(text: str) -> str:
    """The text itself, which must not be empty or have white space at an end."""
    if not text or text[0].isspace() or text[-1].isspace():
        raise _Loose
    return text


@kept_in_worker
def unit_encoder(path: str) -> UnitEncoder:
    """The worker's encoder, kept between tasks."""
    return UnitEncoder(path)
