"""BPE with word ends, encoded by dynamic programming over prefixes.

Every prefix of a word has exactly one BPE encoding, so it is enough to store
its last token.  Token t may follow the encoding of the prefix before it just
when BPE, run on the previous token's text and t's text together, would keep
the border between them.  One automaton over the vocabulary lists the tokens
that end at each letter; following the stored tokens back from the end of the
word gives its ids.  Each worker keeps the results of the words it has met.
"""

from __future__ import annotations

import functools
import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.batches import kept_in_worker, map_texts
from revlens.llm.unit_encoder import BYTE_LETTERS, SIMPLE_UNIT, UnitCache

MAX_WORDS = 500_000  # cached per worker, about 160 MB
_END = "\0"  # stands for the end-of-word suffix, as one letter
# Python calls these four white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile("[^ \t\n\r\x0b\x0c]+")


class PrefixEncoder:
    """Encodes words of the byte-level alphabet of one vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.tokens = {i: token for token, i in ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left, right, rank
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts[ids[left + right]] = *pair, rank
        self.keeps_border = functools.lru_cache(maxsize=1 << 18)(self._keeps_border)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if self.reached(i):
                letters = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
                self.automaton.add_word(letters, (len(letters), i))
        self.automaton.make_automaton()

    def reached(self, token: int) -> bool:
        """Whether BPE turns the token's own text into just this token."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._keeps_border(left, right, rank) and self.reached(left) and self.reached(right)

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one side of the token while it is built, and when each is merged away."""
        found: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, rank))
        return found

    def _keeps_border(self, left: int, right: int, before: float = math.inf) -> bool:
        """No merge joins the two tokens' texts earlier than rank ``before``.

        A merge across the border happens if both of its symbols still stand
        at its rank.  Of equal merges BPE makes the leftmost first, so the
        left symbol's own merge wins a tie and the right symbol's loses it.
        """
        rights = self.edge(right, 0)
        for x, x_gone in self.edge(left, 1):
            for y, y_gone in rights:
                rank = self.rank.get((x, y))
                if rank is not None and rank < before and rank < x_gone and rank <= y_gone:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's byte letters."""
        keeps_border = self.keeps_border
        n = len(word) + 1
        last: list[int | None] = [None] * (n + 1)  # token at the end of every prefix
        sizes = [0] * (n + 1)
        for end, (size, token) in self.automaton.iter(word + _END):
            if last[end + 1] is None:
                start = end + 1 - size
                if not start or ((before := last[start]) is not None and keeps_border(before, token)):
                    last[end + 1] = token
                    sizes[end + 1] = size
        ids = []
        while n:
            ids.append(last[n])
            n -= sizes[n]
        ids.reverse()
        return ids


class TextCoder:
    """Whole texts to ids and back to text, by words that are parted by white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encoder = PrefixEncoder(path)
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.encoder.tokens |= {i: content for content, i in added.items()}
        self.added = added
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")")
        self.marks = functools.lru_cache(maxsize=10_000)(self.piece)
        self.words = UnitCache(self.word, MAX_WORDS)

    def written(self, ids: list[int]) -> tuple[str, str]:
        """Ids in decimal and what they stand for, each parted by spaces."""
        return " ".join(map(str, ids)), " ".join([self.encoder.tokens[i] for i in ids])

    def piece(self, letters: str) -> tuple[str, str]:
        return self.written(self.encoder.encode(letters))

    def word(self, word: str) -> tuple[str, str]:
        """What is written for one word of a text."""
        simple = SIMPLE_UNIT.fullmatch(word)
        if simple and "İ" not in word:  # whose lower case is a letter and a mark
            # Lower-casing is all that normalisation does to Latin letters and marks.
            letters, marks = simple.groups()
            lower = letters.lower()
            if not marks and lower == letters:
                return self.piece(letters.encode().decode("latin-1").translate(BYTE_LETTERS))
            parts = ([self.words[lower]] if lower else []) + ([self.marks(marks)] if marks else [])
            return " ".join([ids for ids, _ in parts]), " ".join([text for _, text in parts])
        found: list[int] = []
        for part in self.special.split(word):
            if part in self.added:
                found.append(self.added[part])
            elif part:
                plain = self.normalizer.normalize_str(part)
                for letters, _ in self.splitter.pre_tokenize_str(plain):
                    found += self.encoder.encode(letters)
        return self.written(found)

    def code(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, ids in decimal and decoded text, both parted by spaces."""
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        found = [both for both in map(self.words.__getitem__, words) if both[0]]
        ids = " ".join([ids for ids, _ in found])
        return ids.count(" ") + bool(ids), ids, " ".join([decoded for _, decoded in found])


@kept_in_worker
def _text_coder(path: str) -> TextCoder:
    return TextCoder(path)


def encode_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every whole text.

    ``ids`` are decimal numbers parted by one space.  ``decoded`` is what the
    ids stand for: the vocabulary has no decoding step of its own, so it is
    the tokens parted by one space, special ones included.  Null and blank
    texts have no ids and decode to an empty text.
    """
    def work(ids: pa.Array, texts: list[str]) -> dict:
        coder = _text_coder(tokenizer_path)
        n, coded, decoded = zip(*map(coder.code, texts), strict=True)
        return {"doc_id": ids, "n_tokens": pa.array(n, pa.int64()), "ids": coded, "decoded": decoded}

    return map_texts(docs, id_col, text_col,
                     "doc_id long, n_tokens long, ids string, decoded string", work)
