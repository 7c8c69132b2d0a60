"""How many tokens a text has under a SentencePiece byte-pair vocabulary.

A text falls into stretches that no vocabulary entry joins, mostly words. In a
stretch, neighbouring symbols are merged, the pair with the best score first.
Pairs wait in a heap; symbols form a linked list. The count is the number of
symbols at first less the number of merges, so no identifiers are made. Counts
of stretches are kept for the following texts of a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecraft.llm.common import whole_text

# SentencePiece writes spaces as this character.
SPACE = "▁"
# Counts that a task keeps at most, and the longest stretch that it keeps.
KEPT_COUNTS = 500_000
KEPT_LENGTH = 64


class MergeCounter(dict):
    """Token counts of stretches of text; a missing one is counted when it is asked for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        if not any(map(self.library.is_byte, ids)):
            raise ValueError("the vocabulary has no bytes for unknown characters")
        special = (self.library.is_byte, self.library.is_control, self.library.is_unknown)
        self.order = {self.library.id_to_piece(i): -self.library.get_score(i)
                      for i in ids if not any(of(i) for of in special)}
        joined = [p for p in self.order if len(p) > 1]
        # Line feeds and spaces end a stretch unless an entry continues across them.
        lines = not any("\n" in p for p in joined)
        spaces = not any(SPACE in p.lstrip(SPACE) for p in joined)
        inside = "[^" + SPACE * spaces + "\n" * lines + "]"
        self.stretches = re.compile(f"{SPACE}*{inside}+|{SPACE}+|\n" if spaces or lines else r"(?s:.+)")

    def __missing__(self, stretch: str) -> int:
        count = self.merge(stretch)
        if len(stretch) <= KEPT_LENGTH:
            if len(self) >= KEPT_COUNTS:
                self.clear()
            self[stretch] = count
        return count

    def merge(self, stretch: str) -> int:
        """Merge the best pair, the leftmost of equals, until no pair is in the vocabulary."""
        order, n = self.order, len(stretch)
        symbols = list(stretch)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(order[pair], i, pair) for i in range(n - 1) if (pair := stretch[i:i + 2]) in order]
        heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            # A symbol of the pair may have been merged meanwhile.
            if j == n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            merges += 1
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in order:
                    heappush(heap, (order[right], i, right))
            h = before[i]
            if h >= 0 and (left := symbols[h] + pair) in order:
                heappush(heap, (order[left], h, left))
        count = n - merges
        if not stretch.isascii():
            # Unknown characters are one token for each byte.
            count += sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in order)
        return count

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        return sum(map(self.__getitem__, self.stretches.findall(self.library.normalize(text))))


def token_count(text: str | Column, model_file: str) -> Column:
    """The number of tokens of a text column, without begin or end tokens.

    ``model_file`` is a SentencePiece byte-pair model with byte fallback and
    without symbols defined by its user. The driver reads it. Null and empty
    texts have no tokens; names of special tokens in a text are plain text.
    """
    model = Path(model_file).read_bytes()

    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(model)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return of(whole_text(text))
