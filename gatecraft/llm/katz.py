"""A word-pair language model with Katz backoff.

Counts are discounted after Good and Turing. What a word's seen successors give
up goes to its unseen ones, in proportion to their own probability; the backoff
weights make every distribution sum to exactly 1.

Word pairs are nearly as many as the words of all texts, so they never travel as
rows. Texts are kept in blocks, as numbers of the words in the block. A block asks
once for each of its different words and pairs, by packed hashes, and the ranges of
hashes answer with packed counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, whole_text
from gatecraft.llm.tokens import in_chunks, mixed, word_hashes

# Counts above this are taken as they are, but for a trifle that keeps some room for unseen words.
RELIABLE = 5
TRIFLE = 0.01
# They stand for the start and the end of a text; no word has these hashes but by a chance of 2^-63.
START, END = 1, 2
# Characters whose words are hashed at once.
HASHED = 1 << 18
# Characters of text in a block.
BLOCK_SIZE = 1 << 23
# Bytes after which a task is sent no further block at once.
FEW_BLOCKS = 1 << 20
# Different words or pairs of blocks that one range of hashes has.
RANGE = 1 << 20
HALF = np.uint64(32)
BLOCK = "doc binary, train binary, size binary, tokens binary, words binary"
ASKED = "pairs boolean, part bigint, block bigint, marks binary, n binary"
ANSWER = "pairs boolean, part bigint, block bigint, n binary, kinds array<bigint>"
SCORES = ("n_tokens", "n_known", "base_score", "score")
SCORED = "doc bigint, n_tokens bigint, n_known bigint, base_score double, score double, h bigint, n bigint"


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype(np.int64).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def _packed_hashes(ordered: np.ndarray) -> bytes:
    """The steps between hashes, first all their lowest bytes and so on: the highest are zero and compress well."""
    return np.diff(ordered, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked_hashes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def pairs(docs: DataFrame, text: str, key: str, train: Column) -> DataFrame:
    """The texts in blocks, which hold their word pairs.

    ``words`` are the hashes of a block's different words, and ``tokens`` the places of
    all its words in that list. ``doc`` (hash of key and text), ``train`` and ``size`` have
    an entry for each text. Every text begins with ``START``, which is not repeated, and
    ends with ``END``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts, BLOCK_SIZE):
                own = texts[part]
                hashes, starts = zip(*(word_hashes(own[p]) for p in in_chunks(own, HASHED)))
                size = np.concatenate([np.diff(s) for s in starts])
                tokens = np.insert(np.concatenate(hashes), np.cumsum(size), END)
                words, tokens = np.unique(np.r_[np.uint64(START), tokens], return_inverse=True)
                yield pd.DataFrame({
                    "doc": [batch["doc"].to_numpy(np.int64)[part].tobytes()],
                    "train": [batch["train"].to_numpy(bool)[part].tobytes()], "size": [(size + 1).tobytes()],
                    "tokens": [zlib.compress(tokens.astype(np.uint32).tobytes(), 1)], "words": [_packed_hashes(words)]})

    blocks = docs.select(
        F.xxhash64(F.col(key), whole_text(text)).alias("doc"), train.alias("train"),
        whole_text(text).alias("text")).mapInPandas(run, BLOCK)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks", BLOCK_SIZE)


class _Pairs:
    """The different word pairs of a block in the order of their hashes.

    ``h`` and ``w`` are places in the block's ``words``; ``word`` and ``pair`` tell
    the word and the pair at every place of the texts. ``n_word`` and ``n`` are the
    counts in all training texts, if the row has the answers.
    """

    def __init__(self, row: tuple) -> None:
        numbers = np.frombuffer(zlib.decompress(row.tokens), np.uint32)
        self.words = _unpacked_hashes(row.words)
        self.size = np.frombuffer(row.size, np.int64)
        self.starts = np.cumsum(self.size) - self.size
        self.word = numbers[1:]
        both = numbers[:-1].astype(np.int64)
        both[self.starts] = numbers[0]
        both *= len(self.words)
        both += self.word
        both, pair = np.unique(both, return_inverse=True)
        h, w = (x.astype(np.uint32) for x in np.divmod(both, len(self.words)))
        mark = mixed(mixed(self.words)[h] + self.words[w])
        order = np.argsort(mark)
        self.h, self.w, self.mark = h[order], w[order], mark[order]
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        self.pair = place[pair]
        if hasattr(row, "answers"):
            # Answers about words come before those about pairs.
            answers = np.concatenate([_unpacked(x) for x in row.answers])
            n, first = answers >> 1, answers & 1
            self.n_word, self.n = np.split(n, [len(self.words)])
            # Each word and pair is told by one block.
            self.own_words, self.own_pairs = (
                np.flatnonzero(x) for x in np.split((n > 0) & (first > 0), [len(self.words)]))


def _ask(parts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send each block's words and pairs to their range of hashes, with their counts in its training texts."""
    def asked(row: tuple) -> Iterator[pd.DataFrame]:
        found = _Pairs(row)
        train = np.repeat(np.frombuffer(row.train, bool), found.size)
        for pairs, mark, at in (False, found.words, found.word), (True, found.mark, found.pair):
            n = np.bincount(at[train], minlength=len(mark))
            part = ((mark >> HALF) * np.uint64(parts) >> HALF).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part)) + 1
            yield pd.DataFrame({
                "pairs": pairs, "part": part[np.r_[0, cuts]], "block": row.block,
                "marks": [_packed_hashes(x) for x in np.split(mark, cuts)], "n": [_packed(x) for x in np.split(n, cuts)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from asked(row)
    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of a range's words or pairs in all blocks, for each block in the order it asked.

    They are doubled, and one is added for the first block that asked. ``kinds`` has the
    sum of all counts, then how many there are of each count up to 6, and of larger ones.
    """
    mark = np.concatenate([_unpacked_hashes(x) for x in rows["marks"]])
    n = np.concatenate([_unpacked(x) for x in rows["n"]])
    _, first, place = np.unique(mark, return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, place, n)
    answer = 2 * total[place]
    answer[first] += 1
    kinds = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)
    kinds[0] = total.sum()
    cuts = np.cumsum(rows["marks"].map(len).to_numpy() // 8)[:-1]
    return pd.DataFrame({"pairs": rows["pairs"], "part": rows["part"], "block": rows["block"],
                         "n": [_packed(x) for x in np.split(answer, cuts)],
                         "kinds": [kinds, *[None] * (len(rows) - 1)]})


def discounts(seen: dict[int, int]) -> list[float]:
    """What counts 1 to 5 are worth; ``seen`` tells how many entries have each count up to 6.

    Where the Good-Turing estimate is out of order, as in small corpora, the
    same share of one is taken off each count.
    """
    n = [0, *(seen.get(r, 0) for r in range(1, RELIABLE + 2))]
    if all(n[1:]):
        over = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        worth = [r * ((r + 1) * n[r + 1] / (r * n[r]) - over) / (1 - over) if over < 1 else 0.0
                 for r in range(1, RELIABLE + 1)]
        if all(0 < x < r for r, x in enumerate(worth, 1)) and worth == sorted(worth):
            return worth
    less = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return [r - less for r in range(1, RELIABLE + 1)]


def _worth(count: np.ndarray, table: list[float]) -> np.ndarray:
    """What counts of at least 1 are worth after the discount."""
    return np.where(count > RELIABLE, count - TRIFLE, np.array(table)[np.clip(count, 1, RELIABLE) - 1])


def _each(blocks: DataFrame, run: Callable[[_Pairs, tuple], dict], schema: str) -> DataFrame:
    """The rows that ``run`` makes of every block."""
    def all_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(run(_Pairs(row), row))

    return blocks.mapInPandas(all_rows, schema)


@dataclass(frozen=True)
class Model:
    """``words``: w, count, p. ``pairs``: h, w, worth. ``backoff``: h, count, weight.

    ``blocks`` are all texts with the counts of their words and pairs. ``word_worth``
    and ``pair_worth`` tell what counts 1 to 5 are worth.
    """

    words: DataFrame
    pairs: DataFrame
    backoff: DataFrame
    blocks: DataFrame
    word_worth: list[float]
    pair_worth: list[float]
    tokens: int
    vocabulary: int
    texts: int
    unseen: float


def train(blocks: DataFrame) -> Model:
    """Learn from the texts of ``pairs`` that are marked for training."""
    size = blocks.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    # A word takes about two bytes in a block.
    answers = stored(blocks.mapInPandas(_ask(1 + size // (2 * RANGE)), ASKED).groupBy("pairs", "part").applyInPandas(
        _answer, ANSWER), "counts", FEW_BLOCKS)
    kinds = {r[0]: [n or 0 for n in r[1:]] for r in answers.groupBy("pairs").agg(
        *(F.sum(F.col("kinds")[i]) for i in range(RELIABLE + 3))).collect()}
    tokens, *seen = kinds.get(False, [0] * (RELIABLE + 3))
    vocabulary = sum(seen)
    word_worth, pair_worth = (discounts(dict(enumerate(k[1:-1], 1))) for k in (
        [tokens, *seen], kinds.get(True, [0] * (RELIABLE + 3))))
    less = sum(n * (r - word_worth[r - 1]) if r <= RELIABLE else n * TRIFLE for r, n in enumerate(seen, 1))
    # As many unseen words are expected as there are words seen once.
    unseen = less / tokens / max(seen[0], 1) if tokens else 1.0
    asked = answers.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pairs", "part", "n")))["n"].alias("answers"))
    # Few blocks for each task, as a task holds all of its own.
    known = blocks.drop("train").repartition(1 + size // BLOCK_SIZE, "block").join(asked, "block")

    def words(found: _Pairs, _: tuple) -> dict:
        n = found.n_word[found.own_words]
        return {"w": found.words[found.own_words].view(np.int64), "count": n, "p": _worth(n, word_worth) / tokens}

    def pairs(found: _Pairs, _: tuple) -> dict:
        at = found.own_pairs
        h, w = (found.words[x[at]].view(np.int64) for x in (found.h, found.w))
        return {"h": h, "w": w, "worth": _worth(found.n[at], pair_worth)}

    def sums(found: _Pairs, _: tuple) -> dict:
        at = found.own_pairs
        h, w = found.h[at], found.w[at]
        first = np.unique(h)
        values = found.n[at], _worth(found.n[at], pair_worth), _worth(found.n_word[w], word_worth) / tokens
        return {"h": found.words[first].view(np.int64)} | {
            name: np.bincount(h, v, len(found.words))[first] for name, v in zip(("n", "worth", "p"), values)}

    backoff = stored(_each(known, sums, "h bigint, n double, worth double, p double").groupBy("h").agg(
        F.sum("n").alias("count"), F.sum("worth").alias("worth"), F.sum("p").alias("p")).select(
        "h", F.col("count").cast("bigint").alias("count"),
        ((1 - F.col("worth") / F.col("count")) / (1 - F.col("p"))).alias("weight")), "backoff", FEW_BLOCKS)
    texts = backoff.where(F.col("h") == START).select("count").first()
    return Model(_each(known, words, "w bigint, count bigint, p double"),
                 _each(known, pairs, "h bigint, w bigint, worth double"), backoff, known, word_worth, pair_worth,
                 tokens, vocabulary, texts[0] if texts else 0, unseen)


def score(model: Model) -> DataFrame:
    """Per ``doc``: n_tokens, n_known, base_score and score (log10 probabilities).

    The probability of a seen pair is its worth divided by the count of its
    first word. That division is done where the first word is itself scored, so
    only unseen pairs look up the word before.
    """
    word_worth, pair_worth, unseen = model.word_worth, model.pair_worth, model.unseen
    tokens, one_more = max(model.tokens, 1), math.log10(model.tokens + model.vocabulary + 1)
    start = math.log10(model.texts) if model.texts else 0.0

    def run(found: _Pairs, row: tuple) -> dict:
        doc, n, count = np.frombuffer(row.doc, np.int64), found.n, found.n_word
        p = np.log10(np.where(count > 0, _worth(count, word_worth) / tokens, unseen))
        log_p = np.where(n > 0, np.log10(_worth(n, pair_worth)), p[found.w])
        as_first = np.where((count > 0) & (found.words != END), np.log10(np.maximum(count, 1)), 0.0)
        values = (found.size, np.add.reduceat((count > 0).astype(np.int64)[found.word], found.starts),
                  np.add.reduceat(np.log10(count + 1)[found.word], found.starts) - found.size * one_more,
                  np.add.reduceat(log_p[found.pair] - as_first[found.word], found.starts) - start)
        # Each text's own row, then its words before unseen ones, whose weight is still to be added.
        followed = (count > 0) | (found.words == START)
        missing = np.flatnonzero(((n == 0) & followed[found.h])[found.pair])
        text = np.repeat(np.arange(len(doc)), found.size)[missing]
        before, times = np.unique(text * len(found.words) + found.h[found.pair[missing]], return_counts=True)
        text, before = np.divmod(before, len(found.words))
        return {"doc": np.r_[doc, doc[text]], "h": np.r_[doc, found.words[before].view(np.int64)],
                "n": np.r_[np.zeros(len(doc), np.int64), times]} | {
            name: np.r_[v, np.zeros(len(text), v.dtype)] for name, v in zip(SCORES, values)}

    back = model.backoff.select("h", (F.log10("weight") + F.log10("count")).alias("back"))
    # A text that comes several times has as many rows of its own.
    rows = F.count_if(F.col("n") == 0)
    added = F.when(F.col("n") > 0, F.col("n") * F.coalesce("back", F.lit(0.0))).otherwise(F.col("score"))
    return _each(model.blocks, run, SCORED).join(back, "h", "left").groupBy("doc").agg(
        *((F.sum(c) / rows).cast("bigint").alias(c) for c in SCORES[:2]),
        (F.sum("base_score") / rows).alias("base_score"), (F.sum(added) / rows).alias("score"))


def score_documents(docs: DataFrame, train_on: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score all documents with a model of those for which ``train_on`` holds.

    Returns key, train, train_tokens, n_tokens, n_known, base_score and score. A
    null or empty text has one token, its end. ``base_score`` uses single words
    with one added to every count.
    """
    train_on = F.coalesce(train_on, F.lit(False))
    model = train(pairs(docs, text, key, train_on))
    scores = stored(score(model), "text-scores", FEW_BLOCKS)
    return docs.select(F.col(key).alias("key"), train_on.alias("train"),
                       F.xxhash64(F.col(key), whole_text(text)).alias("doc")).join(scores, "doc").select(
        "key", "train", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "n_tokens", "n_known",
        "base_score", "score")
