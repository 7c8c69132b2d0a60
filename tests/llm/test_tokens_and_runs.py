"""Token counts, aligned tokens and periodic runs against plain versions, on small invented rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from gatecraft.llm import periodic_runs, token_alignment, token_counts

SCHEMA = "doc_id bigint, text string, key string, runs int, pairs int"
# Made-up texts: blanks, special tokens as plain text, rare characters, a long word and repeats.
TEXTS = [
    None, "", " ", "  two  spaces ", "\n\n line\r\n\tends\n", "</s> <s><|endoftext|> <unk> <0x41>", "é漢字😀\x00 ÀÀ",
    "a ▁ b▁▁", "x" * 20_000, "don't 12345 re-read it's ...", "one two three four " * 9, "one two three four " * 9,
    "same " * 3000, " " * 70 + "end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, 2) for i, t in enumerate(TEXTS)] + [(None, "no key here", "", 1, 2), (4, TEXTS[4], "", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(pieces):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces)


def test_token_counts_equal_the_library(docs, pieces, library):
    found = docs.select("text", token_counts.token_count("text", pieces).alias("n")).collect()
    assert len(found) == len(TEXTS) + 2
    assert all(r["n"] == len(library.encode(r["text"] or "")) for r in found)
    assert docs.limit(0).select(token_counts.token_count("text", pieces)).count() == 0


def test_token_counts_of_random_texts(pieces, library):
    counter, draw = token_counts.MergeCounter(open(pieces, "rb").read()), random.Random(1)
    parts = [*"aeth \n▁ 1é漢.'\t", "  ", "the", " the", "ing"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        assert counter.count(text) == len(library.encode(text))


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                runs.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def test_runs_of_random_words():
    draw = random.Random(2)
    for turn in range(1500):
        n = draw.randint(0, 90 if turn % 10 else 400)
        words = [draw.randrange(draw.choice([1, 2, 3, 20])) for _ in range(n)]
        for _ in range(draw.randint(0, 3) if n else 0):
            start = draw.randrange(n)
            period = draw.randint(1, max(1, (n - start) // 2))
            for i in range(start + period, draw.randint(start, n)):
                words[i] = words[i - period]
        least, first = draw.choice([12, 4, 7]), {}
        codes = np.array([first.setdefault(w, i) for i, w in enumerate(words)], np.int64)
        assert [tuple(r) for r in periodic_runs.find_runs(codes, least).tolist()] == plain_runs(words, least)


def test_runs_of_documents(docs):
    found = periodic_runs.periodic_runs(docs).collect()
    assert Counter(r["key"] for r in found) == Counter(r["doc_id"] for r in docs.collect())
    texts = dict(enumerate(TEXTS)) | {None: "no key here"}
    for r in found:
        words = (texts[r["key"]] or "").encode().split()
        runs = [(x["start"], x["length"], x["period"]) for x in r["runs"]]
        if len(words) < 1000:
            assert runs == plain_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["n_words"] == len(words)
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert {r["key"]: r["collapsed"] for r in found}[12] == "same"
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_gallop_equals_a_plain_search():
    draw = np.random.default_rng(3)
    for size in (1, 2, 50, 3000):
        among = np.unique(draw.integers(0, 5 * size, size))
        values = np.unique(draw.integers(0, among[-1] + 1, size))
        for guess in (np.zeros(len(values), int), draw.integers(0, len(among), len(values))):
            assert (token_alignment.gallop(values, among, guess) == np.searchsorted(among, values)).all()


def test_aligned_tokens(spark, docs, pieces, library):
    from tokenizers import Tokenizer

    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(byte_level)
    tokenizer.encode_special_tokens = True
    vocabulary = token_alignment.ByteLevelVocabulary(open(byte_level, "rb").read())
    second = token_alignment.PieceVocabulary(open(pieces, "rb").read())
    expected, counts = {}, Counter()
    for r in docs.collect():
        text, links, groups = r["text"] or "", [], []
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = library.encode(text)
        ends = [np.cumsum([len(v.pieces[i]) for i in ids]).tolist() for v, ids in ((vocabulary, a), (second, b))]
        # The character that stands for a space can't be told from one afterwards.
        if text and "▁" not in text:
            both = sorted(set(ends[0]) & set(ends[1]))
            for start, end in zip([0, *both], both):
                groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if start < e <= end)
                                       for ids, own in zip((a, b), ends)))
            i = j = 0
            while i < len(a) and j < len(b):
                links.append((a[i], b[j]))
                i, j = i + (ends[0][i] <= ends[1][j]), j + (ends[1][j] <= ends[0][i])
        else:
            a = b = []
        counts.update(links)
        expected[r["doc_id"]] = [len(a), len(b), len(groups), ";".join(groups), links]
    highest = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    aligned = token_alignment.align(docs, byte_level, pieces)
    for at_once in (7, 1_000_000):
        rated = token_alignment.rate_links(aligned, pieces, at_once if at_once > 7 else max(7, len(counts) // 3)).collect()
        assert len(rated) == len(TEXTS) + 2
        for r in rated:
            *plain, links = expected[r["key"]]
            assert [r["n_a"], r["n_b"], r["n_groups"], r["groups"]] == plain
            assert r["n_links"] == len(links) and r["count_sum"] == sum(counts[p] for p in links)
            assert r["n_best"] == sum(counts[p] == highest[p[1]] for p in links)
    assert token_alignment.rate_links(token_alignment.align(docs.limit(0), byte_level, pieces), pieces).count() == 0
