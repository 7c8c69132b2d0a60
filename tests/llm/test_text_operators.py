"""The text operators against brute force on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatecraft.llm import (
    decontaminate, host_rules, html_text, katz, line_templates, mixing, rule_ensemble, simhash, suffix_index, warc)
from gatecraft.llm.common import CLEAN_SHUFFLES, stored
from gatecraft.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id bigint, text string, source string, n_words int, id string"


def sentence(seed: int, words: int = 30) -> str:
    """Invented words that depend on ``seed`` alone."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:5] for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, repeated rows, nulls, an empty, a blank and a very long text.

    ``n_words`` and ``id`` clash with names that the operators use.
    """
    rows = [(i, sentence(i), f"s{i % 3}") for i in range(12)]
    rows += [(20, sentence(3), "s0"), (21, sentence(3) + " one more", None), (22, None, "s1"), (23, "", "s1"),
             (24, " \n\t ", None), (25, "w " * 50_000, "s2"), (5, sentence(5), "s2"), (5, sentence(5), "s2"),
             (None, sentence(40), "s0"), (26, "short é text", "s0")]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)


def test_host_rules(spark, docs):
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(range(12)) <= set(ids) and not {22, 23, 24, 25, 26} & set(ids)
    assert host_rules.keep_good_documents(docs.limit(0)).count() == 0
    text = "a b c d e f g h x a b c d e f g h i"
    row = spark.createDataFrame([(text,)], "text string").select(
        host_rules.measures("text")["counts"].alias("c")).first()["c"]
    windows = Counter(tuple(text.split()[i:i + 8]) for i in range(len(text.split()) - 7))
    assert row["n_repeat_words"] == sum(8 * n for n in windows.values() if n > 1) == 16


def test_line_templates_drop_boilerplate_but_not_copies(spark):
    rows = [(i, f"{sentence(i)} {sentence(i + 500)}\nPosted by user{i} in Sports today") for i in range(30)]
    rows += [(100 + i, f"{sentence(99)} {sentence(98)}\n{sentence(97)}") for i in range(30)]
    rows += [(200, None), (201, "")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = {r["doc"]["doc_id"]: r for r in line_templates.drop_template_lines(made).collect()}
    assert len(out) == len(rows)
    assert all(out[i]["n_dropped"] == 1 and "Posted" not in out[i]["kept_text"] for i in range(30))
    assert all(out[100 + i]["n_dropped"] == 0 for i in range(30))
    assert out[200]["kept_text"] == "" and line_templates.drop_template_lines(made.limit(0)).count() == 0


def test_line_templates_tell_copies_from_documents_with_own_text(spark):
    # Made-up chats, terms and articles.
    terms = "\n".join(f"Term {sentence(910 + i, 14)}" for i in range(8))
    article = [sentence(950 + i, 12) for i in range(20)]
    rows = [(i, f"{sentence(4000 + i, 4)}\nJoined the room again\n{sentence(5000 + i, 5)}") for i in range(20)]
    rows += [(100 + i, "\n".join([terms, *(sentence(6000 + 10 * i + j, 6) for j in range(5))])) for i in range(20)]
    # Copies of one article, each with one word changed.
    for i in range(300):
        changed = article[i % 20].split()
        changed[i % 12] = f"new{sentence(i, 1)}"
        rows.append((200 + i, "\n".join([*article[:i % 20], " ".join(changed), *article[i % 20 + 1:]])))
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    dropped = {r["doc"]["doc_id"]: r["n_dropped"] for r in line_templates.drop_template_lines(made).collect()}
    assert dropped == {i: 1 if i < 100 else 8 if i < 200 else 0 for i, _ in rows}


def test_line_templates_are_not_outvoted_by_copies_or_repeats(spark):
    # A made-up notice and footer.
    notice, footer = f"Licensed {sentence(900, 12)}", f"Read more {sentence(901, 4)}"
    rows = [(i, f"{sentence(i)}\n{notice}") for i in range(50)]
    rows += [(1000 + i, f"{sentence(0)}\n{notice}") for i in range(1000)]
    rows += [(3000 + i, "\n".join(f"{sentence(3000 + 10 * i + j, 9)}\n{footer}" for j in range(6))) for i in range(20)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    dropped = {r["doc"]["doc_id"]: r["n_dropped"] for r in line_templates.drop_template_lines(made).collect()}
    assert dropped == {i: 6 if i >= 3000 else 1 for i, _ in rows}


def test_simhash_groups_match_all_pairs(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [simhash.fingerprint(r["text"] or "") & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    ids = [r["doc_id"] for r in rows]
    expected = Counter(
        (i, min((ids[j] for j, h in enumerate(group) if h == g and ids[j] is not None), default=None))
        for i, g in zip(ids, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["key"], r["component_id"]) for r in found) == expected
    assert simhash.one_of_each_group(docs).count() == len(set(group))


def test_simhash_links_survive_crowded_anchors(spark):
    base = 0x1234_5678_9ABC_DEF0
    values = [base, *(base ^ 1 << i for i in range(40)), *(base ^ 7 << i for i in range(30)), base ^ 0xFFFF << 20]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint").distinct()
    for limit in (5, 1000):
        reached, links = {base}, simhash.links(prints, anchor_limit=limit).collect()
        for _ in values:
            reached |= {y for a, b in links for x, y in ((a, b), (b, a)) if x in reached}
        assert reached == set(values[:-1])


def test_decontamination(spark, docs):
    # A made-up benchmark; its second item is slightly reworded in the documents.
    items = [(1, sentence(700, 25) + ". " + sentence(701, 5)), (2, sentence(702, 30)), (3, None), (4, "")]
    reworded = " ".join(w if i % 6 else "other" for i, w in enumerate(sentence(702, 30).upper().split()))
    made = spark.createDataFrame(
        [(300, f"{sentence(1)} {items[0][1]}, {sentence(2)}"), (301, f"{sentence(8)} {reworded}")],
        "doc_id bigint, text string")
    all_docs = docs.select("doc_id", "text").union(made)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.leaks(all_docs, benchmark).collect()
    assert {(r["key"], r["item"]) for r in found} == {(300, 1), (301, 2)}
    assert decontaminate.clean_documents(all_docs, benchmark).count() == docs.count()
    assert decontaminate.clean_documents(all_docs, benchmark.limit(0)).count() == all_docs.count()


def test_decontamination_finds_items_of_any_length(spark, docs):
    # Made-up items, found word for word and with a third of their words replaced.
    items = [(n, sentence(8000 + n, n)) for n in (6, 8, 12, 20, 60, 200, 300)]
    reworded = {n: " ".join("other" if i % 3 == 1 else w for i, w in enumerate(t.split())) for n, t in items}
    rows = [(1000 + n, f"{sentence(1, 90)} {t} {sentence(2, 90)}") for n, t in items]
    rows += [(2000 + n, f"{sentence(3, 90)} {t} {sentence(4, 90)}") for n, t in reworded.items()]
    made = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = decontaminate.leaks(made, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r["key"], r["item"]) for r in found) == sorted((k + n, n) for k in (1000, 2000) for n, _ in items)


def test_mix_meets_targets(spark, docs):
    assert mixing.targets([10, 100, 100], [5, 2, 1], 210) == pytest.approx([30, 120, 60])
    made = spark.createDataFrame([(i, sentence(i, i % 40), f"s{i % 3}") for i in range(900)], "doc_id bigint, text string, source string")
    rows = mixing.mix(made).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in rows if r["doc"]["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert max(r["copies"] for r in own) <= 3
    again = {(r["doc"]["doc_id"], r["copies"]) for r in mixing.mix(made.repartition(5)).collect()}
    assert again == {(r["doc"]["doc_id"], r["copies"]) for r in rows}
    assert mixing.mix(docs).count() == docs.count() and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_main_text():
    model = html_text.train(labelled_pages())
    read = [html_text.blocks(p) for p in labelled_pages(seed=2)]
    right = [a == b.main for page in read for a, b in zip(model.labels(page), page)]
    assert sum(right) / len(right) > 0.98
    page = ("<nav><a href=x>Home</a></nav><article><h1>Head &amp;\n line</h1><p>One <b>bold</b> text.<p>Two."
            "<div class=advert>Buy it now.</div></article><div id='comments'><p>I like it a lot.</p></div>")
    assert html_text.main_text(page, model) == "Head & line\n\nOne bold text.\n\nTwo."
    assert html_text.main_text("", model) == ""
    article = "<h1>A headline here</h1><p>Some text with a few more words in it.</p><p>Two sentences. Both are plain.</p>"
    wanted = "A headline here\n\nSome text with a few more words in it.\n\nTwo sentences. Both are plain."
    for tag in ("form id=aspnetForm", "div class='has-sidebar'", "div class='page with-header'"):
        end = f"</{tag.split()[0]}>"
        bare = article.replace("<p>", "<br><br>").replace("</p>", "")
        assert html_text.main_text(f"<{tag}>{bare}{end}", model) == wanted.replace(".\n\n", ". ")
        for inner in (article, f"<div class=content>{article}</div>"):
            page = f"<{tag}><nav><a href=x>Home</a></nav>{inner}<footer><p>Copyright by us.</p></footer>{end}"
            assert html_text.main_text(page, model) == wanted


def test_archives_round_trip(spark):
    # The third page is made up to look like records of an archive.
    fake = "a WARC/1.0\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n" + "x" * 50
    pages = [(1, "u", "é" * 600), (2, None, "é" * 600), (3, "u\r\nv", fake), (4, "u", None), (5, "u", "tail"),
             (None, "u", "no key")]
    folder = tempfile.mkdtemp(prefix="gatecraft-warc-") + "/a"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), folder)
    found = {r["id"] and int(r["id"]): r for r in warc.read_archives(spark, folder).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == hashlib.sha1(data).hexdigest()
    assert found[1]["record_type"] == "revisit" and found[1]["refers_to"] == "2"
    plain = tempfile.mkdtemp(prefix="gatecraft-warc-") + "/a"
    warc.write_archives(spark.createDataFrame([(1, "u", "a"), (None, "u", "b")], "page_id bigint, url string, html string"), plain)
    assert {r["id"] for r in warc.read_archives(spark, plain).collect()} == {"1", None}


def test_rule_ensemble_separates_made_up_junk(spark):
    rows = [(i, sentence(i) if i % 3 else "### buy $$$ " * 9, int(bool(i % 3))) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    rules, start = rule_ensemble.train(made.where("doc_id < 200"))
    scored = rule_ensemble.score(made.where("doc_id >= 200"), rules, start).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc"]["label"]) for r in scored)
    assert rule_ensemble.train(made.limit(0)) == ([], 0.0)


def test_katz_probabilities_sum_to_one(spark):
    texts = ["a b a c a b", "b a b d", "c a a b c d e f", "a b", "g a"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = katz.train(katz.pairs(made, "text", "doc_id", F.lit(True)))
    words = {r["w"]: r for r in model.words.collect()}
    seen = {(r["h"], r["w"]): r["worth"] for r in model.pairs.collect()}
    unknown = sum(r["count"] == 1 for r in words.values())
    assert sum(r["p"] for r in words.values()) + unknown * model.unseen == pytest.approx(1)
    for h in model.backoff.collect():
        total = h["weight"] * unknown * model.unseen + sum(
            seen[h["h"], w] / h["count"] if (h["h"], w) in seen else h["weight"] * r["p"] for w, r in words.items())
        assert total == pytest.approx(1)
    scored = katz.score_documents(made, F.col("doc_id") < 4).collect()
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in scored) and len(scored) == 5


def test_word_pairs_are_kept_in_blocks_of_texts(spark):
    rows = [(i, f"{sentence(i)} {sentence(i % 7)}") for i in range(300)] + [(300, None), (301, "")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    # A row for each pair would be 18,000 of them to shuffle.
    assert katz.pairs(made.coalesce(1), "text", "doc_id", F.lit(True)).count() == 1
    one, many = ({r["key"]: r for r in katz.score_documents(part, F.col("doc_id") % 3 > 0).collect()}
                 for part in (made.coalesce(1), made.repartition(5)))
    assert len(one) == len(many) == len(rows)
    for key, row in one.items():
        assert row["n_tokens"] == many[key]["n_tokens"] and row["n_known"] == many[key]["n_known"]
        assert row["score"] == pytest.approx(many[key]["score"])


def test_asking_for_counts_takes_little_memory():
    words, n = np.sort(np.random.default_rng(1).integers(3, 1 << 63, 20_000).astype(np.uint64)), 200_000
    tokens = np.r_[0, np.random.default_rng(2).integers(0, len(words), n)].astype(np.uint32)
    blocks = pd.DataFrame([{
        "block": i, "train": b"\1", "size": np.array([n]).tobytes(), "tokens": zlib.compress(tokens.tobytes(), 1),
        "words": katz._packed_hashes(words)} for i in range(3)])
    tracemalloc.start()
    counts = [sum(np.frombuffer(zlib.decompress(x), np.int64).sum() for x in asked["n"])
              for asked in katz._ask(4)([blocks])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == [n] * 6
    # A block before is let go before the next is read; with both, a word took 170 bytes.
    assert peak < 100 * n


def test_stored_tables_leave_no_shuffle_files(spark):
    def kept():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in (b.name() for b in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            disk.getAllBlocks())) if f.startswith("shuffle_")}

    before = kept()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert stored(counts, "counts").count() == 7
    # The count of the stored table has a small shuffle of its own.
    assert len({f.split("_")[1] for f in kept() - before}) <= 1
    assert all(spark.conf.get(name, None) is None for name in CLEAN_SHUFFLES)


def test_repeated_passages_match_brute_force(spark, docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    rows += [(400, "ü" * 80 + sentence(2)[20:130]), (401, "ü" * 70), (402, sentence(2)[:60] + "--" + sentence(4)[7:90])]
    # One passage between different neighbours, and long texts of one character.
    rows += [(410 + i, f"{sentence(60 + i)} {sentence(3)[40:150]} {sentence(90 + i)}") for i in range(12)]
    rows += [(430, "z" * 30_000), (431, sentence(7) + "z" * 20_000 + sentence(8))]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    for batches, hot in (1, 100_000), (5, 100_000), (3, 4):
        out = {r["key"]: r for r in suffix_index.remove_repeats(made, batches=batches, hot=hot).collect()}
        assert len(out) == len(set(k for k, _ in rows))
        for key, text in rows:
            data = (text or "").encode()
            earlier = {d[i:i + 50] for k, t in rows if k is not None and (key is None or k < key)
                       for d in [(t or "").encode()] for i in range(len(d) - 49)}
            gone = {i + j for i in range(len(data) - 49) if data[i:i + 50] in earlier for j in range(50)}
            assert out[key]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
            assert (out[key]["n_removed"], out[key]["n_spans"]) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_answers_about_passages_take_little_memory():
    # Marks made up for this test: two documents in each pair share one.
    n = 100_000
    ids = np.arange(2 * n)
    asked = pa.table({"part": [0], "id": [ids.tobytes()], "doc": [ids.tobytes()],
                      "n": [np.ones(2 * n, np.uint32).tobytes()],
                      "marks": [np.repeat(np.arange(n, dtype=np.uint64) << np.uint64(32), 2).tobytes()],
                      "spans": pa.array([None], pa.binary())})
    tracemalloc.start()
    answer = suffix_index._answer(asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answer["id"].to_pylist() == list(range(1, 2 * n, 2))
    assert answer["covered"][3].as_py() == (3 << 32).to_bytes(8, "little")
    assert peak < 150 * 2 * n


def test_ranges_of_passages_have_equal_sizes():
    texts = pd.DataFrame({"doc": range(40), "id": range(40), "text": [sentence(i, 400) for i in range(40)]})
    chunks = pd.concat(suffix_index._in_chunks([texts])).assign(chunk=7)
    asked = pd.concat(suffix_index._ask(20)([chunks]))
    assert len(chunks) == 1 and sorted(asked["part"]) == list(range(20))
    # Chosen places have small hashes; ranges of these alone would put most places in the first.
    sizes = asked["marks"].map(len)
    assert sizes.max() < 1.5 * sizes.mean()


def test_repeated_passages_keep_short_and_empty_texts(spark):
    made = spark.createDataFrame([(1, "short"), (2, None), (2, ""), (None, "x")], "doc_id bigint, text string")
    out = [tuple(r) for r in suffix_index.remove_repeats(made).collect()]
    assert sorted(out, key=str) == sorted(
        [(1, b"short", 5, 0, 0), (2, b"", 0, 0, 0), (2, b"", 0, 0, 0), (None, b"x", 1, 0, 0)], key=str)
    assert suffix_index.remove_repeats(made.limit(0)).count() == 0


def test_words_are_split_at_plain_blanks_only(spark):
    text = "a b c\x0bd\x1ce\n"
    row = spark.createDataFrame([(text,)], "text string").select(host_rules.words("text").alias("w")).first()
    assert row["w"] == re.findall(r"[^\x20\x09-\x0D]+", text)
