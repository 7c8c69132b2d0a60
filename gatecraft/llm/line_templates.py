"""Drop boilerplate lines by the templates that they follow.

Lines are sorted into a tree of fixed depth: first by their number of words,
then by their leading words. Within a leaf, a word that many lines have at the
same place belongs to a template; the others are variable fields. Lines whose
template recurs in enough unrelated documents are dropped.

Copies of one document repeat all of its lines. They are no sign of
boilerplate, so documents count as related if they share their characteristic
run of words. It is taken from the rarest part of a document: from its own text
if it has some, and from the copied text if it is a copy, slightly changed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import BLANK_RUN, BLANKS, let, stored, whole_text

LEADING_WORDS = 3
MIN_DOCUMENTS = 10
MIN_FIXED = 0.6
FIELD = "<*>"
# Runs of four words that do not end a line.
RUN = r"(?<![^\x20\x09-\x0D])((?:[^\x20\x09-\x0D]++[\x20\x09\x0B-\x0D]++){4})"
HAS_WORDS = r"[^\x20\x09-\x0D]"
SAMPLED_RUNS = 48
# Changed words make up to this share of a copy's runs rare.
CHANGED = 0.125


def _lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Each line that has words: document, place, trimmed line and leaf.

    Every step names what the next one uses more than once, so that Spark
    computes it once. Numbers are always variable fields.
    """
    body = whole_text(text)
    lines = docs.select(
        F.xxhash64(F.col(key), body).alias("doc"), F.regexp_replace(body, "[0-9]+", "0").alias("body")
    ).select("doc", F.posexplode(F.split("body", "\n")).alias("place", "line"))
    return (
        lines.select("doc", "place", F.btrim("line", F.lit(BLANKS)).alias("line")).where("line != ''")
        .select("doc", "place", "line", F.split("line", BLANK_RUN).alias("words"))
        .select("doc", "place", "line", F.xxhash64(
            F.size("words"), F.slice("words", 1, LEADING_WORDS)).alias("leaf")))


def _origins(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Each document that has words, once, with its ``origin``, which related documents share.

    The runs with the smallest hashes stand for the whole text. They are sorted
    by the magnitude of their number of documents. Past the few that changed
    words have made rare, the smallest hash of the next magnitude is the origin.
    """
    body = whole_text(text)
    runs = F.filter(F.split(F.regexp_replace(body, RUN, "$1\n"), "\n"), lambda x: x.rlike(HAS_WORDS))
    hashes = F.array_distinct(F.transform(runs, lambda x: F.xxhash64(F.btrim(x, F.lit(BLANKS)))))
    sample = stored(docs.select(
        F.xxhash64(F.col(key), body).alias("doc"),
        F.slice(F.sort_array(hashes), 1, SAMPLED_RUNS).alias("runs")), "word-runs").select(
            "doc", F.explode("runs").alias("run"))
    common = stored(sample.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select(
        "run", F.floor(F.log2("n")).cast("int").alias("magnitude")), "common-runs")
    ranked = sample.join(common.hint("merge"), "run", "left").groupBy("doc").agg(F.sort_array(F.collect_set(
        F.struct(F.coalesce("magnitude", F.lit(0)).alias("magnitude"), "run"))).alias("runs"))
    usual = F.get("runs", F.floor(F.size("runs") * CHANGED).cast("int"))["magnitude"]
    first = let(usual, lambda m: F.get(F.filter("runs", lambda x: x["magnitude"] == m), F.lit(0)))
    return stored(ranked.select("doc", first["run"].alias("origin")), "origins")


def _recurring(rows: DataFrame, *by: str, source: str = "origin", min_documents: int) -> DataFrame:
    """Values of ``by`` that come from at least ``min_documents`` different values of ``source``."""
    return rows.select(*by, source).distinct().groupBy(*by).agg(F.count("*").alias("n")).where(
        F.col("n") >= min_documents).select(*by)


def template_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop: ``doc`` (hash of key and text), ``place`` and ``template``.

    A template counts if it has at least ``min_documents`` unrelated origins,
    however often copies or a document itself repeat it, and if at least 60% of
    its words are fixed.
    """
    lines = _lines(docs, text, key)
    leaves = stored(_recurring(lines, "leaf", source="doc", min_documents=min_documents), "leaves")
    origins = _origins(docs, text, key)
    shared = lines.join(leaves, "leaf", "left_semi").join(origins.hint("merge"), "doc").select(
        "doc", "place", "origin", "leaf", F.posexplode(F.split("line", BLANK_RUN)).alias("at", "word"))
    shared = stored(shared, "leaf-words")
    fixed = stored(_recurring(shared, "leaf", "at", "word", min_documents=min_documents)
                   .select("leaf", "at", "word", F.lit(True).alias("fixed")), "fixed-words")
    token = F.struct("at", F.when(F.col("fixed"), F.col("word")).otherwise(FIELD).alias("word"))
    templates = stored(
        shared.join(fixed, ["leaf", "at", "word"], "left")
        .groupBy("doc", "place", "leaf").agg(
            F.first("origin").alias("origin"), F.sort_array(F.collect_set(token)).alias("words"))
        .withColumn("words", F.col("words.word"))
        .where(F.size(F.array_remove("words", FIELD)) >= MIN_FIXED * F.size("words"))
        .select("doc", "place", "origin", F.array_join("words", " ").alias("template")), "templates")
    known = stored(_recurring(templates, "template", min_documents=min_documents), "boilerplate")
    return templates.join(known, "template", "left_semi").select("doc", "place", "template")


def drop_template_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without their boilerplate lines.

    Returns ``doc`` (the row as it came), ``kept_text``, ``n_lines`` and
    ``n_dropped``. Every row stays, also one that loses all lines; a null text
    becomes empty. Blank lines stay.
    """
    body = whole_text(text)
    dropped = template_lines(docs, text, key, min_documents).groupBy("doc").agg(
        F.collect_set("place").alias("places")).withColumnRenamed("doc", "id")
    places = F.coalesce("places", F.array().cast("array<int>"))
    kept = F.filter(F.split("body", "\n"), lambda x, i: ~F.array_contains("places", i))
    return (
        docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(key), body).alias("id"), body.alias("body"))
        # The table of dropped lines grows with the documents, so it is never broadcast.
        .join(stored(dropped, "dropped-lines").hint("merge"), "id", "left")
        .select("doc", places.alias("places"), F.when(F.col("places").isNull(), F.col("body")).otherwise(
            F.array_join(kept, "\n")).alias("kept_text"), F.size(F.split("body", "\n")).alias("n_lines"))
        .select("doc", "kept_text", "n_lines", F.size("places").alias("n_dropped")))
