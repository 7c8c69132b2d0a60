"""Quality rules whose tolerance depends on the host a document comes from.

Each document is measured and held against a few rules. Hosts whose documents
fail often are judged more strictly. A host with few documents has an
unreliable failure rate, so rates are shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import BLANK_RUN, let, stored, whole_text, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Tolerance:
    """The highest shares a document may reach, for one kind of host."""

    symbols_per_word: float
    capitals_per_char: float
    duplicate_lines: float


TRUSTED = Tolerance(symbols_per_word=0.3, capitals_per_char=0.5, duplicate_lines=0.5)
SUSPECT = Tolerance(symbols_per_word=0.1, capitals_per_char=0.3, duplicate_lines=0.3)


def repeated_window_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(tagged, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct(
                (a["n"] + p + width - F.greatest(p, a["end"])).alias("n"), (p + width).alias("end")),
            lambda a: a["n"])

    def of_words(hashed: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashed) - width + 1),
                              lambda i: F.xxhash64(F.slice(hashed, i, width)))
        return F.when(F.size(hashed) <= width, F.lit(0)).otherwise(let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), of_words).cast("bigint")


def measures(text: str | Column) -> dict[str, Column]:
    """The statistics that the rules use. A null text has no words."""
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "counts": let(words(body), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"))),
        "word_chars": F.char_length(F.regexp_replace(body, BLANK_RUN, "")).cast("bigint"),
        "n_symbols": F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_capitals": F.char_length(F.regexp_replace(body, r"[^A-Z]+", "")).cast("bigint"),
        "line_counts": let(lines, lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))),
    }


def _fails(limits: Tolerance) -> Column:
    return (
        (F.col("n_symbols") > limits.symbols_per_word * F.col("n_words"))
        | (F.col("n_capitals") > limits.capitals_per_char * F.col("word_chars"))
        | (F.col("n_dup_lines") > limits.duplicate_lines * F.col("n_lines"))
    )


def beta_prior(rates: DataFrame) -> tuple[float, float]:
    """The beta distribution with the mean and variance of the hosts' failure rates.

    ``rates`` has one row per host with ``n`` and ``failed``. Sampling noise is
    taken off the variance. Without hosts the prior is uniform.
    """
    row = rates.select(
        F.count("*").alias("hosts"),
        F.avg(F.col("failed") / F.col("n")).alias("mean"),
        F.var_pop(F.col("failed") / F.col("n")).alias("variance"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    if not row["hosts"]:
        return 1.0, 1.0
    mean = min(max(row["mean"], 0.001), 0.999)
    spread = mean * (1 - mean)
    variance = min(max(row["variance"] - spread * row["noise"], spread / 1000), spread / 2)
    weight = spread / variance - 1
    return mean * weight, (1 - mean) * weight


def judge(docs: DataFrame, text: str = "text", host: str = "source",
          max_host_rate: float = 0.3) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns a struct column ``doc`` with the row as it came, the measures,
    ``base_failed``, ``host_rate`` (the host's shrunk failure rate) and
    ``kept``. A host is suspect if its rate is above ``max_host_rate``; its
    documents must then meet the ``SUSPECT`` tolerance instead of ``TRUSTED``.
    Documents without a host form one host of their own. A null, empty or very
    short text fails. Repeated rows are judged alike.
    """
    measured = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col(host).isNull().alias("no_host"),
        *(c.alias(name) for name, c in measures(F.col(text)).items()),
    ).select("doc", "host", "no_host", "counts.*", "word_chars", "n_symbols", "n_capitals",
             "line_counts.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed", F.col("base_failed") | _fails(TRUSTED)), "host-rules")
    hosts = measured.groupBy("host", "no_host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("failed"))
    hosts = stored(hosts, "host-rates")
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("host", "no_host", (
        (F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))
    kept = ~F.when(F.col("host_rate") > max_host_rate, F.col("failed") | _fails(SUSPECT)).otherwise(
        F.col("failed"))
    return measured.join(rates, ["host", "no_host"]).withColumn("kept", kept).drop(
        "host", "no_host", "failed")


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs, text, host).where("kept").select("doc.*")
