"""Importing folders of raw measurement CSV files, however large the files are.

Spark reads a large file in pieces, each by another task, and no task knows how
many lines come before its piece. So the files are read and parsed once, with
every line numbered within its piece. The line counts of the pieces then give
the number of each piece's first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatecraft.joins import MAX_SENT_ROWS, small_side
from gatecraft.session import temporary_dir
from gatecraft.sources.lines import EXPORT_POSITIONS, classify_export_lines, field

READING_TYPES = {"sample": "string", "fsc_a": "bigint", "ssc_a": "bigint",
                 "sca1": "double", "cd11b": "double", "ly6c": "double"}


def parse_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all files below ``folder``, parsed, with its piece.

    ``file`` and ``piece_start`` name the piece; ``place`` rises line by line in it.
    Lines end at LF, CR or CR LF. Accepted lines have the typed reading,
    rejected ones their ``reason`` and ``line``.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("start")).alias("piece"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    accepted = F.col("kind") == "accepted"
    below_root = F.url_decode(F.replace(F.regexp_replace("piece.file", r"^[^/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return classify_export_lines(lines, "piece").select(
        F.substring(below_root, F.lit(len(root) + 1), F.length(below_root)).alias("file"),
        F.col("piece.start").alias("piece_start"), F.col("line_no").alias("place"), "kind", "reason",
        *(F.when(accepted, field("fields", EXPORT_POSITIONS[name])).cast(kind).alias(name)
          for name, kind in READING_TYPES.items()),
        F.when(F.col("kind") == "rejected", F.col("text")).alias("line"))


def number_lines(parsed: DataFrame, max_sent_pieces: int = MAX_SENT_ROWS) -> DataFrame:
    """``parsed``, a stored table, with ``line_no``: each line's place in its file, from 1."""
    piece = ["file", "piece_start"]
    before = Window.partitionBy("file").orderBy("piece_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = parsed.groupBy(*piece).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_lines")).select(
        *piece, (F.coalesce(F.sum("n_lines").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return parsed.join(small_side(pieces, max_sent_pieces), piece).withColumn("line_no", F.col("place") + F.col("shift"))


def import_measurements(spark: SparkSession, folder: str, readings: str, quarantine: str,
                        max_sent_pieces: int = MAX_SENT_ROWS) -> DataFrame:
    """Import all measurement files below ``folder`` into the Parquet table ``readings``.

    ``export_file`` is the file's path below the folder, with a slash in front.
    ``line_no`` counts every line of the file from 1, also blank lines and
    headers, which are skipped. Lines that are no reading go to the table
    ``quarantine`` with their file, line number and reason. An earlier import in
    the same places is replaced. Returns the readings.
    """
    with temporary_dir(spark, "parsed-files") as parsed:
        lines = parse_pieces(spark, folder)
        lines.write.parquet(parsed)
        numbered = number_lines(spark.read.schema(lines.schema).parquet(parsed), max_sent_pieces)
        key = [F.col("file").alias("export_file"), "line_no"]
        numbered.where("kind = 'rejected'").select(*key, "reason", "line").write.mode("overwrite").parquet(quarantine)
        numbered.where("kind = 'accepted'").select(*key, *READING_TYPES).write.mode("overwrite").parquet(readings)
    return spark.read.parquet(readings)
