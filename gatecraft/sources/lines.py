"""Parsers for raw delimited text held as lines.

Each parser takes a DataFrame of lines ``(<file column>, line_no, line)``,
such as the rows of an ingested CSV file, and classifies every line as blank,
header, accepted or rejected. Accepted lines become typed rows; rejected lines
go to a quarantine table with their file, line number and the reason. The
work is a single narrow projection, so it runs in parallel over any number
of files and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.functions.text import (
    field,
    field_count,
    is_finite_number,
    is_signed_integer,
    split_fields,
    strip_text,
)

# Fields of a sample-sheet line, in file order.
SHEET_FIELDS = ("sample", "date", "experiment", "day", "subject", "kind", "instrument", "researchers")
# First field of a sample-sheet header line.
SHEET_HEADER_TOKEN = "sample"
# Field 1 of a measurement header line.
EXPORT_HEADER_TOKEN = "FSC-A"
# Byte-order mark that some sheet files start with.
BOM = "\ufeff"

# 0-based positions of the used measurement fields.
EXPORT_POSITIONS = {"sample": 0, "fsc_a": 1, "ssc_a": 2, "sca1": 6, "cd11b": 7, "ly6c": 11}
# A measurement line must reach the last used marker field.
EXPORT_MIN_FIELDS = 12
# The ranking reads only the sample and the two scatter fields.
SCATTER_MIN_FIELDS = 3


# ---------------------------------------------------------------- sample sheets

def classify_sheet_lines(lines: DataFrame, file_col: str = "sheet_file") -> DataFrame:
    """Add ``text``, ``fields``, ``n_fields`` and ``kind`` to raw sheet lines.

    ``kind`` is ``blank``, ``header``, ``accepted`` (exactly 8 comma-separated
    fields) or ``rejected``. Quote characters have no special meaning.
    """
    stripped = strip_text(F.regexp_replace(strip_text("line"), "^" + BOM, ""))
    with_text = lines.select(file_col, "line_no", stripped.alias("text"))
    with_fields = with_text.withColumn("fields", split_fields("text", ","))
    n = field_count("fields")
    kind = (
        F.when(F.col("text") == "", "blank")
        .when(field("fields", 0) == SHEET_HEADER_TOKEN, "header")
        .when(n == len(SHEET_FIELDS), "accepted")
        .otherwise("rejected")
    )
    return with_fields.withColumn("n_fields", n).withColumn("kind", kind)


def scan_experiments(lines: DataFrame, file_col: str = "sheet_file") -> DataFrame:
    """Accepted sheet lines as 8 text columns, keyed by file and line number."""
    c = classify_sheet_lines(lines, file_col)
    return c.where(F.col("kind") == "accepted").select(
        file_col,
        "line_no",
        *[field("fields", i).alias(name) for i, name in enumerate(SHEET_FIELDS)],
    )


def quarantine_sheet_lines(lines: DataFrame, file_col: str = "sheet_file") -> DataFrame:
    """Rejected sheet lines with their field count and stripped text."""
    c = classify_sheet_lines(lines, file_col)
    return c.where(F.col("kind") == "rejected").select(
        file_col, "line_no", "n_fields", F.col("text").alias("line")
    )


# ------------------------------------------------------------ measurement files

def classify_export_lines(
    lines: DataFrame,
    file_col: str = "export_file",
    min_fields: int = EXPORT_MIN_FIELDS,
    markers: bool = True,
) -> DataFrame:
    """Add ``fields``, ``kind`` and ``reason`` to raw measurement lines.

    A header has field 1 exactly ``FSC-A`` and may occur anywhere in a file.
    A data line is rejected with the first failing reason: ``short`` (fewer
    than ``min_fields`` fields), ``scatter`` (field 1 or 2 is not an
    optionally signed integer) or, when ``markers`` is set, ``marker``
    (field 6, 7 or 11 is not a finite number).
    """
    text = strip_text("line")
    c = lines.select(file_col, "line_no", text.alias("text")).withColumn(
        "fields", split_fields("text", ",")
    )
    n = field_count("fields")
    scatter_ok = is_signed_integer(field("fields", 1)) & is_signed_integer(field("fields", 2))
    marker_ok = F.lit(True)
    if markers:
        marker_ok = (
            is_finite_number(field("fields", 6))
            & is_finite_number(field("fields", 7))
            & is_finite_number(field("fields", 11))
        )
    reason = (
        F.when(n < min_fields, "short")
        .when(~scatter_ok, "scatter")
        .when(~marker_ok, "marker")
    )
    kind = (
        F.when(F.col("text") == "", "blank")
        .when(F.coalesce(field("fields", 1) == EXPORT_HEADER_TOKEN, F.lit(False)), "header")
        .when(reason.isNull(), "accepted")
        .otherwise("rejected")
    )
    return c.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == "rejected", reason)
    )


def _typed_reading_columns(markers: bool) -> list:
    cols = [
        field("fields", EXPORT_POSITIONS["sample"]).alias("sample"),
        field("fields", EXPORT_POSITIONS["fsc_a"]).cast("bigint").alias("fsc_a"),
        field("fields", EXPORT_POSITIONS["ssc_a"]).cast("bigint").alias("ssc_a"),
    ]
    if markers:
        cols += [
            field("fields", EXPORT_POSITIONS[name]).cast("double").alias(name)
            for name in ("sca1", "cd11b", "ly6c")
        ]
    return cols


def scan_measurements(lines: DataFrame, file_col: str = "export_file") -> DataFrame:
    """Accepted measurement lines as typed readings; no range gate applied."""
    c = classify_export_lines(lines, file_col)
    return c.where(F.col("kind") == "accepted").select(
        file_col, "line_no", *_typed_reading_columns(markers=True)
    )


def scan_scatter(lines: DataFrame, file_col: str = "export_file") -> DataFrame:
    """Lines that carry a sample and two integer scatter fields (markers unchecked)."""
    c = classify_export_lines(lines, file_col, min_fields=SCATTER_MIN_FIELDS, markers=False)
    return c.where(F.col("kind") == "accepted").select(
        file_col, "line_no", *_typed_reading_columns(markers=False)
    )


def quarantine_export_lines(
    lines: DataFrame,
    file_col: str = "export_file",
    min_fields: int = EXPORT_MIN_FIELDS,
    markers: bool = True,
) -> DataFrame:
    c = classify_export_lines(lines, file_col, min_fields=min_fields, markers=markers)
    return c.where(F.col("kind") == "rejected").select(
        file_col, "line_no", "reason", F.col("text").alias("line")
    )


# ------------------------------------------------------------- cluster tables

def scan_cluster_table(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Parse tab-separated cluster tables: cluster_id, size, ly6c, cd11b, sca1.

    ``set_id`` is the name of the folder holding the file. Blank lines are
    skipped. A line with other than five fields, or a field that does not
    parse, fails the job: a saved model that cannot be read must not be
    half-used.
    """
    text = strip_text("line")
    c = (
        lines.select(path_col, "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("fields", split_fields("text", "\t"))
    )
    ok = (
        (field_count("fields") == 5)
        & is_signed_integer(field("fields", 0))
        & is_signed_integer(field("fields", 1))
        & is_finite_number(field("fields", 2))
        & is_finite_number(field("fields", 3))
        & is_finite_number(field("fields", 4))
    )
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed cluster table line "),
                F.col(path_col),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(": "),
                F.col("text"),
            )
        )
    )
    set_id = F.regexp_extract(F.col(path_col), r"([^/]+)/[^/]+$", 1)
    return c.where(checked).select(
        set_id.alias("set_id"),
        field("fields", 0).cast("int").alias("cluster_id"),
        field("fields", 1).cast("bigint").alias("size"),
        field("fields", 2).cast("double").alias("ly6c"),
        field("fields", 3).cast("double").alias("cd11b"),
        field("fields", 4).cast("double").alias("sca1"),
    )


def read_text_lines(spark: SparkSession, path: str, file_col: str = "path") -> DataFrame:
    """Read text files into ``(file, line_no, line)`` rows.

    Line numbers need each file read in order, so every file is one task
    (``wholetext``). This suits result tables and sample sheets; for large
    measurement exports use ``measurement_files.import_measurements``.
    """
    files = spark.read.text(path, wholetext=True)
    pieces = files.select(
        F.input_file_name().alias(file_col),
        F.split(F.col("value"), "\n", -1).alias("pieces"),
    )
    exploded = pieces.select(
        file_col,
        F.size("pieces").alias("n"),
        F.posexplode("pieces").alias("pos", "line"),
    )
    # A final newline ends the last line; it does not start another one.
    return exploded.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        file_col,
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )
