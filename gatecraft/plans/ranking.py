"""Task 1 and its variants: ranking researchers by valid readings.

The plan counts valid readings per sample first (a partial aggregation, so
the hot control samples cost one row per task), collapses repeated listings
to one row per (researcher, sample), joins the two small tables, and sums
per researcher. No reading crosses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecraft.operators import attribution as att
from gatecraft.operators import gating
from gatecraft.operators.quality import dedupe_readings
from gatecraft.session import output_dir
from gatecraft.sources import sinks, tables


def credits(sheet: DataFrame, readings: DataFrame) -> DataFrame:
    """(researcher, sample, n_listings, n_valid, credit) for listed, measured samples."""
    counts = gating.count_valid(readings)
    return att.credit_samples(att.listings(sheet), counts)


def ranking(sheet: DataFrame, readings: DataFrame) -> DataFrame:
    """(researcher, n_valid), unordered; sort with ``att.ranking_order()``."""
    return att.total_per_researcher(credits(sheet, readings))


def write_ranking(spark: SparkSession, ranked: DataFrame, path: str) -> DataFrame:
    """Write the ranking as ordered TSV part files and return it in rank order.

    It has one row per researcher, which grows with the number of visiting
    researchers. The returned rows come from a table stored beside the text,
    as a name may hold line breaks.
    """
    table = f"{path.rstrip('/')}.parquet"
    sinks.write_table(ranked, table)
    ordered = spark.read.parquet(table).orderBy(*att.ranking_order())
    sinks.write_tsv(ordered, path, ["researcher", "n_valid"], att.ranking_order(), single_file=False)
    return ordered


def researcher_ranking(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Researchers ranked by the valid readings of every sample listed for them."""
    ranked = ranking(tables.sample_sheet(spark, tables_dir), tables.readings(spark, tables_dir))
    return write_ranking(spark, ranked, output_dir(spark, "researcher_ranking", output))


def researcher_sample_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each researcher's measured samples with listings, valid counts and credit."""
    return credits(tables.sample_sheet(spark, tables_dir), tables.readings(spark, tables_dir))


def researcher_ranking_current_sheet(spark: SparkSession, tables_dir: str,
                                     output: str | None = None) -> DataFrame:
    """The ranking with only each sample's current sheet row crediting names."""
    sheet = att.current_rows(tables.sample_sheet(spark, tables_dir))
    ranked = ranking(sheet, tables.readings(spark, tables_dir))
    return write_ranking(spark, ranked, output_dir(spark, "researcher_ranking_current_sheet", output))


def researcher_ranking_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-sheet ranking after dropping repeated deliveries of file lines."""
    sheet = att.current_rows(tables.sample_sheet(spark, tables_dir))
    readings = dedupe_readings(
        tables.readings(spark, tables_dir).select("sample", "fsc_a", "ssc_a", "export_file",
                                                  "line_no", "loaded_at")
    )
    return ranking(sheet, readings)


def explode_researchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per name listed on each sample-sheet row, with its position."""
    return att.explode_names(tables.sample_sheet(spark, tables_dir))


def valid_count_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.count_valid(tables.readings(spark, tables_dir))


def validity_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.flag_valid(tables.readings(spark, tables_dir))


def range_gate(spark: SparkSession, tables_dir: str, output: str | None = None,
               write: bool = True) -> DataFrame:
    """Valid readings with all columns, stored as a Parquet table unless ``write=False``."""
    valid = gating.range_gate(tables.readings(spark, tables_dir))
    if not write:
        return valid
    path = output_dir(spark, "range_gate", output)
    sinks.write_table(valid, path)
    return spark.read.parquet(path)


def gate_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.gate_rejections(tables.readings(spark, tables_dir))


def select_markers(spark: SparkSession, tables_dir: str, output: str | None = None,
                   write: bool = True) -> DataFrame:
    """The points table the fits read, stored for reuse unless ``write=False``."""
    pts = gating.select_markers(tables.readings(spark, tables_dir))
    if not write:
        return pts
    path = output_dir(spark, "select_markers", output)
    sinks.write_table(pts, path)
    return spark.read.parquet(path)


def valid_rate_per_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatecraft.operators.quality import valid_rate_by

    sheet = att.current_rows(tables.sample_sheet(spark, tables_dir))
    return valid_rate_by(tables.readings(spark, tables_dir), sheet, "instrument")




def researcher_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person behind the listed names: spellings, number of samples and their valid readings.

    Names that differ only in case, white space or Unicode form are one person.
    """
    counts = gating.count_valid(tables.readings(spark, tables_dir))
    return att.directory(tables.sample_sheet(spark, tables_dir), counts)
