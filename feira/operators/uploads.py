"""Parse manually uploaded CSV files that arrive as one row per physical line.

A file is accepted only when its header is exactly the 22-column export
layout; its data lines are then split on ';' outside double quotes, with CSV
quote rules. Lines with any other field count are quarantined, never guessed
at. All of it runs as native string and array expressions; the only shuffle is
the join of each line with its file's header verdict (one row per file).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.schemas import RAW_BUSINESS_COLUMNS

SEPARATOR = ";"
EXPECTED_HEADER = SEPARATOR.join(RAW_BUSINESS_COLUMNS)
# A field runs to the next ';' outside quotes; a quote that is never closed runs to the end of the line.
# Possessive repeats keep the time linear and the stack flat, however many quotes a line has.
FIELD_AFTER_SEPARATOR = r';((?:[^;"]++|"[^"]*+(?:"|\z))*+)'
QUOTED_FIELD = r'(?s)^"(.*)"\z'
BOM = "\ufeff"  # byte-order mark some spreadsheet tools put before the header


def line_text(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), r"\r\z", "")


def is_skipped(text: Column) -> Column:
    """Empty lines and lines made only of separators carry no record."""
    return text.rlike(r"^;*\z")


def split_fields(text: Column) -> Column:
    """Fields of a line; a quoted field loses its quotes and doubled quotes become one."""
    raw = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), text), F.lit(FIELD_AFTER_SEPARATOR), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(QUOTED_FIELD), F.replace(F.regexp_extract(f, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


@dataclass
class ParsedUpload:
    """Outcome of parsing uploaded lines: rows, quarantined lines and file verdicts."""

    rows: DataFrame
    malformed: DataFrame
    files: DataFrame


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file: whether its header matches, carries a BOM, and every line ends in CR."""
    stats = lines.groupBy("source_file").agg(
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
    )
    return stats.select(
        "source_file",
        F.coalesce(line_text(F.col("_header")) == F.lit(EXPECTED_HEADER), F.lit(False)).alias("header_ok"),
        F.coalesce(F.col("_header").startswith(BOM), F.lit(False)).alias("has_bom"),
        "crlf",
    )


def parse_lines(lines: DataFrame) -> ParsedUpload:
    """Split data lines of every file and sort them into rows and quarantine."""
    files = file_verdicts(lines)
    data = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", line_text(F.col("line")))
        .where(~is_skipped(F.col("_text")))
        .join(files.select("source_file", "header_ok"), "source_file")
        .withColumn("_fields", split_fields(F.col("_text")))
        .withColumn("n_fields", F.size("_fields"))
    )
    width = len(RAW_BUSINESS_COLUMNS)
    accepted = data.where(F.col("header_ok"))
    rows = accepted.where(F.col("n_fields") == width).select(
        "source_file",
        "line_no",
        *[F.nullif(F.col("_fields")[i], F.lit("")).alias(name) for i, name in enumerate(RAW_BUSINESS_COLUMNS)],
    )
    malformed = accepted.where(F.col("n_fields") != width).select("source_file", "line_no", "n_fields", "line")
    return ParsedUpload(rows=rows, malformed=malformed, files=files)


def parse_files(lines: DataFrame) -> ParsedUpload:
    """Parse export files whose columns may come in any order, by each file's own header.

    `lines` has source_file, line_no (ascending within a file) and line; the first
    line of a file is its header. Columns are found by exact name and others are
    ignored. A file that lacks or repeats an expected column is refused, and a line
    with another number of fields than its header is malformed. Staged lines are
    expected, since they are read for the headers and for the rows.
    """
    expected = F.array(*[F.lit(c) for c in RAW_BUSINESS_COLUMNS])
    headers = lines.groupBy("source_file").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no"))
    headers = headers.withColumn("names", split_fields(line_text(F.col("header"))))

    def occurrences(name: Column) -> Column:
        return F.size(F.filter("names", lambda n: n == name))

    files = headers.select(
        "source_file",
        "header_no",
        F.size("names").alias("width"),
        F.transform(expected, lambda c: F.array_position("names", c).cast("int")).alias("places"),
        F.filter(expected, lambda c: occurrences(c) == 0).alias("missing_columns"),
        F.filter(expected, lambda c: occurrences(c) > 1).alias("repeated_columns"),
    ).withColumn("header_ok", (F.size("missing_columns") == 0) & (F.size("repeated_columns") == 0))
    data = (
        lines.join(files.where("header_ok").select("source_file", "header_no", "width", "places"), "source_file")
        .where(F.col("line_no") > F.col("header_no"))
        .withColumn("_text", line_text(F.col("line")))
        .where(~is_skipped(F.col("_text")))
        .withColumn("_fields", split_fields(F.col("_text")))
        .withColumn("n_fields", F.size("_fields"))
    )
    values = [
        F.nullif(F.element_at("_fields", F.col("places")[i]), F.lit("")).alias(c) for i, c in enumerate(RAW_BUSINESS_COLUMNS)
    ]
    return ParsedUpload(
        rows=data.where("n_fields = width").select("source_file", "line_no", *values),
        malformed=data.where("n_fields <> width").select("source_file", "line_no", "n_fields", "line"),
        files=files.select("source_file", "header_ok", "missing_columns", "repeated_columns"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: header verdict, BOM, CRLF, and counts of data, good and malformed lines."""
    files = file_verdicts(lines)
    data = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", line_text(F.col("line")))
        .where(~is_skipped(F.col("_text")))
        .withColumn("_n", F.size(split_fields(F.col("_text"))))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("_n") == len(RAW_BUSINESS_COLUMNS)).alias("_fit"),
        )
    )
    joined = files.join(data, "source_file", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    good = F.when(F.col("header_ok"), F.coalesce(F.col("_fit"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        "header_ok",
        "has_bom",
        "crlf",
        data_lines.alias("data_lines"),
        good.alias("good_rows"),
        (data_lines - good).alias("malformed_rows"),
    )
