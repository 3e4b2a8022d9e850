"""Jobs over manually uploaded CSV files (`export_lines`).

Uploads have no landing time, so their dedup order is the sale date, then the
reported revenue, then file and line. Refused files and quarantined lines are
written beside the outputs so that someone can fix and re-upload them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.dedup import content_order
from feira.operators.rules import RunStamp
from feira.operators.uploads import parse_files, parse_lines, validate_files
from feira.plans.curation import DEFAULT_RUN_AT, STAGED_COLUMNS, classified_sales, curate, write_outputs
from feira.sources.sinks import write_table
from feira.sources.tables import read_csv_lines, read_export_lines
from feira.sources.workspace import job_output, staged


def _write_rejects(parsed, out: str) -> None:
    write_table(parsed.files.where(~F.col("header_ok")), f"{out}/refused_files")
    write_table(parsed.malformed, f"{out}/quarantined_lines")


def ingest_csv_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw sale rows parsed from uploaded lines of files with a valid header.

    Files with a wrong header are written to `refused_files` and malformed
    lines (with file, line number and field count) to `quarantined_lines`.
    """
    out = output_dir or job_output(spark, "ingest_csv_exports")
    parsed = parse_lines(read_export_lines(spark, data_dir))
    _write_rejects(parsed, out)
    return parsed.rows


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header verdict, BOM, CRLF and line counts."""
    return validate_files(read_export_lines(spark, data_dir))


UPLOAD_SUMMARY = (
    "run_id string, files_refused bigint, lines_quarantined bigint, "
    "total bigint, clean bigint, flagged bigint, rejected bigint"
)


def curate_csv_uploads(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and curate uploaded files; one summary row."""
    out = output_dir or job_output(spark, "curate_csv_uploads")
    parsed = parse_lines(read_export_lines(spark, data_dir))
    _write_rejects(parsed, out)
    s = curate(parsed.rows, out, run_at, with_landing=False)
    refused = spark.read.parquet(f"{out}/refused_files").count()
    quarantined = spark.read.parquet(f"{out}/quarantined_lines").count()
    return spark.createDataFrame(
        [(s["run_id"], refused, quarantined, s["total"], s["clean"], s["flagged"], s["rejected"])], UPLOAD_SUMMARY
    )


FOLDER_COLUMNS = [
    "sale_id",
    "classe",
    "motivo_rejeicao",
    "data_venda",
    "ano",
    "mes",
    "loja",
    "canal",
    "produto",
    "quantidade",
    "preco_venda_unitario",
    "receita_total",
    "lucro_total",
]


def curate_folder(spark: SparkSession, folder: str, output_dir: str, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Curate a folder of ';'-separated export files; one row per surviving sale with its class.

    Writes the clean, flagged, rejected and dq_report tables to `output_dir`, and
    beside them the refused files with their missing or repeated columns and the
    malformed lines. Neither file names nor the order of files decide which version
    of a sale survives.
    """
    parsed = parse_files(staged(read_csv_lines(spark, folder), "csv-lines"))
    _write_rejects(parsed, output_dir)
    classified = classified_sales(parsed.rows, order=content_order()).select(*STAGED_COLUMNS)
    classified = staged(classified, "classified")
    write_outputs(classified, output_dir, RunStamp(run_at))
    return classified.select(*FOLDER_COLUMNS)
