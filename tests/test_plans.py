"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

from feira.operators.rules import RunStamp
from feira.plans import curation, history, reports
from feira.plans.curation import classified_sales
from feira.plans.history import clean_batch, scan_period
from feira.sources.sinks import write_partitioned
from feira.sources.tables import read_curated_history, read_raw_sales
from feira.streaming.curation import decide


def plan_text(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def scanned_columns(plan: str) -> set[str]:
    listed = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    return {c.split("#")[0] for c in listed.split(",")}


def test_dedup_has_one_exchange_and_a_partial_limit(spark, tiny, capsys):
    plan = plan_text(curation.classify_sales(spark, tiny), capsys, "simple")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_the_jvm_compiles_the_parsers(spark, tiny, capsys):
    raw = read_raw_sales(spark, tiny)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        frames = classified_sales(raw).select(*curation.STAGED_COLUMNS), clean_batch(raw), decide(raw)
        plans = [plan_text(df, capsys, "codegen") for df in frames]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for plan in plans:
        # The JVM only interprets methods of more than 8000 bytes.
        assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)) <= 8000


def test_curation_reads_only_needed_raw_columns_before_the_shuffle(spark, tiny, capsys):
    plan = plan_text(curation.classify_sales(spark, tiny), capsys, "simple")
    columns = scanned_columns(plan)
    for unused in ("canal", "produto", "unidade", "tipo_cliente", "lucro_total", "margem_lucro"):
        assert unused not in columns


def test_reports_prune_columns(spark, tiny, capsys):
    plan = plan_text(reports.gold_sales_summary(spark, tiny), capsys, "simple")
    columns = scanned_columns(plan)
    assert "fornecedor" not in columns and "processed_at" not in columns


def test_top_k_is_an_ordered_limit(spark, tiny, capsys):
    plan = plan_text(reports.product_top_profit(spark, tiny), capsys, "simple")
    assert "TakeOrderedAndProject" in plan


def test_period_scan_prunes_partitions(spark, scratch, capsys):
    from salesrows import raw_rows

    path = f"{scratch}/history"
    write_partitioned(clean_batch(raw_rows(spark, {"sale_id": "A", "mes": "3"}, {"sale_id": "B", "mes": "4"})), path)
    scanned = scan_period(read_curated_history(spark, path), 2025, 3)
    plan = plan_text(scanned, capsys, "simple")
    assert re.search(r"PartitionFilters: \[[^\]]*ano[^\]]*mes", plan) or re.search(
        r"PartitionFilters: \[[^\]]*mes[^\]]*ano", plan
    )
    assert [r.sale_id for r in scanned.collect()] == ["A"]


def test_period_scan_pushes_filters_on_flat_files(spark, tiny, capsys):
    plan = plan_text(history.scan_curated_period(spark, tiny), capsys, "simple")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ano,2025\)", plan)


def test_whole_table_ranking_avoids_single_partition_windows(spark, tiny, capsys):
    plan = plan_text(reports.product_abc_curve(spark, tiny), capsys, "simple")
    assert "Scan ExistingRDD" in plan
    assert "Exchange hashpartitioning(receita_total" not in plan


def test_classification_does_not_depend_on_session_ansi_mode(spark, tiny):
    raw = read_raw_sales(spark, tiny)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        relaxed = sorted(classified_sales(raw).select("sale_id", "classe", "receita_total").collect(), key=str)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(classified_sales(raw).select("sale_id", "classe", "receita_total").collect(), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert relaxed == strict
    assert RunStamp.of(2025, 1, 1).run_id == "20250101_000000"
