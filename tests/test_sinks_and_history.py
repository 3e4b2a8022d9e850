"""Writing the curation outputs and maintaining the curated history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from salesrows import raw_rows

from feira.operators.loads import pending_files
from feira.plans.curation import curate, read_outputs
from feira.plans.history import clean_batch, read_resumed_clean, replace_period_partitions_of, resume_load, upsert_curated
from feira.schemas import CURATED_COLUMNS, LOAD_RUNS
from feira.sources.sinks import write_partitioned, write_table
from feira.sources.tables import read_curated_history, read_curated_sales, read_raw_sales


def partitions(path: str) -> set[str]:
    return {d for d in os.listdir(path) if d.startswith("ano=")}


def test_curate_writes_all_tables_and_rerun_leaves_no_old_partition(spark, scratch):
    big = raw_rows(spark, {"sale_id": "A", "mes": "3"}, {"sale_id": "B", "mes": "4"}, {"sale_id": "C", "mes": "marco"},
                   {"sale_id": "D", "quantidade": "0"}, {"sale_id": "E", "fornecedor": None})
    summary = curate(big, scratch)
    assert (summary["total"], summary["clean"], summary["flagged"], summary["rejected"]) == (5, 3, 1, 1)
    out = read_outputs(spark, scratch)
    assert out["clean"].columns == CURATED_COLUMNS
    assert {r.mes for r in out["clean"].collect()} == {3, 4, None}
    assert "ano=2025" in partitions(f"{scratch}/clean")
    assert os.path.isdir(f"{scratch}/clean/ano=2025/mes=__HIVE_DEFAULT_PARTITION__")
    curate(raw_rows(spark, {"sale_id": "A", "mes": "3"}), scratch)
    again = read_outputs(spark, scratch)
    assert [r.sale_id for r in again["clean"].collect()] == ["A"]
    assert not os.path.exists(f"{scratch}/clean/ano=2025/mes=4")
    assert again["flagged"].count() == 0 and again["rejected"].count() == 0


def test_rerun_with_same_input_writes_same_content(spark, scratch):
    raw = raw_rows(spark, {"sale_id": "A"}, {"sale_id": "B", "perda_quebra_custo": "9"})
    curate(raw, f"{scratch}/one")
    curate(raw, f"{scratch}/two")
    a, b = read_outputs(spark, f"{scratch}/one"), read_outputs(spark, f"{scratch}/two")
    for name in ("clean", "flagged", "rejected", "dq_report"):
        assert sorted(a[name].collect()) == sorted(b[name].collect())


def test_upsert_replaces_by_id_and_is_idempotent(spark, tiny, scratch):
    history = f"{scratch}/history"
    write_partitioned(read_curated_sales(spark, tiny).select(*CURATED_COLUMNS), history)
    before = read_curated_history(spark, history).count()
    batch = clean_batch(read_raw_sales(spark, tiny)).cache()
    matched = batch.join(read_curated_history(spark, history), "sale_id", "left_semi").count()
    upsert_curated(spark, batch, history)
    once = sorted(read_curated_history(spark, history).collect())
    upsert_curated(spark, batch, history)
    twice = sorted(read_curated_history(spark, history).collect())
    assert once == twice
    assert len(once) == before + batch.count() - matched
    merged = read_curated_history(spark, history)
    assert merged.select("sale_id").distinct().count() == merged.count()
    assert merged.join(batch.select("sale_id"), "sale_id").where(F.col("run_id") != batch.first().run_id).count() == 0


def test_replace_partitions_touches_only_batch_months(spark, scratch):
    history = f"{scratch}/history"
    old = clean_batch(raw_rows(spark, {"sale_id": "H1", "mes": "1"}, {"sale_id": "H2", "mes": "2"}))
    write_partitioned(old, history)
    batch = clean_batch(raw_rows(spark, {"sale_id": "N1", "mes": "2"}, {"sale_id": "N2", "mes": None}))
    replace_period_partitions_of(spark, batch, history)
    got = sorted((r.sale_id, r.mes) for r in read_curated_history(spark, history).collect())
    assert got == [("H1", 1), ("N1", 2), ("N2", None)]


def test_resume_loads_pending_files_once(spark, scratch):
    raw = raw_rows(spark, {"sale_id": "A", "source_file": "f1"}, {"sale_id": "B", "source_file": "f2"},
                   {"sale_id": "C", "source_file": "f3"})
    log = f"{scratch}/log"
    import datetime as dt

    t = dt.datetime(2025, 4, 2, 4, 0, tzinfo=dt.timezone.utc)
    write_table(spark.createDataFrame([("r1", "f1", t, t, "succeeded", None, 1), ("r2", "f2", t, t, "failed", "x", 1)],
                                      LOAD_RUNS), log)
    published = resume_load(spark, raw, log, f"{scratch}/out")
    assert sorted((r.sale_id, r.source_file) for r in read_resumed_clean(spark, published).collect()) == [
        ("B", "f2"), ("C", "f3")]
    statuses = spark.read.schema(LOAD_RUNS).parquet(log)
    assert pending_files(raw, statuses).count() == 0
    assert resume_load(spark, raw, log, f"{scratch}/out") is None
    history = {r.source_file: r.attempts for r in
               statuses.groupBy("source_file").agg(F.max("attempt").alias("attempts")).collect()}
    assert history == {"f1": 1, "f2": 2, "f3": 1}
