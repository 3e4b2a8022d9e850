"""Continuous curation: final state equals the batch job, across restarts and re-landed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from salesrows import raw_rows

from feira.plans.curation import classified_sales
from feira.streaming.curation import (
    CurationBatch,
    StreamPaths,
    current_classification,
    file_quality,
    late_sales,
    merge_batches,
    start_curation_stream,
    store_month_revenue,
)


def land(df, folder):
    df.coalesce(1).write.parquet(folder)


def day(d: int) -> dt.datetime:
    return dt.datetime(2025, 4, d, 3, 0, tzinfo=dt.timezone.utc)


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def expected(raw):
    return classified_sales(raw).select("sale_id", "source_file", "classe", "motivo_rejeicao", "receita_total",
                                        "lucro_total")


def test_stream_survives_restart_and_ignores_second_landing(spark, scratch):
    f1 = raw_rows(spark, {"sale_id": "A"}, {"sale_id": "B", "quantidade": "0"}, {"sale_id": None},
                  source_file="f1", landed_at=day(2))
    f2 = raw_rows(spark, {"sale_id": "A", "data_venda": "2025-03-20", "preco_venda_unitario": "7"},
                  {"sale_id": "C", "data_venda": "2025-01-02"}, source_file="f2", landed_at=day(3))
    f3 = raw_rows(spark, {"sale_id": "B", "data_venda": "2025-03-01"}, {"sale_id": "A", "data_venda": "2025-03-01"},
                  source_file="f3", landed_at=day(4))
    landing = f"{scratch}/landing"
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    land(f1, f"{landing}/1")
    land(f2, f"{landing}/2")
    start_curation_stream(spark, landing, paths).awaitTermination()
    land(f3, f"{landing}/3")
    land(f1, f"{landing}/4")
    start_curation_stream(spark, landing, paths).awaitTermination()
    everything = f1.unionByName(f2).unionByName(f3).unionByName(f1)
    got = ordered(current_classification(spark, paths).collect())
    assert got == ordered(expected(everything).collect())
    revenue = {(r.loja, str(r.mes_venda)): (str(r.receita_total), r.qtd_vendas) for r in
               store_month_revenue(spark, paths).collect()}
    assert revenue == {("Loja Teste", "2025-03-01"): ("14.00", 1)}
    assert [r.sale_id for r in late_sales(spark, paths).collect()] == ["C"]
    quality = {r.source_file: (r.linhas, r.sem_id, r.quantidade_invalida) for r in file_quality(spark, paths).collect()}
    assert quality == {"f1": (6, 2, 2), "f2": (2, 0, 0), "f3": (2, 0, 0)}


def test_stream_matches_batch_on_real_files(spark, tiny, scratch):
    raw = spark.read.parquet(f"{tiny}/raw_sales.parquet")
    landing = f"{scratch}/landing"
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    for i, name in enumerate(files):
        land(raw.where(F.col("source_file") == name).dropDuplicates(["source_file", "line_no"]),
             os.path.join(landing, f"{i:03d}"))
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    start_curation_stream(spark, landing, paths, files_per_batch=2).awaitTermination()
    assert ordered(current_classification(spark, paths).collect()) == ordered(expected(raw).collect())


def test_replays_and_merges_change_no_total(spark, scratch):
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    batch = CurationBatch(paths, merge_every=2)
    files = [
        raw_rows(spark, {"sale_id": "A"}, {"sale_id": "B"}, {"sale_id": None}, source_file="f1", landed_at=day(2)),
        raw_rows(spark, {"sale_id": "A", "mes": "2", "data_venda": "2025-03-20"}, source_file="f2", landed_at=day(3)),
        raw_rows(spark, {"sale_id": "B", "data_venda": "2025-03-21", "quantidade": "0"}, source_file="f3", landed_at=day(4)),
    ]

    def tables():
        return [ordered(f(spark, paths).collect()) for f in (current_classification, store_month_revenue, late_sales, file_quality)]

    for i, rows in enumerate(files):
        batch(rows, i)
        once = tables()
        for again in range(max(0, i - 1), i + 1):
            batch(files[again], again)
            assert tables() == once
        merge_batches(spark, paths)
        assert tables() == once
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    assert once[0] == ordered(expected(everything).collect())
    # A merge that stopped before its end is not read.
    os.remove(f"{paths.folder('merged', 2, 'decisions')}/_SUCCESS")
    assert tables() == once


def test_a_half_written_batch_is_not_merged(spark, scratch):
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    batch, rows = CurationBatch(paths), raw_rows(spark, {"sale_id": "A"}, source_file="f1", landed_at=day(2))
    for stopped in ("quality", "decisions"):
        batch(rows, 0)
        os.remove(f"{paths.folder('batches', 0, stopped)}/_SUCCESS")
        merge_batches(spark, paths)
        assert not os.path.exists(f"{scratch}/state/merged")
    batch(rows, 0)
    merge_batches(spark, paths)
    assert [r.linhas for r in file_quality(spark, paths).collect()] == [1]
    assert [r.sale_id for r in current_classification(spark, paths).collect()] == ["A"]


def curate_small_files(spark, scratch):
    """Six files of one sale each, curated with the default batch size."""
    for i in range(6):
        land(raw_rows(spark, {"sale_id": f"S{i}"}, source_file=f"f{i}", landed_at=day(2)), f"{scratch}/landing/{i}")
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    start_curation_stream(spark, f"{scratch}/landing", paths).awaitTermination()
    assert len(os.listdir(f"{scratch}/state/batches")) == 1
    return paths


def test_small_files_share_a_batch(spark, scratch):
    paths = curate_small_files(spark, scratch)
    assert {(r.sale_id, r.source_file) for r in current_classification(spark, paths).collect()} == {
        (f"S{i}", f"f{i}") for i in range(6)
    }


def test_files_of_one_batch_are_counted_apart(spark, scratch):
    rows = file_quality(spark, curate_small_files(spark, scratch)).collect()
    assert {(r.source_file, r.linhas) for r in rows} == {(f"f{i}", 1) for i in range(6)}


def test_revenue_of_files_that_share_a_batch(spark, scratch):
    (row,) = store_month_revenue(spark, curate_small_files(spark, scratch)).collect()
    assert row.qtd_vendas == 6


def test_a_batch_takes_many_megabytes(spark, scratch):
    # Random text, made up so that three files hold about 60 MB.
    noise = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.sha2(F.concat(i, F.rand()), 256)))
    for i in range(3):
        rows = raw_rows(spark, {"sale_id": f"S{i}"}, source_file=f"f{i}", landed_at=day(2)).crossJoin(spark.range(320))
        land(rows.withColumn("bairro_entrega", noise).drop("id"), f"{scratch}/landing/{i}")
    paths = StreamPaths(state=f"{scratch}/state", checkpoint=f"{scratch}/checkpoint")
    start_curation_stream(spark, f"{scratch}/landing", paths).awaitTermination()
    assert len(os.listdir(f"{scratch}/state/batches")) == 1
    assert {(r.source_file, r.linhas) for r in file_quality(spark, paths).collect()} == {(f"f{i}", 320) for i in range(3)}
