"""Properties the curation and reports must hold on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from feira.operators import gold
from feira.operators.quality import dq_report
from feira.plans import curation, reports
from feira.sources.tables import read_curated_sales, read_raw_sales


def test_classes_are_disjoint_and_cover_survivors(spark, small):
    classified = curation.classified_sales(read_raw_sales(spark, small))
    total = classified.count()
    ids = classified.select("sale_id").distinct().count()
    by_class = {r.classe: r["count"] for r in classified.groupBy("classe").count().collect()}
    assert total == ids == sum(by_class.values())
    assert classified.where(F.col("sale_id").isNull()).count() <= 1
    assert classified.where((F.col("classe") == "rejected") & F.col("motivo_rejeicao").isNull()).count() == 0


def test_dq_summary_equals_report_without_ok(spark, small):
    report = {r.status: r.qtd for r in curation.dq_report(spark, small).collect()}
    rejected = {r.motivo_rejeicao: r.qtd for r in curation.gold_dq_summary(spark, small).collect()}
    report.pop("ok")
    assert report == rejected


def test_gold_views_agree_on_totals(spark, small):
    curated = read_curated_sales(spark, small)
    totals = []
    for view in (gold.sales_summary, gold.product_summary, gold.channel_client_summary, gold.supplier_loss_summary):
        totals.append(view(curated).agg(F.sum("receita_total"), F.sum("lucro_total")).collect()[0])
    assert all(t == totals[0] for t in totals)


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = read_raw_sales(spark, small)
    a = dq_report(curation.classified_sales(raw)).collect()
    b = dq_report(curation.classified_sales(raw.repartition(13).sortWithinPartitions(F.rand(7)))).collect()
    assert sorted(a) == sorted(b)


def test_ranked_reports_on_odd_data(spark, data_root):
    odd = f"{data_root}/odd"
    abc = reports.product_abc_curve(spark, odd).collect()
    assert sorted(r.posicao for r in abc) == list(range(1, len(abc) + 1))
    shares = [r.participacao_acumulada for r in sorted(abc, key=lambda r: r.posicao)]
    assert shares == sorted(shares)
    ranking = reports.supplier_loss_ranking(spark, odd).collect()
    for r in ranking:
        ahead = sum(1 for o in ranking if o.perda_total > r.perda_total)
        assert r.posicao == ahead + 1
