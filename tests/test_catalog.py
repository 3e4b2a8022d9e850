"""Registering tables and gold views by name."""

from __future__ import annotations

from salesrows import raw_rows

from feira.plans import catalog
from feira.plans.history import clean_batch
from feira.sources.sinks import write_partitioned


def test_partitioned_table_shows_all_rows_after_registration(spark, scratch):
    path = f"{scratch}/history"
    write_partitioned(clean_batch(raw_rows(spark, {"sale_id": "A", "mes": "3"}, {"sale_id": "B", "mes": "4"},
                                           {"sale_id": "C", "mes": None})), path)
    full = catalog.register_table(spark, "test_curated_history", path)
    assert spark.table(full).count() == 3
    partition_columns = {c.name for c in spark.catalog.listColumns(full) if c.isPartition}
    assert partition_columns == {"ano", "mes"}
    catalog.register_table(spark, "test_curated_history", path)
    assert spark.sql("SELECT count(*) AS n FROM test_curated_history WHERE mes = 3").first().n == 1


def test_register_project_tables(spark, tiny):
    rows = {r.table_name: (r.row_count, r.column_count) for r in catalog.register_catalog_tables(spark, tiny).collect()}
    assert {name: cols for name, (_, cols) in rows.items()} == {
        "raw_sales": 25, "curated_sales": 24, "export_lines": 3, "load_runs": 7}
    assert rows["raw_sales"][0] == spark.read.parquet(f"{tiny}/raw_sales.parquet").count()


def test_gold_views_are_replaceable_and_lazy(spark, tiny):
    first = {r.view_name: r.row_count for r in catalog.register_gold_views(spark, tiny).collect()}
    second = {r.view_name: r.row_count for r in catalog.register_gold_views(spark, tiny).collect()}
    assert first == second and set(first) == set(catalog.GOLD_VIEWS)
    views = {t.name: t.isTemporary for t in spark.catalog.listTables() if t.name in catalog.GOLD_VIEWS}
    assert views == {name: True for name in catalog.GOLD_VIEWS}


def test_registration_leaves_a_temporary_view_of_the_same_name_alone(spark, tiny):
    spark.range(3).createOrReplaceTempView("load_runs")
    rows = {r.table_name: r.row_count for r in catalog.register_catalog_tables(spark, tiny).collect()}
    assert spark.table("load_runs").count() == 3
    assert rows["load_runs"] == spark.read.parquet(f"{tiny}/load_runs.parquet").count()
    spark.catalog.dropTempView("load_runs")
