"""Curating a folder of CSV files. All files are made up for the tests."""

from __future__ import annotations

import os

import pytest
from salesrows import BASE

from feira.plans.curation import read_outputs
from feira.plans.uploads import curate_folder
from feira.schemas import RAW_BUSINESS_COLUMNS


def csv(*rows, columns=RAW_BUSINESS_COLUMNS, end="\n", first=""):
    lines = [";".join(columns)] + [";".join({**BASE, "observacao": "x", **r}.get(c) or "" for c in columns) for r in rows]
    return first + end.join(lines) + end


@pytest.fixture()
def folder(scratch):
    mixed = ["observacao", *reversed(RAW_BUSINESS_COLUMNS)]
    files = {
        "a.csv": csv({"sale_id": "A", "loja": '"Loja ""Sul""; 2"'}, {"sale_id": "B", "quantidade": "0"}) + "\n;;;\nonly;three;fields\n",
        "deep/er/b.csv": csv({"sale_id": "C"}, {"sale_id": "A", "data_venda": "2025-03-20"}, columns=mixed, end="\r\n", first="﻿"),
        "missing.csv": csv({"sale_id": "M"}, columns=RAW_BUSINESS_COLUMNS[:-1]),
        "twice.csv": csv({"sale_id": "T"}, columns=[*RAW_BUSINESS_COLUMNS, "loja"]),
        "quoted.csv": csv({"sale_id": "Q", "fornecedor": None}, columns=RAW_BUSINESS_COLUMNS).replace("sale_id;", '"sale_id";', 1),
        "empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return f"{scratch}/in"


def test_columns_go_by_header_and_bad_files_and_lines_are_reported(spark, folder, scratch):
    got = {r.sale_id: r for r in curate_folder(spark, folder, f"{scratch}/out").collect()}
    assert {i: r.classe for i, r in got.items()} == {"A": "clean", "B": "rejected", "C": "clean", "Q": "flagged"}
    assert str(got["A"].data_venda) == "2025-03-20" and got["A"].loja == "Loja Teste"
    assert got["B"].motivo_rejeicao == "quantidade_invalida"
    refused = {os.path.basename(r.source_file): r for r in spark.read.parquet(f"{scratch}/out/refused_files").collect()}
    assert refused.keys() == {"missing.csv", "twice.csv"}
    assert refused["missing.csv"].missing_columns == [RAW_BUSINESS_COLUMNS[-1]]
    assert refused["twice.csv"].repeated_columns == ["loja"]
    (bad,) = spark.read.parquet(f"{scratch}/out/quarantined_lines").collect()
    assert (os.path.basename(bad.source_file), bad.line, bad.n_fields) == ("a.csv", "only;three;fields", 3)
    assert {k: d.count() for k, d in read_outputs(spark, f"{scratch}/out").items()} == {
        "clean": 2, "flagged": 1, "rejected": 1, "dq_report": 2}


def test_file_names_and_small_splits_change_nothing(spark, folder, scratch):
    before = sorted(curate_folder(spark, folder, f"{scratch}/one").collect(), key=str)
    for i, name in enumerate(["a.csv", "deep/er/b.csv", "quoted.csv"]):
        os.rename(f"{folder}/{name}", f"{folder}/{9 - i}.csv")
    # Split every file into pieces, so that headers and rows are read by different tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        after = sorted(curate_folder(spark, folder, f"{scratch}/two").collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert after == before
