"""Parsing uploaded CSV lines: header check, quoting, malformed lines and file checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from feira.operators.uploads import EXPECTED_HEADER, parse_lines, split_fields, validate_files
from feira.schemas import EXPORT_LINES

GOOD = ";".join(["S1", "2025-03-15", "2025", "3", "Loja", "Centro", "Site", "PF", "Fruta", "Banana", "kg", "2", "3",
                 "5", "0", "", "10", "6", "4", "0,4", "Sítio", "Pix"])


def lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, EXPORT_LINES)


def test_quoted_separator_and_doubled_quotes(spark):
    quoted = GOOD.replace("Loja", '"Loja; filial 2"').replace("Banana", '"Banana ""prata"""')
    parsed = parse_lines(lines(spark, {"a.csv": [EXPECTED_HEADER, quoted]}))
    row = parsed.rows.collect()[0]
    assert (row.loja, row.produto, row.perda_quebra_custo) == ("Loja; filial 2", 'Banana "prata"', None)


def test_bom_crlf_and_skipped_lines(spark):
    files = {"b.csv": ["\ufeff" + EXPECTED_HEADER + "\r", GOOD + "\r", "\r", ";;;;\r", "\r", GOOD + "\r"]}
    parsed = parse_lines(lines(spark, files))
    assert parsed.rows.count() == 2
    check = validate_files(lines(spark, files)).collect()[0]
    assert (check.header_ok, check.has_bom, check.crlf, check.data_lines, check.good_rows) == (True, True, True, 2, 2)


def test_short_and_long_rows_are_quarantined(spark):
    short = ";".join(GOOD.split(";")[:15])
    long = GOOD + ";x;y"
    parsed = parse_lines(lines(spark, {"c.csv": [EXPECTED_HEADER, short, GOOD, long]}))
    assert parsed.rows.count() == 1
    assert sorted((r.line_no, r.n_fields) for r in parsed.malformed.collect()) == [(2, 15), (4, 24)]


def test_wrong_header_refuses_the_file(spark):
    swapped = EXPECTED_HEADER.replace("loja;bairro_entrega", "bairro_entrega;loja")
    files = {"d.csv": [swapped, GOOD], "e.csv": [EXPECTED_HEADER + ";observacao", GOOD + ";nota"],
             "f.csv": [EXPECTED_HEADER]}
    parsed = parse_lines(lines(spark, files))
    assert parsed.rows.count() == 0
    verdicts = {r.source_file: r.header_ok for r in parsed.files.collect()}
    assert verdicts == {"d.csv": False, "e.csv": False, "f.csv": True}
    checks = {r.source_file: (r.data_lines, r.good_rows, r.malformed_rows) for r in validate_files(lines(spark, files)).collect()}
    assert checks == {"d.csv": (1, 0, 1), "e.csv": (1, 0, 1), "f.csv": (0, 0, 0)}


def test_text_is_kept_exactly(spark):
    padded = GOOD.replace("Banana", "  BANANA  ").replace("Pix", "pix\t")
    row = parse_lines(lines(spark, {"g.csv": [EXPECTED_HEADER, padded]})).rows.collect()[0]
    assert (row.produto, row.forma_pagamento) == ("  BANANA  ", "pix\t")


def test_crlf_needs_every_line(spark):
    files = {"h.csv": [EXPECTED_HEADER + "\r", GOOD + "\r", GOOD]}
    check = validate_files(lines(spark, files)).collect()[0]
    assert (check.crlf, check.good_rows) == (False, 2)


def test_round_trip_of_quoted_fields(spark):
    import random

    from feira.schemas import RAW_BUSINESS_COLUMNS

    rng = random.Random(11)
    # Made-up field values for the test, with separators, quotes, padding and accents.
    pieces = ["Banana", "maçã", ";", '"', " ", "R$ 4,99", "a;b", 'x"y', "Ç", "\t", "%", "-"]
    rows, lines_out = [], [EXPECTED_HEADER]
    for _ in range(200):
        row = []
        for _ in RAW_BUSINESS_COLUMNS:
            value = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 3)))
            row.append(value)
        rows.append(tuple(v if v != "" else None for v in row))
        fields = []
        for v in row:
            needs = ";" in v or '"' in v or rng.random() < 0.2
            fields.append('"' + v.replace('"', '""') + '"' if needs else v)
        lines_out.append(";".join(fields))
    parsed = parse_lines(lines(spark, {"rt.csv": lines_out})).rows
    got = [tuple(r[c] for c in RAW_BUSINESS_COLUMNS) for r in parsed.orderBy("line_no").collect()]
    assert got == rows


def test_stray_and_very_many_quotes_split_by_the_quotes_before_each_separator(spark):
    """Made-up lines: quotes that are never closed, and enough of them to exhaust a recursive pattern."""
    lines = ['a;b"c', '"a;b;c', 'a"b;c', ';"";x;', '"' * 100_001 + ";x"]
    expected = [["a", 'b"c'], ['"a;b;c'], ['a"b;c'], ["", "", "x", ""]]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = {r.n: r.fields for r in df.select("n", split_fields(F.col("line")).alias("fields")).collect()}
    assert [got[i] for i in range(4)] == expected
    assert len(got[4]) == 1
