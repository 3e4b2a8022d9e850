"""Group spelling variants of labels into clusters and pick a canonical spelling.

Each distinct spelling of a column gets a key: upper case, combining marks
removed after canonical decomposition, then only A-Z and 0-9 kept. Two
spellings are linked when their keys are equal, or when both keys have at
least 6 characters and are one insertion, deletion or substitution apart.
Clusters are the connected components of these links.

No step compares all pairs, and no step copies a key once per character. A rolling
hash gives the hashes of a key with each character left out, in one pass:

* every spelling points to its key node, so equal keys meet there;
* keys of equal length that are one substitution apart share the hash of what is
  left without that position. Only such keys spell it out, and point to its node;
* an insertion or deletion means that the longer key without one character hashes
  like the shorter key, which is then confirmed on the keys.

Components are found by iterative minimum-label propagation with pointer
jumping; each round is checkpointed to the shared checkpoint folder, so the
plan never grows and a lost executor only repeats one round.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feira.operators.components import connected_components
from feira.sources.workspace import staged, work_root

VARIANT_COLUMNS = ["loja", "bairro_entrega", "canal", "tipo_cliente", "produto", "fornecedor", "forma_pagamento"]
MIN_FUZZY_LENGTH = 6


def _unaccented_upper_udf():
    """Vectorised helper: upper case, then combining marks removed after NFD decomposition.

    Built inside a function so that Spark ships it to the Python workers by
    value, with no need to install this package on every executor.
    """

    def strip_marks(text):
        decomposed = unicodedata.normalize("NFD", text.upper())
        return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))

    @pandas_udf("string")
    def unaccented_upper(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else strip_marks(v))

    return unaccented_upper


def _deletion_hashes_udf():
    """The hash of a key, then its hashes without the first character, the second, and so on."""
    base = 0x9E3779B97F4A7C15
    inverse = np.uint64(pow(base, -1, 1 << 64))

    def hashes(key):
        letters = np.frombuffer(key.encode(), np.uint8).astype(np.uint64)
        terms = letters * np.cumprod(np.full(len(letters), base, np.uint64))
        before = np.cumsum(terms)
        # Letters after the missing one move up a place, which takes one factor off each.
        without = before - terms + (before[-1:] - before) * inverse
        return np.concatenate([before[-1:], without]).view(np.int64)

    @pandas_udf("array<bigint>")
    def deletion_hashes(keys: pd.Series) -> pd.Series:
        return keys.map(hashes)

    return deletion_hashes


def spelling_key(c: Column) -> Column:
    """Upper case, accents and other combining marks removed, only A-Z and 0-9 kept."""
    return F.regexp_replace(_unaccented_upper_udf()(c), "[^A-Z0-9]", "")


def spelling_counts(df: DataFrame, columns: list[str] = VARIANT_COLUMNS) -> DataFrame:
    """(column_name, spelling, n_rows) for every non-null spelling of the columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    ).alias("cell")
    return (
        df.select(cells)
        .select("cell.*")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _node(kind: str, *parts: Column) -> Column:
    return F.concat_ws("|", F.lit(kind), *parts)


def link_edges(keys: DataFrame) -> DataFrame:
    """Undirected edges (a, b) between key nodes and shared-substitution nodes."""
    # Rows of single letters carry a number in place of the key, which may be long.
    long_keys = keys.where(F.length("key") >= MIN_FUZZY_LENGTH).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    hashes = F.posexplode(_deletion_hashes_udf()("key")).alias("pos", "hash")
    hashed = long_keys.select("column_name", "id", F.length("key").alias("size"), hashes).checkpoint()
    deletions = hashed.where("pos > 0")
    rest = F.expr("concat(substring(key, 1, pos - 1), substring(key, pos + 1))")

    place = ["column_name", "size", "pos", "hash"]
    shared = deletions.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*place)
    alike = deletions.join(shared, place, "left_semi").select("id", "pos")
    substitution = alike.join(long_keys, "id").select(
        _node("K", F.col("column_name"), F.col("key")).alias("a"),
        _node("S", F.col("column_name"), F.col("pos").cast("string"), rest).alias("b"),
    )
    whole = hashed.where("pos = 0").select("column_name", "hash", F.col("id").alias("shorter_id"))
    # In a run of equal letters it does not matter which one is left out.
    shorter = deletions.join(whole, ["column_name", "hash"]).groupBy("id", "shorter_id").agg(F.min("pos").alias("pos"))
    others = long_keys.select(F.col("id").alias("shorter_id"), F.col("key").alias("shorter"))
    indel = shorter.join(long_keys, "id").join(others, "shorter_id").where(rest == F.col("shorter")).select(
        _node("K", F.col("column_name"), F.col("key")).alias("a"),
        _node("K", F.col("column_name"), F.col("shorter")).alias("b"),
    )
    return substitution.unionByName(indel).distinct()


def resolve_name_variants(df: DataFrame, columns: list[str] = VARIANT_COLUMNS) -> DataFrame:
    """One row per (column_name, spelling): its rows, its cluster's canonical spelling and rows."""
    work_root(df.sparkSession)
    spellings = spelling_counts(df, columns).withColumn("key", spelling_key(F.col("spelling"))).checkpoint()
    keys = spellings.select("column_name", "key").distinct()
    key_node = _node("K", F.col("column_name"), F.col("key"))
    components = connected_components(link_edges(keys))
    placed = spellings.withColumn("node", key_node).join(components, "node", "left")
    # A key without links is a cluster of its own.
    placed = placed.withColumn("component", F.coalesce("component", "node")).drop("node", "key")
    per_cluster = placed.groupBy("component").agg(
        F.max("n_rows").alias("_top"), F.sum("n_rows").alias("cluster_rows")
    )
    canonical = (
        placed.join(per_cluster, "component")
        .where(F.col("n_rows") == F.col("_top"))
        .groupBy("component")
        .agg(F.min("spelling").alias("canonical"))
    )
    return (
        placed.join(per_cluster.select("component", "cluster_rows"), "component")
        .join(canonical, "component")
        .select("column_name", "spelling", "canonical", "n_rows", "cluster_rows")
    )


def restate_names(df: DataFrame, columns: list[str] = VARIANT_COLUMNS) -> DataFrame:
    """`df` with the canonical spelling of every label, and `trocas`, the number of labels changed in a row.

    Only spellings that change are looked up, each in its own column; nulls stay.
    """
    names = staged(resolve_name_variants(df, columns).where("spelling <> canonical"), "names")
    changes = F.lit(0)
    for c in columns:
        changed = names.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("canonical").alias(f"_canonical_{c}"))
        df = df.join(changed, c, "left")
        changes += F.col(f"_canonical_{c}").isNotNull().cast("int")
    restated = {c: F.coalesce(f"_canonical_{c}", c) for c in columns}
    return df.withColumn("trocas", changes).withColumns(restated).drop(*[f"_canonical_{c}" for c in columns])
