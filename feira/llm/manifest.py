"""Hash tree over a dataset, with a proof for every document that it is unchanged.

Every source has a tree whose leaves are the hashes of its documents by id; the
roots of these trees are the leaves of one more tree, whose root stands for the
whole dataset. Each node is the hash of up to RUN neighbours below it.

Nodes are stored as rows that link to an ancestor SPAN levels up and hold the
siblings met on the way. A recursive query climbs from every document along these
links: it appends the siblings and hashes its way up from the document as it was
received. Where it arrives at the dataset's root, the document is unchanged.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.sources.workspace import staged

RUN = 3
SPAN = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
#: Names of the trees: TOP joins all sources, NO_SOURCE holds documents without one, others are "s" and the source.
TOP, NO_SOURCE = "t", "n"

FOLD = """aggregate({path}, {start}, (below, s) ->
    sha2(concat(lower(hex(s.before)), below, lower(hex(s.after))), 256))"""
CLIMB = f"""
WITH RECURSIVE climb (doc_id, leaf, subroot, node, folded, path) AS (
    SELECT doc_id, hash, CAST(NULL AS STRING), parent, {FOLD.format(path="path", start="received")}, path
    FROM {{documents}}
    UNION ALL
    SELECT c.doc_id, c.leaf, coalesce(c.subroot, n.subroot), n.parent,
        {FOLD.format(path="n.path", start="c.folded")}, concat(c.path, n.path)
    FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT doc_id, leaf, subroot, :root AS root,
    sha2(array_join(transform(path, s -> lower(concat(hex(s.before), hex(s.after)))), ''), 256) AS proof_sha256,
    folded AS folded_root, folded = :root AS verified
FROM climb WHERE node = :top
"""


def leaf_hash(values: list[Column]) -> Column:
    """Hash of values that no other values share: each is written with its length, null as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with their `place` (from 0) in the order of their tree, and the `size` of that tree.

    Rows are sorted over all tasks; only counts for each tree and task are added up.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "places")
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift", "first")


def climb_span(block: pa.Table) -> pa.Table:
    """Adds to the nodes of one block their siblings on up to SPAN levels, and the hash that they lead to."""
    block = block.sort_by("place")
    level = block["hash"].to_pylist()
    paths: list[list[dict]] = [[] for _ in level]
    for height in range(SPAN):
        if block["size"][0].as_py() <= RUN**height:
            break
        raw = [bytes.fromhex(h) for h in level]
        for i, path in enumerate(paths):
            at = i // RUN**height
            start = at - at % RUN
            path.append({"before": b"".join(raw[start:at]), "after": b"".join(raw[at + 1 : start + RUN])})
        level = [sha256("".join(level[i : i + RUN]).encode()).hexdigest() for i in range(0, len(level), RUN)]
    siblings = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    return block.append_column("path", pa.array(paths, siblings)).append_column("top", pa.array(level * len(paths)))


def linked(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Rows of every SPAN-th level from the leaves up, each with its path and parent, and the roots (tree, hash).

    `leaves` has the columns tree, place, size, hash and node; the leaves keep their other columns.
    """
    levels: list[DataFrame] = []
    roots = leaves.select("tree", "hash").limit(0)
    width = RUN**SPAN
    while True:
        blocks = leaves.groupBy("tree", F.expr(f"place div {width}"))
        schema = leaves.selectExpr("*", "cast(null as array<struct<before:binary,after:binary>>) path", "'' top").schema
        name = F.concat_ws("/", F.lit(len(levels) + 1), F.expr(f"place div {width}"), "tree")
        parent = F.when(F.col("size") > width, name).otherwise(root_name(F.col("tree")))
        levels.append(staged(blocks.applyInArrow(climb_span, schema).withColumn("parent", parent), "hash-tree"))
        tops = levels[-1].where(F.col("place") % width == 0)
        roots = roots.unionByName(tops.where(F.col("size") <= width).select("tree", F.col("top").alias("hash")))
        leaves = tops.where(F.col("size") > width).select(
            "tree",
            F.expr(f"place div {width}").alias("place"),
            F.ceil(F.col("size") / width).alias("size"),
            F.col("top").alias("hash"),
            F.col("parent").alias("node"),
        )
        if leaves.isEmpty():
            return levels, roots


def root_name(tree: Column) -> Column:
    return F.concat(F.lit("root/"), tree)


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of `docs`.

    `received` is the text of the document in the copy to be verified; by default
    the text itself. leaf, subroot and root are the hashes of the document, its
    source and the dataset; proof_sha256 is the hash of all siblings on the way up,
    and folded_root is what they and the received text lead to.

    Documents are hashed over FIELDS; other columns are ignored. Any of them may be
    null; null sources form a source of their own, the first. Rows with one id are
    ordered by their hashes, so repeated rows each have a leaf and a proof. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.col("text") if received is None else received
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(NO_SOURCE))
    others = [F.col(c) for c in FIELDS[:-1]]
    hashes = docs.select(
        "doc_id", tree.alias("tree"), leaf_hash([*others, F.col("text")]).alias("hash"), leaf_hash([*others, text]).alias("received")
    )
    (documents, *upper), subroots = linked(placed(hashes, ["doc_id", "hash"]).withColumn("node", F.lit(None).cast("string")))

    sources = subroots.select(F.lit(TOP).alias("tree"), "hash", root_name(F.col("tree")).alias("node"), F.col("tree").alias("name"))
    top, roots = linked(placed(sources, ["name"]).drop("name"))
    own = F.lit(None).cast("string").alias("subroot")
    nodes = top[0].select("node", "parent", "path", F.col("hash").alias("subroot"))
    for level in [*upper, *top[1:]]:
        nodes = nodes.unionByName(level.select("node", "parent", "path", own))
    root = roots.first()

    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)  # every document is a row of the query
    try:
        climbed = spark.sql(
            CLIMB,
            {"root": root and root["hash"], "top": f"root/{TOP}"},
            documents=documents, nodes=nodes,
        )
        return staged(climbed, "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
