"""Orders documents so that their sources are mixed by target weights.

The documents of every source are numbered and cut into blocks of equally many.
As in Pfair scheduling, block k of a source with share w may not run before slot
k / w and has to run by slot (k + 1) / w; of the released blocks, the one with the
earliest deadline runs next. At any slot each source has then had its share of the
documents, to within less than one block.

Each slot depends on the ones before it, so one loop plans them, a slot for each
block. It keeps a few numbers for each source and writes the plan out as a table in
parts. Spark numbers the documents and joins them with that table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.sources.workspace import new_scratch, staged

BLOCK_DOCUMENTS = 200
PARTITION_DOCUMENTS = 20_000
#: Slots that are written out together.
PLAN_ROWS = 500_000
#: Shares are whole multiples of about 1 / SHARE_PARTS, so that slots are computed without rounding errors.
SHARE_PARTS = 1 << 50
PLAN = "slot bigint, source int, block bigint, place bigint"


def block_slots(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(slot, source, number of the source's block) in slot order.

    A source with n blocks, numbered from 0, also gets one slot for a block n that
    it does not have. Its later slots stay empty too, so the others keep their
    proportions. Takes time for each block, not for each empty slot.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive and name at least one source")
    whole = sum(weights)
    parts = [max(1, round(w / whole * SHARE_PARTS)) for w in weights]
    total = sum(parts)
    done = [0] * len(parts)
    released = [(-(-total // p), i) for i, p in enumerate(parts)]
    heapify(released)
    waiting: list[tuple[int, int, int]] = []
    slot = 0
    while released or waiting:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, due, i = heappop(waiting)
            heappush(released, (due, i))
        _, i = heappop(released)
        yield slot, i, done[i]
        if done[i] < blocks[i]:
            done[i] += 1
            k = done[i]
            heappush(waiting, (k * total // parts[i], -(-(k + 1) * total // parts[i]), i))
        slot += 1


def tempered_weights(docs: DataFrame, power: float = 0.7, source_column: str = "source") -> dict[str | None, float]:
    """Target weights that lift small sources: the number of documents to the power `power`.

    Every source has a weight of its own; None has that of the documents without a source.
    """
    counts = docs.groupBy(F.col(source_column).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return {r.source: r.n**power for r in counts.orderBy("source").collect()} or {None: 1.0}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    id_column: str = "doc_id",
    source_column: str = "source",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """All rows and columns of `docs` with mix_slot and on_target, dealt to partitions in slot order.

    Reading by mix_slot gives every source its target share. on_target says that
    up to this slot no source had run out; read only these rows for an exact
    mixture. Later slots of exhausted sources stay empty, and the other sources
    keep their proportions. No row is dropped or repeated.

    The weight under None is for all sources without one of their own, null
    included; if there is none, those come after all others. Within a source,
    documents keep the order in which `docs` holds them. Ids do not matter: they may
    repeat or be null. Existing columns mix_slot and on_target are replaced.
    """
    spark = docs.sparkSession
    names = list(weights)
    others = names.index(None) if None in weights else len(names)
    own = pa.table({"name": pa.array(names, pa.string()), "own": pa.array(range(len(names)), pa.int32())})
    own = spark.createDataFrame(own).where("name is not null")
    # The document's own columns travel in a struct, so that no name can clash with those used here.
    kept = F.struct(*[F.col(c) for c in docs.columns if c.lower() not in ("mix_slot", "on_target")])
    rows = docs.select(kept.alias("doc"), F.col(source_column).cast("string").alias("name")).join(own, "name", "left")
    rows = rows.select("doc", F.coalesce("own", F.lit(others)).alias("source")).sortWithinPartitions("source")
    rows = staged(rows.withColumns({"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}), "rows-by-source")

    # Rows of one source follow each other in a part, so their numbers follow from where the source begins.
    parts = rows.groupBy("source", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    parts = staged(parts.select("source", "part", "n", (earlier - F.col("first")).alias("shift")), "source-parts")
    counted = {r.source: r.n for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    blocks = [-(-counted.get(i, 0) // block_documents) for i in range(len(names) + 1)]

    plan = new_scratch(spark, "mixing-plan")
    slots, end, first_empty, placed = block_slots(list(weights.values()), blocks), 0, None, 0
    while chunk := list(islice(slots, PLAN_ROWS)):
        first_empty = next((slot for slot, i, k in chunk if k == blocks[i]), None) if first_empty is None else first_empty
        chunk = [row for row in chunk if row[2] < blocks[row[1]]]
        end = chunk[-1][0] + 1 if chunk else end
        _write_plan(docs, chunk, placed, plan)
        placed += len(chunk)
    for k in range(0, blocks[-1], PLAN_ROWS):
        _write_plan(docs, [(end + j, len(names), j) for j in range(k, min(k + PLAN_ROWS, blocks[-1]))], placed + k, plan)

    number = F.col("id") + F.col("shift")
    numbered = rows.join(parts.drop("n"), ["source", "part"]).withColumn("block", F.floor(number / block_documents))
    slotted = numbered.join(spark.read.schema(PLAN).parquet(plan), ["source", "block"])
    slotted = slotted.select("doc", "slot", F.floor(F.col("place") * block_documents / PARTITION_DOCUMENTS).cast("int").alias("to"))
    partitions = max(1, -(-sum(blocks) * block_documents // PARTITION_DOCUMENTS))
    slotted = slotted.repartitionById(partitions, F.col("to")).sortWithinPartitions("slot")
    return slotted.select("doc.*", F.col("slot").alias("mix_slot"), (F.col("slot") < first_empty).alias("on_target"))


def _write_plan(docs: DataFrame, slots: list[tuple[int, int, int]], placed: int, folder: str) -> None:
    """Append slots to the plan; `placed` blocks come before them."""
    slot, source, block = zip(*slots, strict=True) if slots else ((), (), ())
    columns = {
        "slot": pa.array(slot, pa.int64()),
        "source": pa.array(source, pa.int32()),
        "block": pa.array(block, pa.int64()),
        "place": pa.array(range(placed, placed + len(slots)), pa.int64()),
    }
    docs.sparkSession.createDataFrame(pa.table(columns), PLAN).coalesce(1).write.mode("append").parquet(folder)
