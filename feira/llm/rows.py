"""Keys that tell every row of a table apart, also repeated rows and rows without an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.sources.workspace import staged

MARKS = 1 << 26
MARKS_PER_PART = 1 << 15  # What one value of Spark's bitmap functions holds.


def with_row_keys(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, str]:
    """`docs` with a unique key for each row, and the name of the key column.

    Keys sort by id, rows without one last. The table is written out first, so that
    every later step, also after a lost executor, sees the same keys.
    """
    name = _free_name(docs)
    return staged(docs.withColumn(name, _key(id_column, F.monotonically_increasing_id())), "keyed-rows"), name


def with_file_row_keys(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, str]:
    """Like `with_row_keys`, for a table just read from Parquet files, which need not be written again.

    The key comes from the row's file and its place in it. Not for the result of a
    join or an explode, where several rows can stem from one row of a file.
    """
    name = _free_name(docs)
    return docs.withColumn(name, _key(id_column, F.xxhash64("_metadata.file_path", "_metadata.row_index"))), name


def with_likely_match(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """`rows` with a column `likely`: false only if no row of `keys` has the same value in `column`.

    Rows without a match can so be told apart before a join shuffles them. The values
    of `keys` become marks in a bitmap of fixed size (8 MB), which every executor gets.
    The more values there are, the more rows are taken for likely ones; no match is missed.
    """
    spot = F.pmod(F.xxhash64(column), F.lit(MARKS))
    part, place = F.shiftright(spot, 15).cast("int"), spot.bitwiseAND(F.lit(MARKS_PER_PART - 1))
    marks = keys.select(part.alias("_part"), place.alias("_place")).repartition("_part")
    marks = marks.groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_marks"))
    byte = F.substring("_marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), place.bitwiseAND(F.lit(7)).cast("int")) == 1
    joined = rows.withColumn("_part", part).join(F.broadcast(marks), "_part", "left")
    return joined.withColumn("likely", F.coalesce(marked, F.lit(False))).drop("_part", "_marks")


def _free_name(docs: DataFrame) -> str:
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return name


def _key(id_column: str, number: Column) -> Column:
    return F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), number.alias("n"))
