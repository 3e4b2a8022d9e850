"""Period tables whose changes become visible in one step.

A table is a folder partitioned by `ano`, `mes`. A change writes the new rows of
the months it touches to a folder of its own, `_changes/<id>`, and then publishes
a short list that says which folder now holds each month. The list is renamed into
place, so readers see all of a change or nothing, whenever a job stops. Files of
earlier states stay until someone deletes them; running reads are never disturbed.

A folder without a list is a plain partitioned table, and can be changed as well.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.sources.sinks import PERIOD_KEYS, write_partitioned

Month = tuple[int | None, int | None]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTS, CHANGES = "_published", "_changes"


@dataclass(frozen=True)
class State:
    """One published state: its number, the folder of each month, and the names of the changes it includes."""

    number: int = 0
    months: dict[Month, str] = field(default_factory=dict)
    includes: tuple[str, ...] = ()

    def changed_since(self, earlier: State) -> set[Month]:
        """Months that were added, removed or rewritten."""
        return {m for m in {*self.months, *earlier.months} if self.months.get(m) != earlier.months.get(m)}


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, sorted; none if the folder does not exist."""
    files, path = _file_system(spark, pattern)
    return sorted(s.getPath().toString() for s in files.globStatus(path) or [])


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to a name that must still be free."""
    files, path = _file_system(spark, source)
    _, destination = _file_system(spark, target)
    files.mkdirs(destination.getParent())
    # Renaming onto a folder would move the new one inside it, where no reader looks.
    if files.exists(destination) or not files.rename(path, destination):
        raise RuntimeError(f"could not publish {source} as {target}")


def _months_in(spark: SparkSession, folder: str) -> list[Month]:
    """The partitions of a folder, from their names."""
    names = [p.split("/")[-2:] for p in matching(spark, f"{folder}/{PERIOD_KEYS[0]}=*/{PERIOD_KEYS[1]}=*")]
    values = [[n.split("=", 1)[1] for n in pair] for pair in names]
    return [tuple(None if v == NULL_PARTITION else int(v) for v in pair) for pair in values]


def published_state(spark: SparkSession, path: str, number: int | None = None) -> State:
    """The latest state of the table at `path`, or the one with the given number."""
    lists = matching(spark, f"{path}/{LISTS}/[0-9]*")
    if number is not None:
        lists = [p for p in lists if int(p.rsplit("/", 1)[1]) == number]
    if not lists:
        return State(months=dict.fromkeys(_months_in(spark, path), "."))
    text = json.loads(spark.read.text(lists[-1]).first()[0])
    months = {(ano, mes): folder for ano, mes, folder in text["months"]}
    return State(int(lists[-1].rsplit("/", 1)[1]), months, tuple(text["includes"]))


def read_state(
    spark: SparkSession, path: str, state: State, schema: StructType, months: Collection[Month] | None = None
) -> DataFrame:
    """The rows of a published state, or of some of its months; only their folders are read."""
    folders: dict[str, list[str]] = {}
    for month, folder in state.months.items():
        if months is None or month in months:
            names = [f"{k}={NULL_PARTITION if v is None else v}" for k, v in zip(PERIOD_KEYS, month, strict=True)]
            folders.setdefault(folder, []).append("/".join(names))
    if not folders:
        return spark.createDataFrame([], schema)
    parts = []
    for folder, names in folders.items():
        base = path if folder == "." else f"{path}/{folder}"
        reader = spark.read.schema(schema).option("basePath", base)
        parts.append(reader.parquet(*[f"{base}/{n}" for n in names]).select(*schema.fieldNames()))
    return reduce(DataFrame.unionByName, parts)


def months_of(rows: DataFrame) -> set[Month]:
    """The distinct periods of some rows: one entry per calendar month, however many rows there are."""
    return {tuple(r) for r in rows.select(*PERIOD_KEYS).distinct().collect()}


def publish_months(path: str, before: State, rows: DataFrame, replaced: Collection[Month], name: str = "") -> State:
    """Replace the `replaced` months of state `before` by `rows`, in one step.

    A replaced month without new rows disappears. `name` is remembered in the new
    state. Fails, changing nothing, if another change was published since `before`.
    """
    spark = rows.sparkSession
    folder = f"{CHANGES}/{uuid.uuid4().hex}"
    write_partitioned(rows, f"{path}/{folder}")
    months = {m: f for m, f in before.months.items() if m not in replaced}
    months |= dict.fromkeys(_months_in(spark, f"{path}/{folder}"), folder)
    after = State(before.number + 1, months, (*before.includes, name) if name else before.includes)
    text = json.dumps({"months": [[*m, f] for m, f in months.items()], "includes": after.includes})
    private = f"{path}/{folder}-list"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(private)
    move_into_place(spark, private, f"{path}/{LISTS}/{after.number:08d}")
    return after
