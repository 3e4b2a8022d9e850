"""Changes of the history that stop halfway, and the daily refresh. All sales are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from salesrows import raw_rows

from feira.operators import gold
from feira.operators.loads import pending_files
from feira.plans import history
from feira.schemas import LOAD_RUNS
from feira.sources import published
from feira.sources.sinks import write_partitioned, write_table
from feira.sources.tables import read_curated_history

DAY = dt.datetime(2025, 5, 1, 4, tzinfo=dt.timezone.utc)


def ids(spark, path):
    return sorted((r.sale_id, r.mes) for r in read_curated_history(spark, path).collect())


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


@pytest.fixture()
def table(spark, scratch):
    rows = raw_rows(spark, {"sale_id": "A", "mes": "1"}, {"sale_id": "B", "mes": "2"}, {"sale_id": "C", "mes": None})
    write_partitioned(history.clean_batch(rows), f"{scratch}/history")
    return f"{scratch}/history"


def test_a_merge_that_stops_leaves_the_old_table(spark, table, monkeypatch):
    before = ids(spark, table)
    batch = history.clean_batch(raw_rows(spark, {"sale_id": "A", "mes": "2"}, {"sale_id": "N", "mes": "7"}))
    with monkeypatch.context() as m:
        m.setattr(published, "move_into_place", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            history.upsert_curated(spark, batch, table)
    assert ids(spark, table) == before
    history.upsert_curated(spark, batch, table)
    # January lost its only sale and is gone.
    assert ids(spark, table) == [("A", 2), ("B", 2), ("C", None), ("N", 7)]
    assert (2025, 1) not in published.published_state(spark, table).months


def test_a_change_based_on_an_old_state_is_refused(spark, table):
    old = published.published_state(spark, table)
    history.replace_period_partitions_of(spark, history.clean_batch(raw_rows(spark, {"sale_id": "X", "mes": "2"})), table)
    rows = read_curated_history(spark, table)
    with pytest.raises(RuntimeError, match="could not publish"):
        published.publish_months(table, old, rows, {(2025, 1)})
    assert ids(spark, table) == [("A", 1), ("C", None), ("X", 2)]


def log_of(spark, scratch):
    write_table(spark.createDataFrame([("r0", "f0", DAY, DAY, "succeeded", None, 1)], LOAD_RUNS), f"{scratch}/log")
    return f"{scratch}/log"


def landed(spark, *files):
    return raw_rows(spark, *[{"sale_id": f"S{f}", "mes": str(1 + i), "source_file": f"f{f}"} for i, f in enumerate(files)])


@pytest.mark.parametrize("appends_before_the_stop", [0, 1])
def test_a_load_that_stops_loses_and_repeats_no_file(spark, scratch, monkeypatch, appends_before_the_stop):
    log, raw = log_of(spark, scratch), landed(spark, 0, 1, 2)
    real, left = history.append_table, [appends_before_the_stop]

    def append_until_stopped(*args):
        if not left[0]:
            stop()
        left[0] -= 1
        real(*args)

    with monkeypatch.context() as m:
        m.setattr(history, "append_table", append_until_stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            history.resume_load(spark, raw, log, f"{scratch}/loads", DAY)
    history.resume_load(spark, raw, log, f"{scratch}/loads", DAY + dt.timedelta(hours=1))
    loaded = [r.sale_id for p in history.published_loads(spark, f"{scratch}/loads")
              for r in history.read_resumed_clean(spark, p).collect()]
    assert sorted(loaded) == ["S1", "S2"]
    runs = spark.read.schema(LOAD_RUNS).parquet(log)
    assert pending_files(raw, runs).isEmpty()
    assert runs.where("status = 'succeeded'").count() == 3


def test_daily_refresh_recomputes_changed_months_only(spark, table, scratch, monkeypatch):
    log = log_of(spark, scratch)

    def run(raw, hour):
        return history.refresh_daily(spark, raw, log, f"{scratch}/loads", table, f"{scratch}/gold", DAY.replace(hour=hour))

    def check(summary):
        assert sorted(summary.collect(), key=str) == sorted(gold.sales_summary(read_curated_history(spark, table)).collect(), key=str)
        return published.published_state(spark, f"{scratch}/gold").months

    first = check(run(landed(spark, 1, 2), 1))
    assert first.keys() == {(2025, 1), (2025, 2), (2025, None)}
    assert check(run(landed(spark, 1, 2), 2)) == first
    # The load is merged, but the run stops before the summary is written; the next one catches up.
    with monkeypatch.context() as m:
        m.setattr(history, "refresh_sales_summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run(landed(spark, 1, 3), 3)
    last = check(run(landed(spark, 1, 3), 4))
    assert {m for m in last if last[m] != first.get(m)} == {(2025, 2)}
