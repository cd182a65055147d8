"""Analysing every dataset in a job that was stopped and started again; rows made up here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from shelfcast.plans import per_dataset


def _lines(spark, datasets):
    rows = [(d, f"item{i}", dt.datetime(2024, month, 5), float(i + month * d), 10.0 * (i + 1) * d)
            for d in datasets for i in range(4) for month in (1, 2, 4)]
    return spark.createDataFrame(rows, "dataset_id bigint, item_id string, ts timestamp_ntz, volume double, revenue double")


def _rows(df):
    return sorted(tuple(r[c] for c in ("dataset_id", "item_id", "final_category", "revenue", "xyz_cv"))
                  for r in df.collect())


def test_a_stopped_job_redoes_only_the_rest(spark, tmp_path, monkeypatch):
    tx, out = _lines(spark, range(1, 11)), str(tmp_path)
    want = _rows(per_dataset.analysis_per_dataset(tx))
    finish, calls = per_dataset._finish, []

    def stop_at_third(group, folder):
        calls.append(folder)
        if len(calls) == 3:
            raise OSError("stopped")
        finish(group, folder)

    with monkeypatch.context() as m:
        m.setattr(per_dataset, "_finish", stop_at_third)
        with pytest.raises(OSError):
            per_dataset.run_per_dataset(tx, out, months_per_group=30)
    done = {r[0] for r in per_dataset.finished(spark, out).collect()}
    assert 0 < len(done) < 10
    # What was written without being logged is not seen.
    assert _rows(per_dataset.read_per_dataset(spark, out)) == [r for r in want if r[0] in done]

    files = {d: set(Path(out, "results", f"dataset_id={d}").glob("*.parquet")) for d in done}
    assert _rows(per_dataset.run_per_dataset(tx, out, months_per_group=30)) == want
    assert files == {d: set(Path(out, "results", f"dataset_id={d}").glob("*.parquet")) for d in done}
    assert sorted(r[0] for r in per_dataset.finished(spark, out).collect()) == list(range(1, 11))


def test_new_datasets_are_added(spark, tmp_path):
    out = str(tmp_path)
    per_dataset.run_per_dataset(_lines(spark, [1, 2]), out)
    both = per_dataset.run_per_dataset(_lines(spark, [1, 2, 3]), out)
    assert {r[0] for r in _rows(both)} == {1, 2, 3} and both.count() == 12


def test_more_item_months_get_more_tasks(spark, tmp_path, monkeypatch):
    analyse, tasks = per_dataset.analyse_months, []

    def counted(part, *args, **kwargs):
        tasks.append(part.rdd.getNumPartitions())
        return analyse(part, *args, **kwargs)

    monkeypatch.setattr(per_dataset, "MONTHS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(per_dataset, "analyse_months", counted)
    written = per_dataset.run_per_dataset(_lines(spark, range(1, 11)), str(tmp_path))  # 120 item-months
    assert tasks == [12] and written.count() == 40
