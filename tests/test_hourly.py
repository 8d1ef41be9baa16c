"""The hourly report after loads, replays and restarts equals one computed afresh."""

import os

import pytest

import model
import recordgen
from conftest import tables
from streetlake.plans import enrichment
from streetlake.sources.records import FileSource
from streetlake.streaming import hourly, landing
from streetlake.streaming.catalog import register_dataset
from streetlake.streaming.lake import await_all


COLUMNS = ["hour", "readings", "devices", "avg_speed", "avg_temperature", "emergency_devices"]


def _agree(got, want):
    model.assert_frame(got, [r.asDict() for r in want.collect()], COLUMNS)


def _files(lake):
    root = lake.tables(hourly.REPORT_TABLE)
    return {(d, f): os.stat(f"{root}/{d}/{f}").st_mtime_ns for d in os.listdir(root) if "=" in d for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")}


def test_report_of_several_loads(spark):
    got = hourly.refresh_warehouse_reports(spark, tables("odd"))
    _agree(got, hourly.hourly_report(enrichment.enrich_exact_time_by_device(spark, tables("odd"))))


def test_restarts_replays_and_untouched_hours(spark, tmp_path, monkeypatch):
    source, lake, dataset = str(tmp_path / "tables"), landing.new_lake(spark, "hourly-test"), "enriched_by_device"
    slices = [recordgen.split_by_record_time(spark, tables("odd"), n, source, 2) for n in ("vehicle", "weather", "emergency")]

    def land(k):
        for s in slices:
            s[k]()
        await_all(spark, [landing.land_enriched(spark, FileSource(source), lake, trigger=None, by_device=True, name=dataset)])

    def load():
        await_all(spark, [hourly.load_and_report(spark, lake, dataset)])
        spark.catalog.refreshTable(lake.table(hourly.REPORT_TABLE))

    def check():
        _agree(spark.table(lake.table(hourly.REPORT_TABLE)), hourly.hourly_report(lake.read(spark, dataset)))

    land(0)
    register_dataset(spark, lake, dataset)
    load()
    check()
    first = _files(lake)
    load()
    assert _files(lake) == first

    land(1)
    refresh = hourly.refresh_hours

    def fails(batch, *a):
        refresh(batch, *a)
        raise RuntimeError("stopped after the refresh")

    monkeypatch.setattr(hourly, "refresh_hours", fails)
    with pytest.raises(Exception, match="stopped after the refresh"):
        load()
    monkeypatch.setattr(hourly, "refresh_hours", refresh)
    load()
    check()
    assert set(first.items()) & set(_files(lake).items())
    warehouse = spark.table(lake.table("enriched_warehouse")).drop("load_batch")
    assert model.spark_bag(warehouse) == model.spark_bag(lake.read(spark, dataset))
