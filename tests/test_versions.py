"""Merged files and added rows: nothing is lost, doubled or seen too early, and landings go on."""

import pytest

import model
import recordgen
from conftest import tables
from streetlake.plans import enrichment
from streetlake.sources.records import FileSource
from streetlake.streaming import landing, versions
from streetlake.streaming.lake import Lake, await_all

DAYS = "vehicle_data_by_day"


def _land_by_day(spark, source, lake):
    await_all(spark, [landing.land_vehicle_by_day(spark, FileSource(source), lake, trigger=None)])


def test_merged_files_hold_the_same_rows(spark, tmp_path, monkeypatch):
    source, lake = str(tmp_path / "tables"), Lake(str(tmp_path / "lake"))
    parts = recordgen.split_by_record_time(spark, tables("odd"), "vehicle", source, 3)
    for part in parts[:2]:
        part()
        _land_by_day(spark, source, lake)
    before = model.spark_bag(lake.read(spark, DAYS))

    publish = versions._publish
    monkeypatch.setattr(versions, "_publish", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        versions.compact(spark, lake, DAYS, "event_date")
    assert model.spark_bag(versions.read_current(spark, lake, DAYS)) == before
    monkeypatch.setattr(versions, "_publish", publish)

    report = versions.compact(spark, lake, DAYS, "event_date").collect()
    assert model.spark_bag(versions.read_current(spark, lake, DAYS)) == before
    assert sum(r.row_count for r in report) == sum(before.values())
    assert all(r.files_after == 1 for r in report) and any(r.files_before > 1 for r in report)
    assert any(r.event_date is None for r in report)

    files = sorted(versions.read_current(spark, lake, DAYS).inputFiles())
    again = versions.compact(spark, lake, DAYS, "event_date").collect()
    assert sorted(versions.read_current(spark, lake, DAYS).inputFiles()) == files
    assert all(r.files_before == r.files_after == 1 for r in again)

    parts[2]()
    _land_by_day(spark, source, lake)
    everything = model.spark_bag(lake.read(spark, DAYS))
    assert sum(everything.values()) > sum(before.values())
    assert model.spark_bag(versions.read_current(spark, lake, DAYS)) == everything
    last = versions.compact(spark, lake, DAYS, "event_date", file_bytes=20_000).collect()
    assert model.spark_bag(versions.read_current(spark, lake, DAYS)) == everything
    assert any(r.files_after > 1 for r in last)


def test_backfill_adds_exactly_the_dropped_rows(spark, tmp_path):
    source, lake = str(tmp_path / "tables"), Lake(str(tmp_path / "lake"))
    names = ("vehicle", "weather", "emergency")
    slices = [recordgen.split_by_record_time(spark, tables("odd"), n, source, 3) for n in names]

    def land(k):
        for s in slices:
            s[k]()
        await_all(spark, [landing.land_feed(spark, FileSource(source), lake, n, trigger=None) for n in names]
                  + [landing.land_enriched(spark, FileSource(source), lake, trigger=None)])

    def current():
        return model.spark_bag(versions.read_current(spark, lake, "enriched_data"))

    land(0)
    land(1)
    landed = current()
    added = versions.backfill_enriched(spark, lake).collect()
    assert sum(r.rows_added for r in added) == sum(current().values()) - sum(landed.values()) > 0
    assert not landed - current()
    repaired = current()
    assert versions.backfill_enriched(spark, lake).count() == 0 and current() == repaired

    land(2)
    versions.backfill_enriched(spark, lake)
    assert current() == model.spark_bag(enrichment.enrich_exact_time(spark, tables("odd")))
    versions.compact(spark, lake, "enriched_data")
    assert current() == model.spark_bag(enrichment.enrich_exact_time(spark, tables("odd")))
    assert versions.backfill_enriched(spark, lake).count() == 0
