"""Speed predictions: which readings are predicted, and how well."""

import math
import statistics

import pytest

import model
from conftest import tables
from streetlake.plans import forecast


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_the_last_fifth_is_predicted_better_than_by_the_median(spark, folder):
    kept = {}
    for r in sorted(model.decoded(tables(folder), "vehicle"), key=lambda r: (r["record_time"], r["partition"], r["offset"])):
        kept.setdefault(r["key"], r)
    readings = sorted((r for r in kept.values() if r["timestamp"] and r["speed"] is not None), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    learned = len(readings) - len(readings) // 5
    got = forecast.predict_vehicle_speed(spark, tables(folder)).collect()
    assert {(r.partition, r.offset, r.speed) for r in got} == {(r["partition"], r["offset"], r["speed"]) for r in readings[learned:]}
    assert len(got) == len(readings) // 5 and all(math.isfinite(r.predicted_speed) for r in got)
    median = statistics.median(r["speed"] for r in readings[:learned])
    usual = [r for r in got if 0 <= r.speed <= 200]
    assert len(usual) < 300 or sum(abs(r.speed - r.predicted_speed) for r in usual) <= 0.9 * sum(abs(r.speed - median) for r in usual)


def test_splits_at_ties_and_tiny_tables(spark):
    # Made up for the test: many readings in one instant.
    rows = spark.sql("SELECT timestamp '2026-03-02 08:00:00' AS timestamp, cast(id % 3 AS int) AS partition, id AS offset FROM range(23)")
    learned, asked = forecast.last_fifth(rows)
    order = sorted((r.partition, r.offset) for r in rows.collect())
    assert sorted((r.partition, r.offset) for r in asked.collect()) == order[19:] and learned.count() == 19
    assert forecast.last_fifth(rows.limit(3))[1].isEmpty() and forecast.last_fifth(rows.limit(0))[1].isEmpty()
