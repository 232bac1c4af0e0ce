"""The delivery-time model: its error on later orders, and that nothing later teaches it."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from courierlens.operators.eta import eta_events, predict_eta, train_eta
from courierlens.plans.lifecycle import delivery_eta_model
from courierlens.session import new_work_dir
from courierlens.sources.tables import read_table
from tests.conftest import data_root

NAMES = ["order_events", "courier_pings", "restaurants", "couriers", "zones", "dropoffs"]
CUT = datetime(2026, 3, 3)


def test_error_is_well_below_that_of_the_step_median(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = delivery_eta_model(spark, folder, CUT)
    events = eta_events(*(read_table(spark, folder, name) for name in NAMES))
    cut = F.lit("2026-03-03 00:00:00").cast("timestamp")
    usual = events.where((F.col("event_time") < cut) & (F.col("delivered_at") < cut)).groupBy("event_type").agg(
        F.median("actual_min").alias("usual"))
    r = scored.join(usual, "event_type").agg(
        F.count("actual_min").alias("n"), F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias("model"),
        F.avg(F.abs(F.col("usual") - F.col("actual_min"))).alias("usual")).first()
    assert r.n > 100 and r.model < 0.75 * r.usual
    assert scored.where("predicted_min is null or predicted_min < 0").isEmpty()
    assert scored.count() == events.where(F.col("event_time") >= cut).count() > r.n


def test_features_and_model_ignore_later_events(spark):
    folder = os.path.join(data_root(), "sf0.001")
    orders, pings, *others = (read_table(spark, folder, name) for name in NAMES)
    before = F.col("event_time") < F.lit("2026-03-03 00:00:00").cast("timestamp")
    found = []
    for rows, places in ((orders, pings), (orders.where(before), pings.where(before))):
        path = new_work_dir(spark, "eta-test")
        events = eta_events(rows, places, *others)
        assert train_eta(events, rows, CUT, path)
        found.append({r.event_id: round(r.predicted_min, 6) for r in predict_eta(events.where(before), path).collect()})
    assert found[0] == found[1] and found[0]


def test_no_delivery_yet_gives_no_model(spark):
    folder = os.path.join(data_root(), "sf0.001")
    scored = delivery_eta_model(spark, folder, datetime(2026, 3, 1))
    assert scored.count() > 0 and scored.where("predicted_min is not null").isEmpty()
