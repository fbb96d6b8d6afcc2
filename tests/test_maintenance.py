"""The start-up job keeps stored data; the live census survives a batch that failed half-way."""

import datetime
import glob

import pytest

from tests.conftest import sf_dir
from wardflow.operators import admissions, reports
from wardflow.plans import jobs
from wardflow.session import OUTPUT_CONF
from wardflow.sources import requests, snapshot
from wardflow.sources.tables import load_tables
from wardflow.streaming import batches, census, stock_alerts


def test_startup_keeps_stored_rows(spark, scratch_dir):
    before = spark.conf.get(OUTPUT_CONF, None)
    spark.conf.set(OUTPUT_CONF, scratch_dir)
    try:
        jobs.startup_maintenance(spark, sf_dir("sf0.01")).collect()
    finally:
        spark.conf.unset(OUTPUT_CONF) if before is None else spark.conf.set(OUTPUT_CONF, before)
    old = load_tables(spark, sf_dir("sf0.01"))
    new = snapshot.read_snapshot(spark, glob.glob(f"{scratch_dir}/startup_maintenance/*/snapshot")[0])
    for name in ("notification", "admission"):
        assert new[name].count() == old[name].count() and new[name].exceptAll(old[name]).isEmpty()
    assert old.users.exceptAll(new["users"]).isEmpty()
    now = datetime.datetime(2026, 1, 1)
    due = {r.doctor_id for r in old.doctor.collect() if r.availability_status == "Fatigued" and r.fatigued_until and r.fatigued_until <= now}
    status = {r.doctor_id: r.availability_status for r in new["doctor"].collect()}
    assert due and all(status[d] == "Available" for d in due)


@pytest.mark.parametrize("compact_every", [50, 2])
def test_census_retry_loses_nothing(spark, scratch_dir, monkeypatch, compact_every):
    monkeypatch.setattr(batches, "COMPACT_EVERY", compact_every)
    t = load_tables(spark, sf_dir("sf0.001"))
    log = t.api_request.dropDuplicates(["seq"]).orderBy("seq").limit(60)
    classified = requests.classify(log).cache()
    tables, outcomes = admissions.replay_census(t, requests.commands_of(classified, "admit"), requests.commands_of(classified, "discharge"))
    wanted = sorted(map(str, outcomes.select("seq", "accepted", "reason").collect()))
    middle = sorted(r.seq for r in log.collect())[30]
    state, landing = f"{scratch_dir}/state", f"{scratch_dir}/landing"
    log.where(f"seq <= {middle}").coalesce(1).write.parquet(f"{landing}/1")
    # What a second batch leaves behind that fails before it is committed.
    outcomes.where(f"seq > {middle}").write.parquet(f"{state}/version=b000000000001-failed/census_outcome")
    run = lambda: census.run_census_stream(spark, f"{landing}/*", t, state, f"{scratch_dir}/checkpoint").awaitTermination()
    run()
    log.where(f"seq >= {middle}").coalesce(1).write.parquet(f"{landing}/2")
    run()
    assert sorted(map(str, census.census_outcomes(spark, state).select("seq", "accepted", "reason").collect())) == wanted
    whole = glob.glob(f"{state}/version=*/bed")
    assert len(whole) == (compact_every == 2)
    changed = sum(spark.read.parquet(x).count() for x in glob.glob(f"{state}/version=*/changes/*"))
    assert changed < 3 * len(wanted)
    live = reports.dashboard(census.current_state(spark, t, state))
    assert live.collect() == reports.dashboard(t.replace(**tables)).collect()
    assert sorted(map(str, census.census_status(spark, t, state).collect())) == sorted(map(str, admissions.entity_status(tables).collect()))


def test_alerts_join_the_notifications(spark, scratch_dir):
    t = load_tables(spark, sf_dir("sf0.001"))
    t.stock_movement.write.parquet(f"{scratch_dir}/feed/1")
    for _ in range(2):
        stock_alerts.run_stock_alert_stream(
            spark, f"{scratch_dir}/feed/*", t.inventory, t.resource_catalog, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
            notification=t.notification).awaitTermination()
    alerts = stock_alerts.read_alerts(spark, f"{scratch_dir}/out").count()
    assert alerts and stock_alerts.read_notifications(spark, f"{scratch_dir}/out").count() == t.notification.count() + alerts
