"""Sync jobs: how each manifest entry loads, failures, forced full loads and resuming from the ledger."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lakeloader.plans.specs import InvalidSpecs, TableSpec, check_runnable, plan_load, spec_problem
from lakeloader.plans.sync import SyncRun, dry_run, run_sync_job
from lakeloader.reports.runs import duration_profile
from lakeloader.sinks.lake import Lake, read_target

SOURCE = "id int, changed_at timestamp_ntz, v string"
ROWS = [
    (1, datetime(2024, 3, 10), "a"),
    (2, datetime(2024, 3, 18), "b"),
    (3, datetime(2024, 3, 19, 12), "c"),
    (None, datetime(2024, 3, 19), "n"),
    (4, None, "d"),
]


def spec(position, load_type, lookback=None, key=None, source="events", target="events", cdc="changed_at"):
    return TableSpec(
        spec_id=position, manifest="shop-sync", position=position, source_db="shop", source_schema="s",
        source_tname=source, target_db="lake_{{ENV}}", target_schema="stage", target_tname=target,
        load_type=load_type, cdc_column=cdc, lookback_days=lookback, primary_key=key,
    )


@pytest.mark.parametrize(
    "flag, load_type, lookback, key, extract, write",
    [
        ("Y", "append", 3, "id", "everything", "truncate"),
        ("N", "full", 3, "id", "everything", "truncate"),
        ("N", "append", 3, None, "lookback", "append"),
        ("N", "append", 3, "id", "lookback", "upsert"),
        ("N", "append", 0, None, "since", "append"),
        ("N", "append", None, "id", "since", "upsert"),
        ("N", "Full", None, None, "none", "none"),
        ("N", "append ", None, None, "none", "none"),
        ("N", None, None, None, "none", "none"),
    ],
)
def test_load_decision_table(flag, load_type, lookback, key, extract, write):
    plan = plan_load(spec(1, load_type, lookback, key), "prod", flag, date(2024, 3, 20), "2024-03-14 06:30:15")
    assert (plan.extract, plan.write) == (extract, write)
    assert plan.target == "lake_prod.stage.events"
    if extract == "lookback":
        assert plan.cutoff == datetime(2024, 3, 17)
    if extract == "since":
        assert plan.cutoff == datetime(2024, 3, 14, 6, 30, 15)


def test_spec_problems():
    assert spec_problem(spec(1, "other")) == "unknown_load_type"
    assert spec_problem(spec(1, "append", cdc=" ")) == "missing_cdc_column"
    assert spec_problem(spec(1, "append", key=" , ")) == "empty_key"
    assert spec_problem(spec(1, "full", cdc=None, key="")) is None
    with pytest.raises(InvalidSpecs):
        check_runnable([spec(1, "full"), spec(2, "append", key=",")], "N")
    check_runnable([spec(1, "full"), spec(2, "append", key=",")], "Y")


@pytest.fixture
def sources(spark):
    frames = {"events": spark.createDataFrame(ROWS, SOURCE)}

    def read(s: TableSpec):
        return frames[s.source_tname]

    return read


def run(job="shop-sync-prod", flag="N", start="2024-03-20 02:15:00", run_id=1):
    return SyncRun(job, "prod", "2024-03-20", start, start, run_id=run_id, force_full=flag)


def test_manifest_run_loads_in_order_and_records_the_run(spark, tmp_path, sources):
    lake = Lake(str(tmp_path / "lake"))
    ledger = lake.ledger_path()
    manifest = [
        spec(1, "full", target="events_full"),
        spec(2, "append", lookback=2, target="events_log"),
        spec(3, "append", key="id", target="events_keyed"),
        spec(4, "append", lookback=1, key="id, id", target="events_keyed2"),
        spec(5, "other", target="nothing"),
    ]
    result = run_sync_job(spark, manifest, sources, lake, run(), ledger_path=ledger)
    got = [(o.position, o.mode, o.row_count, o.status) for o in result.outcomes]
    assert got == [(1, "full", 5, "loaded"), (2, "append", 3, "loaded"), (3, "upsert", 4, "loaded"),
                   (4, "upsert", 2, "loaded"), (5, "skipped", None, "skipped")]
    stamp = {r["_LOAD_TIMESTAMP"] for r in read_target(spark, lake.path("lake_prod.stage.events_full")).collect()}
    assert stamp == {datetime(2024, 3, 20, 2, 15)}
    recorded = read_target(spark, ledger).collect()
    assert [(r["state"], r["started_on"]) for r in recorded] == [("SUCCEEDED", datetime(2024, 3, 20, 2, 15))]
    assert result.audit(spark).count() == 5
    assert [(r["job_name"], r["n_runs"]) for r in duration_profile(read_target(spark, ledger)).collect()] == [("shop-sync-prod", 1)]


def test_a_second_run_resumes_from_the_first_runs_start(spark, tmp_path, sources):
    lake = Lake(str(tmp_path / "lake"))
    ledger = lake.ledger_path()
    manifest = [spec(1, "append", key="id", target="keyed")]
    first = run_sync_job(spark, manifest, sources, lake, run(start="2024-03-18 00:00:00"), ledger_path=ledger)
    assert first.outcomes[0].row_count == 4
    second = run_sync_job(spark, manifest, sources, lake, run(start="2024-03-19 06:00:00", run_id=2), ledger_path=ledger)
    assert second.begin_time == datetime(2024, 3, 18)
    assert second.outcomes[0].row_count == 3
    keyed = read_target(spark, lake.path("lake_prod.stage.keyed"))
    assert keyed.where("id IS NULL").count() == 2


def test_a_failed_load_stops_the_job_and_keeps_earlier_targets(spark, tmp_path, sources):
    lake = Lake(str(tmp_path / "lake"))
    ledger = lake.ledger_path()
    manifest = [spec(1, "full", target="first"), spec(2, "full", source="missing", target="second"), spec(3, "full", target="third")]
    result = run_sync_job(spark, manifest, sources, lake, run(flag="Y"), ledger_path=ledger)
    assert [(o.position, o.status) for o in result.outcomes] == [(1, "loaded"), (2, "failed")]
    assert result.outcomes[1].row_count is None
    assert read_target(spark, lake.path("lake_prod.stage.first")).count() == 5
    state = read_target(spark, ledger).collect()[0]
    assert state["state"] == "FAILED" and state["error_message"].startswith("KeyError")
    again = run_sync_job(spark, [spec(1, "append", target="x")], sources, lake, run(run_id=2), ledger_path=ledger)
    assert again.begin_time == datetime(2024, 1, 1)


def test_invalid_specs_fail_before_any_write(spark, tmp_path, sources):
    lake = Lake(str(tmp_path / "lake"))
    manifest = [spec(1, "full", target="first"), spec(2, "append", key=" ", target="second")]
    with pytest.raises(InvalidSpecs):
        run_sync_job(spark, manifest, sources, lake, run(), ledger_path=lake.ledger_path())
    assert not (tmp_path / "lake").exists()


def test_dry_run_reports_every_entry_and_writes_nothing(spark, tmp_path, sources):
    manifest = [
        spec(1, "full", target="a"),
        spec(2, "append", lookback=2, target="b"),
        spec(3, "append", key="id", source="missing", target="c"),
        spec(4, "other", target="d"),
    ]
    got = [tuple(r) for r in dry_run(spark, manifest, sources, run()).orderBy("position").collect()]
    assert [(g[0], g[3], g[4], g[6], g[7]) for g in got] == [
        (1, "everything", "truncate", 5, "ready"),
        (2, "lookback", "append", 3, "ready"),
        (3, "since", "upsert", None, "missing_source"),
        (4, "none", "none", None, "skipped"),
    ]
    assert got[1][5] == datetime(2024, 3, 18) and got[2][5] == datetime(2024, 1, 1)
    assert not any(tmp_path.iterdir())


def test_dry_run_names_the_error_of_a_bad_change_column(spark, sources):
    status = dry_run(spark, [spec(1, "append", cdc="no_such_column")], sources, run()).first()["status"]
    assert status not in ("ready", "missing_source") and "no_such_column" in status
