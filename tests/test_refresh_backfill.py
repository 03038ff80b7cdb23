"""Test that a refresh can backfill historical snapshots into the store."""

from threading import Barrier

from stakeline.home_health import PANEL_SOURCES
from stakeline.plans import queries, refresh


def test_backfill_runs_concurrently_with_discovery_and_before_pull(
    spark, sample, monkeypatch
):
    def import_after_barrier(
        store, tables, import_tables=refresh.import_snapshot_tables
    ):
        start_barrier.wait()
        import_tables(store, tables)

    def record_stored_sources(project, *_, **__):
        stored_sources.update(
            snapshot.source_key for snapshot in project.store.snapshots()
        )

    start_barrier = Barrier(2, timeout=60)
    stored_sources = set()
    monkeypatch.setattr(refresh, "discover", lambda *_: start_barrier.wait())
    monkeypatch.setattr(refresh, "import_snapshot_tables", import_after_barrier)
    monkeypatch.setattr(refresh, "pull", record_stored_sources)
    monkeypatch.setattr(refresh, "build_from_store", lambda project: None)
    queries.run_refresh(spark, sample)
    assert stored_sources == set(PANEL_SOURCES)
