"""Test that independent steps run concurrently."""

from pathlib import Path
from types import SimpleNamespace

from stakeline.streaming.ratings import ConformedQuality
from stakeline.streaming.replay import replay


def test_next_delivery_is_staged_while_current_one_is_processed(
    project, sample, monkeypatch
):
    def record_dir_counts() -> None:
        inbox = Path(project.inbox("quality_snapshots"))
        dir_counts.append(
            tuple(
                len(list(inbox.glob(pattern))) for pattern in ("replay-*", "_replay-*")
            )
        )

    def fake_start():
        record_dir_counts()
        return SimpleNamespace(awaitTermination=record_dir_counts)

    job, dir_counts = ConformedQuality(project), []
    monkeypatch.setattr(job, "start", fake_start)
    replay(job, sample)
    assert dir_counts == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 0)]
