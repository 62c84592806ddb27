"""Copies of frames are written once and removed on request."""

from __future__ import annotations

import os

from retail_analytics import session


def test_copies_are_removed_on_request(spark, monkeypatch):
    monkeypatch.setattr(session, "_written", [])
    copy = session.materialize(spark.range(5).toDF("n"))
    folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
    assert copy.count() == 5 and os.path.isdir(folder)
    assert session.remove_copies(spark) == 1
    assert not os.path.exists(folder) and session.remove_copies(spark) == 0
