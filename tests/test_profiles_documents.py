"""Profiles, dashboard documents and the refresh on the smallest tables."""

import glob
import json

import pytest
from tillroll.plans import  refresh


def test_refresh_stops_at_the_first_failure(spark, monkeypatch):
    ran = []

    def step(name, fails=False):
        def job(spark, source_dir):
            ran.append(name)
            if fails:
                raise RuntimeError(name)
            return spark.range(3)
        return name, job

    monkeypatch.setattr(refresh, "STEPS", (step("one"), step("two")))
    done = refresh.run_full_refresh(spark, "unused").collect()
    assert [(r.step, r.job, r.result_rows) for r in done] == [(1, "one", 3), (2, "two", 3)]
    monkeypatch.setattr(refresh, "STEPS", (step("three"), step("broken", fails=True), step("never")))
    with pytest.raises(RuntimeError, match="broken"):
        refresh.run_full_refresh(spark, "unused")
    assert ran == ["one", "two", "three", "broken"]
