"""Where jobs write: one fresh folder per run, or a fixed one per run name."""

from __future__ import annotations

import pytest

from countwise.plans.workspace import ROOT_NAME, run_folder, shared_root


def test_run_folders(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(f"{root}/{ROOT_NAME}/job/")
    assert run_folder(spark, "job", "daily") == run_folder(spark, "job", "daily") == f"{root}/{ROOT_NAME}/job/daily"
    for bad in ("", "a/b", "..", ".hidden"):
        with pytest.raises(ValueError):
            run_folder(spark, "job", bad)
