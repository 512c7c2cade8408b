import os
from pathlib import Path

import pytest

from fundtrail.sources import files
from tests.support import explain_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Record the query plan of every intermediate table that is written."""
    plans, original_write = [], files.write_parquet

    def recording_write(df, path, **options):
        plans.append(explain_plan(df))
        return original_write(df, path, **options)

    monkeypatch.setattr(files, "write_parquet", recording_write)
    return plans


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
