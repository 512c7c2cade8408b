import os
from pathlib import Path

import pytest

from fundtrail.models.classifiers import Scorer
from tests.support import collect_tuples


@pytest.fixture
def fits(monkeypatch):
    """Record the training labels by account and the positive class weight for each ``Scorer.fit`` call."""
    calls, original_fit = [], Scorer.fit

    def recording_fit(classifier, train_df, feature_names, weight=1.0):
        calls.append((dict(collect_tuples(train_df.select("acct", "label"))), weight))
        return original_fit(classifier, train_df, feature_names, weight)

    monkeypatch.setattr(Scorer, "fit", recording_fit)
    return calls


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
