"""Tests for versioned output, upserts, the shared scratch directory and the weights table."""

from types import SimpleNamespace

import numpy as np
import pytest

from fundtrail.sources import scratch, upserts
from tests.support import collect_tuples

ROW_SCHEMA = {"acct": "string", "value": "int"}


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
