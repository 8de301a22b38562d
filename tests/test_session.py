"""Where intermediate data may be written."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from textgate.session import checkpoint_root


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None,
                              getConf=lambda: SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
