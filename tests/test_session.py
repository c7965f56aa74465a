"""Where jobs put their tables when the session names no shared folder."""

from types import SimpleNamespace

import pytest

from tripyard.session import shared_dir


def test_a_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        nothing = SimpleNamespace(isDefined=lambda: False)
        context = SimpleNamespace(master=master, _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: nothing)))
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(SimpleNamespace(conf={}, sparkContext=context))
