import datetime as dt
import os
import tempfile

import pytest
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table


def test_a_version_in_use_or_of_another_run_is_not_cleared(spark):
    root = tempfile.mkdtemp(prefix="run-")
    own, other = (versioned.OwnVersions(spark, root) for _ in range(2))
    name = own.new("1")
    versioned.publish(spark.range(3), root, version=name)
    assert not other.clear(name)
    with versioned.reading(spark, root, name) as path:
        assert not own.clear(name)
        assert spark.read.parquet(path).count() == 3
    assert versioned.committed_versions(spark, root) == [name]
    assert own.clear(name) and not os.path.exists(f"{root}/{name}")
    with pytest.raises(FileNotFoundError), versioned.reading(spark, root, name):
        pass
