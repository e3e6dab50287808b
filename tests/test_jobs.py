import tempfile

import pytest

from reelhouse.operators import landing
from reelhouse.plans import catalogue
from reelhouse.session import table_root
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table


def test_a_second_run_replaces_the_table_of_the_first(spark, sf001):
    root = table_root(spark, sf001, "mart_characters")
    seen = []
    for _ in range(2):
        rows = catalogue.build_mart_characters(spark, sf001).count()
        assert versioned.read_current(spark, root).count() == rows
        seen.append(versioned.current_version(spark, root))
    assert seen[0] < seen[1]
