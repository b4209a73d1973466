"""Scratch tables are cleaned up when the scope that created them exits."""

import pytest

from starhouse.sources.scratch import materialize, scratch_scope
from tests.support import list_scratch_folders


def test_scratch_scope_removes_only_its_own_tables_even_on_error(spark):
    unscoped_df = materialize(spark.range(1), "earlier")
    folders_before = list_scratch_folders(spark)
    with pytest.raises(OSError, match="power cut"), scratch_scope(spark, "outer"):
        outer_df = materialize(spark.range(2), "rows")
        with scratch_scope(spark, "inner"):
            materialize(outer_df, "rows")
        assert materialize(outer_df, "rows").count() == 2
        raise OSError("power cut")
    assert list_scratch_folders(spark) == folders_before
    assert materialize(unscoped_df, "later").count() == 1
    assert [
        name.partition("-")[0] for name in list_scratch_folders(spark) - folders_before
    ] == ["later"]
