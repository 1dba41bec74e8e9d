"""Tables are found as files or folders, by plain paths and by URIs."""

from __future__ import annotations

import pytest

from bizlink.sources.tables import read_table


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("folder", ["made_up", "made_up.parquet"])
def test_table_is_found_under_either_name(spark, tmp_path, scheme, folder):
    spark.range(3).write.parquet(f"{tmp_path}/{folder}")
    assert read_table(spark, f"{scheme}{tmp_path}/", "made_up").count() == 3
