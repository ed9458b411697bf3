"""Test that writers overwrite only their own previous output."""

from __future__ import annotations

import pytest

from ebbwatch.errors import OutputConflictError
from ebbwatch.sources.parquet import read_table, write_table


@pytest.mark.parametrize(("write", "read"), [(write_table, read_table)])
def test_overwrites_previous_output(spark, tmp_path, write, read):
    for n_rows in (5, 2):
        write(spark.range(n_rows), str(tmp_path))
    assert read(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("write", [write_table])
@pytest.mark.parametrize("target", ["", "raw", "raw/export.csv"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    export_path = tmp_path / "raw" / "export.csv"
    export_path.parent.mkdir()
    export_path.write_text("id\n7\n")
    with pytest.raises(OutputConflictError):
        write(spark.range(1), str(tmp_path / target))
    assert export_path.read_text() == "id\n7\n"
