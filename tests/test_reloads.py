"""Rerunning a job, in the same directory or on different files, produces results for the current input."""

import pytest

from barcube.plans import loads
from tests.building import assign_seq, bar, write_dataset


@pytest.mark.parametrize(("job", "rows"), [(loads.retain_latest_facts, 30)])
def test_rerun_in_same_directory_reflects_new_input(spark, tmp_path, job, rows):
    for bar_count, volume, expected in [(64, 1, 0), (65, 0, rows)]:
        data_dir = write_dataset(
            tmp_path,
            bars=assign_seq(bar("A", n, volume=volume) for n in range(bar_count)),
        )
        assert job(spark, data_dir, str(tmp_path / "out")).count() == expected
