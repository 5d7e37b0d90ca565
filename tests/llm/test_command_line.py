"""Tests for the corpus job CLI."""

import pandas as pd
import pytest

from wickline.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_job_writes_output(data_dir, tmp_path):
    main(["url_verdicts", "--data", data_dir, "--output", str(tmp_path / "verdicts")])
    assert len(pd.read_parquet(tmp_path / "verdicts")) == len(
        pd.read_parquet(f"{data_dir}/pages.parquet")
    )
