"""Tests for incremental landing folder loads. Files are synthetic, some deliberately malformed."""

import gzip
import os

from tenorlake.cli import main
from tenorlake.tables import EXCHANGE_RATE, REJECTED_LINES
from tests.faults import stopped_before_commit
from tests.sample_tables import write_text


def read_rates_by_tenor(lake):
    return dict(lake.read(EXCHANGE_RATE).select("tenor", "rate").collect())


def test_restart_with_same_run_id_ingests_new_files(lake, tmp_path):
    command = [
        "sync-folder",
        str(tmp_path / "in"),
        "--lake",
        lake.root,
        "--run-id",
        "night",
    ]
    write_text(tmp_path / "in/kind=points/a.csv", "Date,JPY\n2024-01-02,-1\nnever,1")
    with stopped_before_commit(EXCHANGE_RATE):
        main(command)
    write_text(tmp_path / "in/kind=spot/b.csv", "Date,JPY\n2024-01-02,141")
    main(command)
    assert read_rates_by_tenor(lake) == {"spot": 141, "3M": 140}
    assert lake.read(REJECTED_LINES).count() == 1
