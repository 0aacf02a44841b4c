"""Tests that streaming jobs match batch results despite out-of-order input, restarts and failures."""

import random
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.tables import SCHEMAS
from linkwalk.streaming import edges
from tests.compare import assert_rows


def test_micro_batch_reads_only_affected_day_partitions(spark, tmp_path, monkeypatch):
    def make_batch_df(*days):
        return create_local_dataframe(
            spark,
            [(0, day, None, datetime(2025, 1, day)) for day in days],
            SCHEMAS["edges"],
        )

    job = edges.DailyLinkGiniJob(spark, str(tmp_path))
    job.process(make_batch_df(*range(1, 11)), 0)
    job.process(make_batch_df(11, 12), 1)
    gini_spy = Mock(wraps=edges.gini)
    monkeypatch.setattr(edges, "gini", gini_spy)
    job.process(make_batch_df(2, 20), 2)
    partitions_read = {
        path.split("/")[-2] for path in gini_spy.call_args.args[0].inputFiles()
    }
    assert partitions_read == {"seen_day=2025-01-02", "seen_day=2025-01-20"}
    expected = [(date(2025, 1, day), 1 + (day == 2)) for day in [*range(1, 13), 20]]
    assert_rows(job.result().select("seen_day", "n_links"), expected)
