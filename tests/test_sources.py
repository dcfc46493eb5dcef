"""Source readers over small files the tests write themselves (made-up rows)."""

from __future__ import annotations

import os
import tempfile

from farebox.sources.landed import scan_parquet_prefix
from tests.test_streaming import trip, write_object


def test_prefix_scan_is_case_sensitive_and_names_rows(spark):
    folder = tempfile.mkdtemp(prefix="prefix-scan-")
    os.makedirs(folder + "-staging")
    write_object(spark, folder, "yellow_a.parquet", [trip("2024-01-01 10:00:00"), trip("2024-01-01 10:00:00")])
    write_object(spark, folder, "Yellow_b.parquet", [trip("2024-01-01 11:00:00")])
    write_object(spark, folder, "green_c.parquet", [trip("2024-01-01 12:00:00")])
    df = scan_parquet_prefix(spark, folder, "yellow_")
    assert df.columns[-1] == "source_file" and len(df.columns) == 20
    assert sorted(r.source_file for r in df.collect()) == ["yellow_a.parquet", "yellow_a.parquet"]
