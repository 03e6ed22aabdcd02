"""Streams over many small files: the files share a batch instead of paying for one each."""

from __future__ import annotations

import pytest
from purchase_rows import EDGE_ROWS, make_purchases
from test_csv_loading import FILES, lines_frame

from tillroll import tasks
from tillroll.plans import storage
from tillroll.session import job_folder


@pytest.mark.parametrize("job", ["stream_sales_breakdowns", "stream_filtered_kpis", "stream_publish_files", "stream_kpi_summary"])
def test_small_files_share_a_batch(spark, tmp_path, job):
    make_purchases(spark, EDGE_ROWS).repartition(3).write.parquet(f"{tmp_path}/purchases.parquet")
    lines_frame(spark, FILES).repartition(3).write.parquet(f"{tmp_path}/purchase_files.parquet")
    filters = spark.createDataFrame([(1, "location", "Montana")], "filter_id long, dimension string, value string")
    filters.write.parquet(f"{tmp_path}/saved_filters.parquet")
    assert getattr(tasks, job)(spark, str(tmp_path)).count() > 0
    assert storage.committed_runs(spark, job_folder(spark, job, str(tmp_path))).count() == 1
