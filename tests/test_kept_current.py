"""Results that must hold when rows tie, arrive late or are missing altogether."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import tasks
from tillroll.operators import breakdowns, kpis, stats
from tillroll.plans import upsert
from tillroll.streaming import kpis as stream_kpis

from purchase_rows import EDGE_ROWS, make_purchases
from test_csv_loading import FILES, HEADER, good_line, lines_frame


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_methods_tied_at_the_cut_merge_into_one_row(spark):
    amounts = {"Cash": 50.0, "Venmo": 40.0, "PayPal": 10.0, "Debit Card": 10.0, "Credit Card": 10.0}
    df = spark.createDataFrame(list(amounts.items()), "payment_method string, purchase_amount double")
    found = [(r.payment_method, r.transactions, r.total_sales) for r in breakdowns.payment_top_with_other(df, k=3).collect()]
    assert found == [("Cash", 1, 50.0), ("Venmo", 1, 40.0), ("Credit Card", 1, 10.0), ("Other Methods", 2, 20.0)]


@pytest.mark.parametrize("report", [stats.statistical_summary, stats.outlier_report])
def test_empty_table_still_has_a_row_for_each_column(edge, report):
    expected = [r.column_name for r in report(edge).collect()]
    rows = report(edge.where("false")).collect()
    assert [r.column_name for r in rows] == expected and len(rows) == 4
    assert all(r.outlier_rate is None and r.skewness is None for r in rows)


def test_upsert_applies_rows_that_share_the_last_arrival_time(spark, tmp_path):
    df = make_purchases(spark, EDGE_ROWS)  # all rows have one arrival time, and two are exact copies
    store = str(tmp_path / "upsert")
    for part in (df.limit(1), df.where("purchase_id < 106"), df, df):
        upsert.customer_value_upsert_run(spark, part, store)
    assert rowset(upsert.current_customer_value(spark, store)) == rowset(kpis.customer_value(df))


def test_upsert_applies_rows_once_in_a_repeated_hour(spark, tmp_path, time_zone):
    """On 2 November 2025, New York has the hour from 1 to 2 twice: 05:00 to 07:00 UTC."""
    minute = 60_000_000
    start = F.lit(1_762_059_600_000_000)  # 05:00 UTC
    df = make_purchases(spark, EDGE_ROWS).withColumn("ingested_at", F.timestamp_micros(start + (F.col("purchase_id") - 100) * 10 * minute))
    store = str(tmp_path / "upsert")
    for part in (df.where("purchase_id < 103"), df.where("purchase_id < 108"), df, df):
        upsert.customer_value_upsert_run(spark, part, store)
    assert rowset(upsert.current_customer_value(spark, store)) == rowset(kpis.customer_value(df))


def test_months_are_those_of_utc(spark, time_zone):
    times = [("2025-03-01T01:00:00Z", 5.0), ("2025-02-28T23:59:59.999999Z", 3.0), ("2025-03-31T23:00:00Z", None)]
    df = spark.createDataFrame(times, "at string, purchase_amount double").withColumn("purchased_at", F.to_timestamp("at"))
    assert [tuple(r) for r in breakdowns.sales_by_month(df).collect()] == [("2025-02", 3.0, 1), ("2025-03", 5.0, 2)]


def test_stream_follows_a_table_stored_as_a_folder(spark, tmp_path):
    df = make_purchases(spark, EDGE_ROWS)
    table, store = str(tmp_path / "purchases.parquet"), str(tmp_path / "store")
    for part in (df.where("purchase_id < 106"), df.where("purchase_id >= 106")):
        part.write.mode("append").parquet(table)
        found = stream_kpis.stream_kpi_summary(spark, str(tmp_path), "purchases.parquet", store)
        assert rowset(found) == rowset(kpis.kpi_summary(spark.read.parquet(table)))


def test_rejected_files_are_listed(spark, tmp_path):
    lines_frame(spark, FILES).write.parquet(str(tmp_path / "purchase_files.parquet"))
    for job in (tasks.csv_ingest, tasks.normalize_sales):
        loaded = {r.file_name for r in job(spark, str(tmp_path)).select("file_name").distinct().collect()}
        rejected = tasks.rejected_files(spark, str(tmp_path), job.__name__).collect()
        assert loaded and rejected and not loaded & {r[0] for r in rejected}
        assert all(all(r) for r in rejected)


def test_quoted_empty_field_is_null(spark, tmp_path):
    lines_frame(spark, {"quoted.csv": [HEADER, good_line(age='""')]}).write.parquet(str(tmp_path / "purchase_files.parquet"))
    assert tasks.normalize_sales(spark, str(tmp_path)).where(F.col("age").isNull()).count() == 1
