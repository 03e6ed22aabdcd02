"""Jobs that write tables: replacement, appends, upserts and streams.

Each job must give the same result as its batch operator over all rows, also
when a run stops after writing its output but before recording success.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.operators import kpis, selections
from tillroll.operators.ingest import normalize_sales
from tillroll.plans import publish, report, storage, upsert
from tillroll.sources.csv_drops import csv_ingest
from tillroll.streaming import breakdowns as stream_breakdowns
from tillroll.streaming import files as stream_files
from tillroll.streaming import kpis as stream_kpis
from tillroll.streaming.common import folded_deltas

from purchase_rows import EDGE_ROWS, make_purchases
from test_csv_loading import FILES, lines_frame


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Stop(Exception):
    """Raised to stop a run after its outputs are written."""


@pytest.fixture()
def stop_before_commit(monkeypatch):
    """Make the next commit fail once, as if the run stopped just before it."""
    real = storage.commit
    state = {"armed": True}

    def flaky(*args, **kwargs):
        if state["armed"]:
            state["armed"] = False
            raise Stop()
        return real(*args, **kwargs)

    monkeypatch.setattr(storage, "commit", flaky)
    return state


def test_publish_replaces_outputs(spark, tmp_path):
    lines = lines_frame(spark, FILES)
    out = str(tmp_path / "published")
    earlier = publish.publish_tables(spark, lines.where("file_name < 'b'"), out)
    first = rowset(publish.publish_tables(spark, lines, out).clean)
    again = publish.publish_tables(spark, lines, out)
    assert rowset(again.clean) == first
    # An earlier result is not disturbed by later ones.
    assert {r.file_name for r in earlier.clean.collect()} == {"a.csv"}
    assert rowset(again.clean) == rowset(normalize_sales(csv_ingest(lines)).rows)
    assert again.raw.count() == csv_ingest(lines).rows.count()
    flagged = spark.table("sales_enriched")
    assert "is_subscribed" in flagged.columns and flagged.count() == len(first)


def test_publish_removes_its_staged_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "fresh_folder", lambda spark, purpose: str(tmp_path / purpose))
    (tmp_path / "kept").mkdir()
    published = publish.publish_tables(spark, lines_frame(spark, FILES), str(tmp_path / "published"))
    assert published.clean.count() > 0
    assert sorted(p.name for p in tmp_path.iterdir()) == ["kept", "published"]


def test_incremental_publish_loads_each_file_once(spark, tmp_path, stop_before_commit):
    lines = lines_frame(spark, FILES)
    store = str(tmp_path / "incremental")
    early = lines.where("file_name < 'f'")
    with pytest.raises(Stop):
        publish.incremental_publish_run(spark, early, store)
    publish.incremental_publish_run(spark, early, store)
    publish.incremental_publish_run(spark, lines, store)
    publish.incremental_publish_run(spark, lines, store)
    assert rowset(publish.clean_table(spark, store)) == rowset(normalize_sales(csv_ingest(lines)).rows)
    rejected = {r.file_name for r in publish.rejected_files(spark, store).collect()}
    assert rejected == {r.file_name for r in normalize_sales(csv_ingest(lines)).rejected.collect()}


def test_upsert_runs_equal_customer_value(spark, tmp_path, stop_before_commit):
    # Rows arrive one day apart, in purchase id order.
    df = make_purchases(spark, EDGE_ROWS).withColumn(
        "ingested_at", F.expr("timestamp'2025-01-01 00:00:00' + make_interval(0, 0, 0, purchase_id - 100)")
    )
    store = str(tmp_path / "upsert")
    with pytest.raises(Stop):
        upsert.customer_value_upsert_run(spark, df, store, upto="2025-01-04 00:00:00")
    upsert.customer_value_upsert_run(spark, df, store, upto="2025-01-04 00:00:00")
    upsert.customer_value_upsert_run(spark, df, store, upto="2025-01-08 00:00:00")
    upsert.customer_value_upsert_run(spark, df, store)
    upsert.customer_value_upsert_run(spark, df, store)
    assert rowset(upsert.current_customer_value(spark, store)) == rowset(kpis.customer_value(df))


def write_file(df, path):
    pq.write_table(df.toArrow(), path, coerce_timestamps="us")


def test_streams_resume_and_count_each_row_once(spark, tmp_path, stop_before_commit):
    df = make_purchases(spark, EDGE_ROWS)
    first, second = df.where("purchase_id < 106"), df.where("purchase_id >= 106")
    folder = tmp_path / "incoming"
    folder.mkdir()
    filters = spark.createDataFrame(
        [(1, "location", "Montana"), (2, "category", "Clothing")], "filter_id long, dimension string, value string"
    )
    write_file(first, str(folder / "purchases-0001.parquet"))
    kpi_store, sel_store, brk_store = (str(tmp_path / n) for n in ("kpi", "sel", "brk"))
    with pytest.raises(Exception):
        stream_kpis.stream_kpi_summary(spark, str(folder), "purchases-*.parquet", kpi_store)
    stream_kpis.stream_kpi_summary(spark, str(folder), "purchases-*.parquet", kpi_store)
    stream_kpis.stream_filtered_kpis(spark, str(folder), "purchases-*.parquet", filters, sel_store)
    stream_breakdowns.stream_sales_breakdowns(spark, str(folder), "purchases-*.parquet", brk_store)
    write_file(second, str(folder / "purchases-0002.parquet"))
    got = stream_kpis.stream_kpi_summary(spark, str(folder), "purchases-*.parquet", kpi_store)
    assert rowset(got) == rowset(kpis.kpi_summary(df))
    got = stream_kpis.stream_filtered_kpis(spark, str(folder), "purchases-*.parquet", filters, sel_store)
    assert rowset(got) == rowset(selections.filtered_kpis(df, filters))
    got = stream_breakdowns.stream_sales_breakdowns(spark, str(folder), "purchases-*.parquet", brk_store)
    expected = []
    for col in ("location", "category", "season"):
        for r in df.groupBy(col).agg({"purchase_amount": "sum", "*": "count"}).collect():
            expected.append((col, r[0], r[1], r[2]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(b, v, s, n) for b, v, s, n in expected], key=repr
    )


def test_stream_publish_files(spark, tmp_path, stop_before_commit):
    folder = tmp_path / "drops"
    folder.mkdir()
    names = sorted(FILES)
    for i, part in enumerate((names[:5], names[5:])):
        subset = {n: FILES[n] for n in part}
        write_file(lines_frame(spark, subset).orderBy("file_name", "line_no"), str(folder / f"lines-{i}.parquet"))
    store = str(tmp_path / "stream_files")
    with pytest.raises(Exception):
        stream_files.stream_publish_files(spark, str(folder), "lines-*.parquet", store)
    got = stream_files.stream_publish_files(spark, str(folder), "lines-*.parquet", store)
    expected = normalize_sales(csv_ingest(lines_frame(spark, FILES)))
    assert rowset(got) == rowset(expected.rows)
    rejected = {r.file_name for r in stream_files.rejected_files(spark, store).collect()}
    assert rejected == {r.file_name for r in expected.rejected.collect()}


def test_drop_file_split_over_part_files(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    lines, store = lines_frame(spark, FILES), str(tmp_path / "split_files")
    # Headers and first lines come first, so every file with more lines is continued by the second call.
    for i, part in enumerate(("line_no <= 2", "line_no > 2")):
        write_file(lines.where(part).orderBy("file_name", "line_no"), str(folder / f"lines-{i}.parquet"))
        got = stream_files.stream_publish_files(spark, str(folder), "lines-*.parquet", store)
        expected = normalize_sales(csv_ingest(lines if i else lines.where(part)))
        assert rowset(got) == rowset(expected.rows)
        assert rowset(stream_files.rejected_files(spark, store)) == rowset(expected.rejected)


def test_executive_report_rerun_gives_same_rows(spark, tmp_path, edge):
    first = rowset(report.executive_report(spark, edge, str(tmp_path)))
    assert rowset(report.executive_report(spark, edge, str(tmp_path))) == first
    sections = {r[0] for r in first}
    assert len(sections) == 10
    overview = [r for r in first if r[0] == "dataset_overview" and r[2] == "column_names"]
    assert overview[0][4].startswith("purchase_id, customer_id, age")


def test_stream_deltas_fold_into_snapshots(spark, tmp_path):
    df = make_purchases(spark, EDGE_ROWS)
    folder = tmp_path / "incoming"
    folder.mkdir()
    for i, part in enumerate(("purchase_id < 104", "purchase_id >= 104 AND purchase_id < 108", "purchase_id >= 108")):
        write_file(df.where(part), str(folder / f"purchases-{i}.parquet"))
    store = str(tmp_path / "kpi")
    stream_kpis.stream_kpi_summary(spark, str(folder), "purchases-*.parquet", store)
    schema = "customer_id bigint, rows bigint, amount_sum double, amount_count bigint"
    measures = ["rows", "amount_sum", "amount_count"]
    folded = folded_deltas(spark, store, "customer_deltas", schema, ["customer_id"], measures, fold_every=2)
    assert rowset(folded) == rowset(
        df.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("purchase_amount").alias("amount_sum"),
            F.count("purchase_amount").alias("amount_count"),
        )
    )
    assert (tmp_path / "kpi" / "customer_deltas_snapshot" / "upto=2").exists()
    assert rowset(stream_kpis.current_kpi_summary(spark, store)) == rowset(kpis.kpi_summary(df))
