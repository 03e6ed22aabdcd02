"""CSV drop-file parsing and strict typing against Python's csv module."""

from __future__ import annotations

import csv
import decimal
import re

import pyarrow.parquet as pq

from tillroll.operators.ingest import load_typed_lines, normalize_sales
from tillroll.schema import SOURCE_HEADERS
from tillroll.sources.csv_drops import csv_ingest

HEADER = ",".join(h for h, _, _ in SOURCE_HEADERS)
NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def good_line(cid="5001", age="25", amount="26", item="Hat"):
    values = [cid, age, "Female", item, "Accessories", amount, "Maine", "M", "Red", "Fall", "4.1", "Yes",
              "Cash", "Express", "No", "No", "12", "Cash", "Weekly"]
    return ",".join(values)


# Made-up drop files for the test, each a list of lines (line 1 the header).
FILES = {
    "a.csv": [HEADER, good_line(), good_line(item='"The ""Classic"" Tee"'), good_line(item='"Scarf, wool"')],
    "reordered.csv": [
        ",".join(h for h, _, _ in reversed(SOURCE_HEADERS)),
        ",".join(reversed(good_line().split(","))),
    ],
    "extra_note.csv": [HEADER + ",Store Note", good_line() + ',"note, with comma"'],
    "missing_amount.csv": [HEADER.replace(",Purchase Amount (USD)", ""), "1,2"],
    "lower_header.csv": [HEADER.replace("Customer ID", "customer id"), good_line()],
    "short_line.csv": [HEADER, good_line(), "1,2,3"],
    "float_age.csv": [HEADER, good_line(age="25.0", amount="26.0"), good_line(age="", cid="")],
    "bad_age.csv": [HEADER, good_line(age="abc")],
    "dollar.csv": [HEADER, good_line(amount="$45.00")],
    "empty_first_field.csv": [HEADER, good_line(cid="")],
    "long_quoted.csv": [HEADER, good_line(item='"' + "very long description, " * 2000 + '"')],
    "header_only.csv": [HEADER],
}


def brute_force(files):
    rows, rejected, typed, typed_rejected = [], set(), [], set()
    for name, lines in files.items():
        parsed = [next(csv.reader([line])) if line else [""] for line in lines]
        header = parsed[0]
        if any(h not in header for h, _, _ in SOURCE_HEADERS):
            rejected.add(name)
            continue
        if any(len(p) != len(header) for p in parsed[1:]):
            rejected.add(name)
            continue
        file_rows = []
        for no, p in enumerate(parsed[1:], start=2):
            values = [p[header.index(h)] or None for h, _, _ in SOURCE_HEADERS]
            file_rows.append((name, no, *values))
        rows += file_rows
        try:
            for r in file_rows:
                out = list(r[:2])
                for (_, _, t), v in zip(SOURCE_HEADERS, r[2:]):
                    if t == "string" or v is None:
                        out.append(v)
                    elif not NUMBER.match(v):
                        raise ValueError(v)
                    elif t == "double":
                        out.append(float(v))
                    else:
                        out.append(int(decimal.Decimal(v).quantize(decimal.Decimal(1), rounding="ROUND_HALF_UP")))
                typed.append(tuple(out))
        except ValueError:
            typed_rejected.add(name)
            typed[:] = [t for t in typed if t[0] != name]
    return rows, rejected, typed, rejected | typed_rejected


def lines_frame(spark, files):
    data = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(data, "file_name string, line_no int, line string").repartition(3)


def test_parsing_and_rejections_match_csv_module(spark):
    ingested = csv_ingest(lines_frame(spark, FILES))
    exp_rows, exp_rejected, exp_typed, exp_typed_rejected = brute_force(FILES)
    assert sorted(tuple(r) for r in ingested.rows.collect()) == sorted(exp_rows)
    assert {r.file_name for r in ingested.rejected.collect()} == exp_rejected
    typed = normalize_sales(ingested)
    assert sorted(tuple(r) for r in typed.rows.collect()) == sorted(exp_typed)
    reasons = {r.file_name: r.reason for r in typed.rejected.collect()}
    assert set(reasons) == exp_typed_rejected
    assert "abc" in reasons["bad_age.csv"] and "$45.00" in reasons["dollar.csv"]
    assert reasons["missing_amount.csv"] == "missing column: Purchase Amount (USD)"


def test_quoted_text_kept_as_written(spark):
    rows = {r.line_no: r for r in csv_ingest(lines_frame(spark, {"a.csv": FILES["a.csv"]})).rows.collect()}
    assert rows[3].item_purchased == 'The "Classic" Tee'
    assert rows[4].item_purchased == "Scarf, wool"


def test_real_drop_files_match_csv_module(spark, small_dir):
    table = pq.read_table(f"{small_dir}/purchase_files.parquet").to_pylist()
    files = {}
    for r in sorted(table, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    exp_rows, exp_rejected, exp_typed, exp_typed_rejected = brute_force(files)
    lines = spark.read.parquet(f"{small_dir}/purchase_files.parquet")
    ingested = csv_ingest(lines)
    assert sorted(tuple(r) for r in ingested.rows.collect()) == sorted(exp_rows)
    assert {r.file_name for r in ingested.rejected.collect()} == exp_rejected
    typed = normalize_sales(ingested)
    assert sorted(tuple(r) for r in typed.rows.collect()) == sorted(exp_typed)
    assert {r.file_name for r in typed.rejected.collect()} == exp_typed_rejected


def test_single_pass_typing_equals_two_steps(spark, small_dir):
    for lines in (lines_frame(spark, FILES), spark.read.parquet(f"{small_dir}/purchase_files.parquet")):
        two_steps = normalize_sales(csv_ingest(lines))
        one_pass = load_typed_lines(lines)
        assert sorted(tuple(r) for r in one_pass.rows.collect()) == sorted(tuple(r) for r in two_steps.rows.collect())
        assert {r.file_name for r in one_pass.rejected.collect()} == {
            r.file_name for r in two_steps.rejected.collect()
        }
