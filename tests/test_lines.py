from __future__ import annotations

import os

from sylva.operators.numbering import head_in_order, with_row_id
from sylva.sources import delimited, feed


def test_numbering_ignores_partitioning(spark):
    rows = [(f"f{i % 3}", i // 3 + 1) for i in range(200)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT")
    a = {(r.file_name, r.line_no): r.row_id for r in with_row_id(df, ["file_name", "line_no"]).collect()}
    b = {(r.file_name, r.line_no): r.row_id
         for r in with_row_id(df.repartition(7), ["file_name", "line_no"], partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(200))
    head = head_in_order(df.repartition(5), 70).collect()
    assert sorted(r.row_id for r in head) == list(range(70))
    assert {(r.file_name, r.line_no) for r in head} == {k for k, v in a.items() if v < 70}


def _lines(spark, texts, file_name="f.csv"):
    rows = [(i, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING")


def test_csv_rules_on_odd_lines(spark):
    # Made-up survey lines for the test, one per rule.
    good = ",".join(["1"] * 54 + ["7"])
    texts = [
        good,                                   # valid
        good + "\r",                            # one trailing CR is dropped
        " 2 ,\t3," + ",".join(["0"] * 52) + ",1",  # spaces and tabs around fields
        "",                                     # blank
        " \t\r",                                # blank
        ",".join(["1"] * 54),                   # 54 fields
        ",".join(["1"] * 56),                   # 56 fields
        good.replace("1,", "12.5,", 1),         # decimal
        good.replace("1,", "1e3,", 1),          # exponent
        good.replace("1,", "NA,", 1),           # token
        good.replace("1,", ",", 1),             # empty field
        good.replace("1,", "１,", 1),       # full-width digit
        good.replace("1,", "99999999999,", 1),  # does not fit INT
        ",".join(["1"] * 54 + ["8"]),           # class 8
        ",".join(["1"] * 54 + ["0"]),           # class 0
        good.replace(",", ";"),                 # other separator
        good + "\r\r",                          # only one CR is dropped
    ]
    out = delimited.csv_checked(_lines(spark, texts)).orderBy("line_no").collect()
    reasons = [r.reason for r in out]
    assert reasons == [None, None, None, "blank", "blank", "field_count", "field_count",
                       "not_integer", "not_integer", "not_integer", "not_integer",
                       "not_integer", "not_integer", "label_range", "label_range",
                       "field_count", "not_integer"]
    assert out[2].features[:2] == [2.0, 3.0] and out[2].label == 1


def test_feed_rules_on_odd_lines(spark):
    # Made-up feed lines for the test.
    vals = " ".join(["1"] * 54)
    labeled = [f"3,{vals}", f"3,{vals}  ", f"3.0,{vals}\r", f"8,{vals}", f"3,{vals} NaN",
               f"3,{vals[:-2]}", "3," + vals.replace("1", "", 1), ""]
    got = [r.reason is None for r in feed.labeled_checked(_lines(spark, labeled)).orderBy("line_no").collect()]
    assert got == [True, True, True, False, False, False, False, False]
    libsvm = ["2 1:5 3:-7", "2", "2 1:5 1:6", "2 0:1", "2 55:1", "2 1:", "2 1:5 x", "2 1:5 2:NaN",
              "2.0 54:1 \r"]
    rows = feed.libsvm_checked(_lines(spark, libsvm)).orderBy("line_no").collect()
    assert [r.reason is None for r in rows] == [True, True, False, False, False, False, False, False, True]
    assert rows[0].features[:3] == [5.0, 0.0, -7.0] and len(rows[0].features) == 54
    ok = "0 3 " + " ".join(["0.5"] * 54)
    indexed = [ok, ok + "\r", "0 3 " + " ".join(["1.0E-4"] * 54), "0 9 " + " ".join(["0.5"] * 54),
               ok + " 1", "x " + ok[2:], ok.replace("0.5", "inf", 1)]
    rows = feed.indexed_checked(_lines(spark, indexed)).orderBy("line_no").collect()
    assert [r.reason is None for r in rows] == [True, True, True, False, False, False, False]
    assert rows[2].features[0] == 1e-4


def test_indexed_copies_dropped_once(spark):
    ok = "0 3 " + " ".join(["0.5"] * 54)
    other = "0 4 " + " ".join(["0.25"] * 54)
    df = _lines(spark, [ok, ok, other, ok])
    rows = feed.read_indexed_text(df).collect()
    assert sorted(r.label for r in rows) == [3, 4]
