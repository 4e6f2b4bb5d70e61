"""CSV scans keep text exact and tell null from empty text."""

import tempfile

from mercato.sources.csv import scan_csv, scan_csv_typed, sink_csv


def test_csv_round_trip_keeps_text(spark):
    # Made-up text with quotes, line breaks, blanks and an emoji.
    df = spark.createDataFrame([("a,b", ' q"x" ', None, 1, "\r\nline\ttab 😀 "), ("", "", "NA", None, "x")],
                               "a string, b string, c string, n int, t string")
    path = tempfile.mkdtemp(prefix="mercato-csv-", dir="/tmp") + "/t"
    sink_csv(df, path)
    back = scan_csv_typed(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    na = scan_csv(spark, path)
    assert sorted([r.c for r in na.collect()], key=str) == [None, None]
