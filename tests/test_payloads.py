import pytest
from pyspark.sql import functions as F

from moodtide.operators.records import decode_records, parse_scores


def records(spark, values):
    rows = [(None if v is None else bytearray(v), 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint").withColumn(
        "timestamp", F.current_timestamp()
    )


def test_number_strings(spark):
    values = [b"0.5", b" 0.5 ", b"5e-05", b"5.0E-5", b"+0.4", b"0.61\n", b"1", b"0", b"",
              b"abc", b"0,5", b"0.7f", b"null", b"NaN", b"Infinity", b"-inf", b"1.5", b"-0.25", b"\xc3\x28", None]
    got = {r["offset"]: (r["score"], r["reason"]) for r in parse_scores(records(spark, values)).collect()}
    assert got[0] == (0.5, None) and got[1] == (0.5, None)
    assert got[2][0] == pytest.approx(0.00005) and got[3][0] == pytest.approx(0.00005)
    assert got[4] == (0.4, None) and got[5] == (0.61, None) and got[6] == (1.0, None) and got[7] == (0.0, None)
    for i in (8, 9, 10, 11, 12, 15):
        assert got[i] == (None, "not_a_number"), values[i]
    for i in (13, 14, 16, 17):
        assert got[i] == (None, "out_of_range"), values[i]
    assert got[18] == (None, "not_utf8") and got[19] == (None, "missing")


def test_utf8_decoding_rejects_malformed_sequences(spark):
    # made-up byte strings: valid text, a byte-order mark, and broken encodings
    values = [b"hi", b"\xef\xbb\xbfhi", b"", b"\xc3\x28", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"caf\xe9", None]
    got = {r["offset"]: (r["text"], r["reason"]) for r in decode_records(records(spark, values)).collect()}
    assert got[0] == ("hi", None) and got[1] == ("﻿hi", None) and got[2] == ("", None)
    for i in (3, 4, 5, 6, 7):
        assert got[i] == (None, "not_utf8"), values[i]
    assert got[8] == (None, "missing")
