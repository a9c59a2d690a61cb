"""Stored geocoder replies: only a whole, valid reply with exactly two numbers gives a point."""

from __future__ import annotations

import datetime as dt

from flatvault.operators.coordinates import parsed_replies

OK = '{"response":{"GeoObjectCollection":{"featureMember":[{"GeoObject":{"Point":{"pos":"39.5 47.25"}}},{"GeoObject":{"Point":{"pos":"1 2"}}}]}}}'
CUT = OK.index('"pos":"39.5 47.25"') + len('"pos":"39.5 47.25"') + 3


def test_reply_cases(spark):
    # Made-up replies for the test, including broken ones.
    bodies = [
        ("ok", OK, (47.25, 39.5)),
        ("truncated after the point", OK[:CUT], (None, None)),
        ("empty members", '{"response":{"GeoObjectCollection":{"featureMember":[]}}}', (None, None)),
        ("rate limited", '{"statusCode":429,"error":"Too Many Requests"}', (None, None)),
        ("three numbers", OK.replace("39.5 47.25", "39.5 47.25 1"), (None, None)),
        ("one number", OK.replace("39.5 47.25", "39.5"), (None, None)),
        ("empty", "", (None, None)),
        ("negative", OK.replace("39.5 47.25", "-70.1 -33.45"), (-33.45, -70.1)),
    ]
    assert '"pos":"39.5 47.25"' in OK[:CUT]
    df = spark.createDataFrame([(q, dt.datetime(2026, 2, 1), b) for q, b, _ in bodies], "query string, requested_at timestamp_ntz, body string")
    got = {r["query"]: (r["latitude"], r["longitude"], r["found"]) for r in parsed_replies(df).collect()}
    for q, _, (lat, lon) in bodies:
        assert got[q] == (lat, lon, lat is not None), q
