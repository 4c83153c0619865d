from skytrack.operators import api

# Poll bodies below are made up for the test; several are deliberately broken.
BODIES = [
    (0, 1, 200, '{"message": "success", "timestamp": 100, "position": {"latitude": "48.2500", "longitude": "11.5"}}'),
    (1, 1, 200, '{"timestamp": 101, "position": {"latitude": 48.25, "longitude": -3}}'),
    (2, 1, 200, '{"timestamp": 102, "position": {"latitude": " 1.5 ", "longitude": "N/A"}}'),
    (3, 1, 200, '{"timestamp": 103, "position": null}'),
    (4, 1, 200, '{"position": {"latitude": "1", "longitude": "2"}}'),
    (5, 1, 200, '{"timestamp": 100, "position": {"latitude": "48.2'),
    (6, 1, 503, '<html>unavailable</html>'),
    (7, 1, 200, ''),
    (8, 1, 200, None),
    (9, 1, 200, '{"message": "success", "timestamp": 100, "position": {"latitude": "48.2500", "longitude": "11.5"}}'),
    (10, 2, 429, '{"message": "slow down"}'),
    (11, 1, 200, '{"timestamp": 1.5, "position": {"latitude": "1", "longitude": "2"}}'),
]


def payloads(spark):
    import datetime as dt
    rows = [(p, o, dt.datetime(2025, 1, 1, 0, 0, p), s, b) for p, o, s, b in BODIES]
    return spark.createDataFrame(rows, "poll_id long, object_id long, polled_at timestamp, http_status int, body string")


def test_normalize_accepts_only_complete_numeric_fixes(spark):
    out = {r["poll_id"]: r for r in api.normalize_api_payload(payloads(spark)).collect()}
    assert out[0]["accepted"] and out[0]["latitude"] == 48.25 and out[0]["altitude"] == 408.0 and out[0]["id"] == 1
    assert out[1]["accepted"] and out[1]["longitude"] == -3.0
    assert out[2]["latitude"] == 1.5 and out[2]["longitude"] is None and not out[2]["accepted"]
    for p in (3, 4, 5, 6, 7, 8, 10, 11):
        assert not out[p]["accepted"] and out[p]["id"] is None and out[p]["visibility"] is None
    assert out[11]["timestamp"] is None


def test_bodies_with_more_than_one_object_are_rejected(spark):
    good = BODIES[0][3]
    rows = [(i, 1, None, 200, b) for i, b in enumerate([good, good + " x", good + good, good.replace('"', "'")])]
    df = spark.createDataFrame(rows, payloads(spark).schema)
    assert [r["accepted"] for r in api.normalize_api_payload(df).orderBy("poll_id").collect()] == [True, False, False, False]


def test_poll_outcomes_law(spark):
    out = {r["object_id"]: r for r in api.api_poll_outcomes(api.normalize_api_payload(payloads(spark))).collect()}
    one = out[1]
    assert (one["polls"], one["http_errors"], one["unparseable"], one["accepted"], one["stale"]) == (11, 1, 7, 3, 1)
    assert one["polls"] == one["http_errors"] + one["unparseable"] + one["accepted"]
    assert out[2]["accepted"] == 0 and out[2]["last_ok_at"] is None and out[2]["stale"] == 0
