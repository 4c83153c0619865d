from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrack.functions.json_codec import fix_fields, is_plain, parse_fix, parse_plain, whole_object
from skytrack.operators import messages, quality
from skytrack.operators.ingest import plan_ingest, quarantine, reconcile
from skytrack.schema import MESSAGE_COLUMNS
from skytrack.sources.store import with_event_day

from .rows import fix, fix_message, log_df, message, positions_df

# Message values below are made up for the test; several are deliberately broken.
ODD_VALUES = [
    '{"name": "sat", "id": 5, "latitude": 1.5, "timestamp": 100, "visibility": "daylight"}',
    '{"name": "sat", "id": "5", "latitude": "1.5", "timestamp": 100}',
    '{"name": 5, "id": 5, "latitude": 1, "timestamp": 1.0e2, "visibility": {"x": 1}}',
    '{"name": "sat", "id": 5, "lat',
    '', 'ping', '[]', 'null', '<html>502</html>',
    '{"timestamp": 100, "id": 5, "source": "x", "seq": 3}',
    '{"name": "caf\\u00e9 \\ud83d\\ude80", "id": 6, "timestamp": 1}',
    '{"latitude": "NaN", "id": 1, "timestamp": 2}',
    None,
]


def decoded_rows(spark, values):
    rows = [message(i, v) for i, v in enumerate(values)]
    return {r["log_offset"]: r for r in messages.decode_messages(log_df(spark, rows)).collect()}


def test_decode_types_are_strict_and_malformed_is_flagged(spark):
    d = decoded_rows(spark, ODD_VALUES)
    assert d[0]["id"] == 5 and d[0]["latitude"] == 1.5 and d[0]["visibility"] == "daylight" and not d[0]["malformed"]
    assert d[1]["id"] is None and d[1]["latitude"] is None and d[1]["timestamp"] == 100 and not d[1]["malformed"]
    assert d[2]["name"] is None and d[2]["latitude"] == 1.0 and d[2]["timestamp"] is None and d[2]["visibility"] is None
    for i in (3, 4, 5, 6, 7, 8, 12):
        assert d[i]["malformed"] and all(d[i][c] is None for c in MESSAGE_COLUMNS)
    assert d[9]["id"] == 5 and d[9]["timestamp"] == 100 and not d[9]["malformed"]
    assert d[10]["name"] == "café 🚀"
    assert d[11]["latitude"] is None and d[11]["id"] == 1


def test_fast_parse_is_kept_only_where_it_equals_the_careful_one(spark):
    # Made-up values: text fields of every JSON type, and what may stand around an object.
    texts = ['"daylight"', "null", '""', '" daylight"', '"12"', "12", "-1.5", "true", '"true"', "false", "[1]", '["A"]', '"[1]"', '{"a": 1}', '"a}b"', '"\\u00e9}"', '"\\u007b"', '"Étoile"']
    values = [f'{{"id": 5, "timestamp": 100, "{field}": {text}}}' for text in texts for field in ("visibility", "name")]
    first = values[0]
    values += [first + " ", " " + first, first + first, first + "]}", first[:-1], f"[{first}]", "{}", "{", "}", "", None, '{"id": "5"}', '{"id": 5.0, "timestamp": 1}', '{"id": 5, "id": 6}', '{"~misfit": "a", "id": 5}', '{"id": 5, "seq": [1, 2]}']
    log = log_df(spark, [message(i, v) for i, v in enumerate(values)])
    parsed = log.select("log_offset", F.inline(F.array(F.struct(parse_fix(F.col("msg_value").cast("string")).alias("_all")))))
    parsed = parsed.select("log_offset", whole_object(F.col("_all")).alias("_parsed"))
    careful = parsed.select("log_offset", *fix_fields(ok=F.col("_parsed").isNotNull()))
    assert sorted(messages.decode_messages(log).collect(), key=str) == sorted(careful.collect(), key=str)
    sure = log.select("log_offset", is_plain(F.col("msg_value"), parse_plain(F.col("msg_value")))).collect()
    assert {texts[i // 2] for i, s in sure if s and i < 2 * len(texts)} == {'"daylight"', "null", '"\\u007b"', '"Étoile"'}


def test_only_one_complete_utf8_object_is_accepted(spark):
    good = '{"id": 5, "timestamp": 1}'
    bad = [good + " trailing", good + good, f"{good}, {good}", good + "]", good + "] x", f"{good}, {good}] x", f"[{good}]",
           "{'id': 5, 'timestamp': 1}", b'{"id": 5, "name": "\xff\xfe"}', good + ","]
    d = decoded_rows(spark, [good, f"  {good}\n", "{}", *bad])
    assert [d[i]["malformed"] for i in range(len(d))] == [False] * 3 + [True] * len(bad)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
longs = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.none() | text, st.none() | longs, st.none() | finite, st.none() | finite,
                          st.none() | finite, st.none() | finite, st.none() | longs, st.none() | text),
                min_size=1, max_size=8))
def test_encode_then_decode_round_trips(spark, rows):
    schema = ("log_offset long, name string, id long, latitude double, longitude double, altitude double, "
              "velocity double, timestamp long, visibility string")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    enc = messages.encode_messages(df)
    back = messages.decode_messages(enc).orderBy("log_offset").collect()
    for orig, got in zip(rows, back):
        assert tuple(got[c] for c in MESSAGE_COLUMNS) == orig
        assert not got["malformed"]
    keys = [r["msg_key"] for r in enc.orderBy("log_offset").collect()]
    assert keys == [None if r[1] is None else str(r[1]).encode() for r in rows]


def test_validate_reasons_in_order(spark):
    cands = spark.createDataFrame(
        [(1, "7_1", 1, "daylight"), (2, None, None, None), (3, None, 5, None), (4, "7_4", 4, "x" * 51),
         (5, "7_5", 5, " " * 50), (6, "7_6", 6, "é" * 50)],
        "log_offset long, record_id string, ts_unix long, visibility string")
    out = {r["log_offset"]: r["reject_reason"] for r in quality.validate_positions(cands).collect()}
    assert out == {1: None, 2: "null_ts_unix", 3: "null_key", 4: "visibility_too_long", 5: None, 6: None}


def test_dedup_keeps_first_arrival_and_is_idempotent(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    rows = [(3, t0 + dt.timedelta(seconds=5), "7_1", 410.0), (1, t0 + dt.timedelta(seconds=9), "7_1", 411.0),
            (2, t0 + dt.timedelta(seconds=5), "7_1", 412.0), (4, t0, "8_1", 1.0)]
    df = spark.createDataFrame(rows, "log_offset long, log_ts timestamp, record_id string, altitude_km double")
    once = quality.dedup_positions(df)
    got = {r["record_id"]: (r["log_offset"], r["altitude_km"]) for r in once.collect()}
    assert got == {"7_1": (2, 412.0), "8_1": (4, 1.0)}
    assert sorted(map(tuple, quality.dedup_positions(once).collect())) == sorted(map(tuple, once.collect()))


def test_new_positions_law(spark):
    incoming = positions_df(spark, [fix(ts=1), fix(ts=2, alt=1.0), fix(ts=3)])
    stored = positions_df(spark, [fix(ts=2, alt=999.0)])
    out = quality.new_positions(incoming, stored)
    assert sorted(r["ts_unix"] for r in out.collect()) == [1, 3]
    matched = incoming.join(stored.select("record_id"), "record_id", "left_semi")
    assert out.count() + matched.count() == incoming.count()


def test_a_small_batch_finds_its_new_rows_without_a_shuffle(spark):
    # Made-up log with repeats, a reject and two stored keys, one of them stored twice.
    log = log_df(spark, [fix_message(0, ts=1), fix_message(1, ts=2), fix_message(2, ts=1, altitude=1.0), message(3, "{oops"),
                         fix_message(4, ts=90_000), fix_message(5, ts=90_001), fix_message(6, id=8, ts=1)])
    stored = with_event_day(positions_df(spark, [fix(ts=2), fix(ts=2), fix(ts=90_000), fix(ts=5)]).repartition(3))
    small, large = (plan_ingest(log, stored, 0, is_small=s).new_rows for s in (True, False))
    assert sorted(small.collect()) == sorted(large.collect())
    assert sorted((r["record_id"], r["altitude_km"]) for r in small.collect()) == [("7_1", 408.0), ("7_90001", 408.0), ("8_1", 408.0)]
    held = with_event_day(positions_df(spark, [fix(ts=2)]))
    plan = plan_ingest(log, held, 0, is_small=True).new_rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_quarantine_and_reconciliation_account_for_every_message(spark):
    # Made-up log: good fixes, a repeat, a changed re-send, rejects of each kind, one already stored key.
    log = log_df(spark, [
        fix_message(0, ts=1), fix_message(1, ts=2), fix_message(2, ts=1),
        fix_message(3, ts=2, altitude=1.0), message(4, '{"id": 7'), fix_message(5, ts=None),
        fix_message(6, id=None, ts=9), fix_message(7, ts=10, visibility="v" * 51), fix_message(8, ts=3)])
    stored = positions_df(spark, [fix(ts=3)])
    q = {r["log_offset"]: r["reject_reason"] for r in quarantine(log).collect()}
    assert q == {4: "malformed", 5: "null_ts_unix", 6: "null_key", 7: "visibility_too_long"}
    r = reconcile(log, stored).first().asDict()
    assert r == {"total_messages": 9, "malformed": 1, "null_ts_unix": 1, "null_key": 1, "visibility_too_long": 1,
                 "repeated": 2, "already_stored": 1, "appended": 2}
