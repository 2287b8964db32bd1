"""Hand-built inputs, including odd rows, checked against expected results or
plain-Python models of the rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from panewise.operators.bursts import counter_timer_warnings
from panewise.operators.sequences import adjacent_pairs
from panewise.plans import ads, behavior, orders
from panewise.sources.logs import access_records, access_rejects, behavior_records, behavior_rejects
from panewise.sources.logs import order_records, order_rejects

EPOCH = dt.datetime(1970, 1, 1)
ARRIVAL = dt.datetime(2025, 9, 1)


def ts_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def log_frame(spark, lines):
    rows = [(seq, ARRIVAL, line) for seq, line in lines]
    return spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string")


# ------------------------------------------------------------------ parsing
def test_behavior_parser_routes_every_seq_once(spark):
    # Made-up behaviour lines, some deliberately malformed.
    lines = [
        (1, "61007,8800451,17,pv,1756700000"),
        (1, "61007,8800451,17,pv,1756700000"),          # re-landed copy: one record
        (2, "61007,8800451,17,pv,1756700000"),          # resend under a new seq: counts again
        (3, " 0042 ,\t7, 9 ,PV ,1756700001\r"),           # stripped fields, other spelling
        (4, "1,2,3,pv,1756700000,extra,fields"),         # extra fields ignored
        (5, None),
        (6, ""),
        (7, "1,2,3,pv"),                                 # too few fields
        (8, "null,2,3,pv,1"),                            # non-numeric id
        (9, "1,2,4294967296,pv,1"),                      # category beyond 32 bits
        (10, "1,2,3,pv,1756684928000"),                  # milliseconds: out of range
        (11, "1,2,3,pv,-5"),                             # before the epoch
        (12, "1,2,3,,0"),                                # empty behaviour is kept
        (13, "9223372036854775808,2,3,pv,1"),            # id beyond 64 bits
        (14, "+5,2,-3,pv,253402300799"),                 # signs and the last valid second
    ]
    raw = log_frame(spark, lines)
    good = {r["seq"]: r for r in behavior_records(raw).collect()}
    bad = {r["seq"]: r for r in behavior_rejects(raw).collect()}
    assert set(good) == {1, 2, 3, 4, 12, 14}
    assert set(bad) == {5, 6, 7, 8, 9, 10, 11, 13}
    assert good[3]["user_id"] == 42 and good[3]["behavior"] == "PV" and good[3]["item_id"] == 7
    assert good[12]["behavior"] == "" and good[12]["ts"] == EPOCH
    assert good[14]["user_id"] == 5 and good[14]["category_id"] == -3
    assert bad[5]["line"] is None and bad[6]["line"] == ""


def test_access_parser_honours_offsets_and_rejects(spark):
    # Made-up web-server lines, some deliberately malformed.
    lines = [
        (1, "10.0.0.1 - - 03/09/2025:10:05:03 +0000 GET /sale"),
        (2, "10.0.0.1 alice - 03/09/2025:10:05:03 +0800 get /sale?a=1"),
        (3, "10.0.0.1 - - 03/09/2025:10:05:03 -0530 7 POST /x"),
        (4, "10.0.0.1 - - 32/09/2025:10:05:03 +0000 GET /sale"),
        (5, "10.0.0.1 - - 03/09/2025T10:05:03 +0000 GET /sale"),
        (6, "10.0.0.1 - - 03/09/2025:10:05:03 +0000 GET /sale HTTP/1.1"),
        (7, "10.0.0.1 - - 03/09/2025:10:05:03 +0060 GET /sale"),
        (8, "10.0.0.1 - - 03/09/2025:10:05:03 +0000 G3T /sale"),
        (9, "10.0.0.1 - - 03/09/2025:10:05:03 +0000 GET index"),
        (10, "10.0.0.1  - 03/09/2025:10:05:03 +0000 GET /sale"),   # empty token counts
        (11, "10.0.0.1 - - 29/02/2025:10:05:03 +0000 GET /sale"),
        (12, None),
        (13, "10.0.0.1 - - 03/09/2025:10:05:03"),
        (14, "10.0.0.1 - - 03/09/2025:10:05:03 +0000 GET\n /sale"),  # line breaks belong to the token
        (15, "10.0.0.1 - - 03/09/2025:10:05:03\r +0000 GET /sale"),
        (16, "10.0.0.1 - - 03/09/2025:10:05:03 +0000\n GET /sale"),
    ]
    raw = log_frame(spark, lines)
    good = {r["seq"]: r for r in access_records(raw).collect()}
    bad = {r["seq"] for r in access_rejects(raw).collect()}
    assert set(good) == {1, 2, 3, 10}
    assert bad == {4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16}
    assert good[1]["ts"] == dt.datetime(2025, 9, 3, 10, 5, 3)
    assert good[2]["ts"] == dt.datetime(2025, 9, 3, 2, 5, 3)
    assert good[2]["method"] == "get" and good[2]["user_id"] == "alice"
    assert good[3]["ts"] == dt.datetime(2025, 9, 3, 15, 35, 3) and good[3]["method"] == "POST"
    assert good[10]["user_id"] == ""


def test_order_parser_keeps_empty_tx_id(spark):
    # Made-up order lines, some deliberately malformed.
    lines = [
        (1, "70412,create,,1756700042"),
        (2, " 70412 , pay ,tx-a91,1756700044\r"),
        (3, "#70413,create,,1756700042"),
        (4, "70414,create,,1756700042.5"),
        (5, "70414,create"),
        (6, ""),
        (7, "70415,PAY,tx,1756700042,more"),
    ]
    raw = log_frame(spark, lines)
    good = {r["seq"]: r for r in order_records(raw).collect()}
    assert set(good) == {1, 2, 7}
    assert {r["seq"] for r in order_rejects(raw).collect()} == {3, 4, 5, 6}
    assert good[1]["tx_id"] == "" and good[2]["event_type"] == "pay" and good[7]["event_type"] == "PAY"


# ------------------------------------------------------------------ windows
def test_hot_items_golden_case(spark):
    # Made-up page views: item 71 six times, 72 and 75 three times, 73 twice; other behaviour doesn't count.
    start = 1756803600  # a full hour
    views = [(1, 71, 4), (2, 71, 2), (2, 72, 3), (3, 73, 2), (4, 75, 3)]
    lines = [f"{user},{item},9,pv,{start + 20 * user + k}" for user, item, n in views for k in range(n)]
    lines += [f"5,74,9,{kind},{start + k}" for kind in ("buy", "cart") for k in range(8)]
    records = behavior_records(log_frame(spark, list(enumerate(lines))))
    rankings = {}
    for r in behavior.hot_items_from(records).collect():
        rankings.setdefault(r["window_end"], {})[r["rank"]] = (r["item_id"], r["views"])
    assert sorted(rankings) == [EPOCH + dt.timedelta(seconds=start + 300 * k) for k in range(1, 13)]
    assert all(x == {1: (71, 6), 2: (72, 3), 3: (75, 3)} for x in rankings.values())
    assert [r["page_views"] for r in behavior.hourly_page_views_from(records).collect()] == [14]
    assert behavior.hourly_unique_visitors_bitmap_from(records).first()["bitmap_visitors"] == 4


def test_bitmap_collision_counts_once(spark):
    lines = [(1, "108001,1,1,pv,100"), (2, "360690,1,1,pv,100")]
    records = behavior_records(log_frame(spark, lines))
    assert behavior.hourly_unique_visitors_bitmap_from(records).first()["bitmap_visitors"] == 1
    assert behavior.hourly_unique_visitors_from(records).first()["visitors"] == 2


# ------------------------------------------------------------------ sequences
def _logins(spark, rows):
    # Made-up login events for the tests.
    data = [(seq, user, ip, kind, ts_ms(ms)) for seq, (user, ip, kind, ms) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, user_id bigint, ip string, event_type string, ts timestamp")


LOGIN_CASES = {
    1: "F0 F1000", 2: "F0 F500 F1000", 3: "F0 S500 F1000", 4: "F0 F2000",
    5: "F0 F60000 F61000", 6: "F0 F500 F1000 S1500", 7: "F0 F100 S200 F300 F400 F500",
}


def _case_rows():
    rows = []
    for user, text in LOGIN_CASES.items():
        for token in text.split():
            rows.append((user, "ip", "fail" if token[0] == "F" else "success", int(token[1:])))
    return rows


def test_login_bursts_golden(spark):
    events = _logins(spark, _case_rows())
    got = {(r["user_id"], r["warned_at"]) for r in
           counter_timer_warnings(events, "user_id", "ts", "seq", F.col("event_type") == "fail").collect()}
    assert got == {(2, ts_ms(2500)), (5, ts_ms(62000)), (7, ts_ms(2100))}


def test_login_pairs_golden(spark):
    events = _logins(spark, _case_rows())
    is_fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    pairs = adjacent_pairs(events, ["user_id"], "ts", "seq", is_fail, is_fail, 2, [], bucket_seconds=60)
    got = sorted((r["user_id"], r["first_ts"], r["last_ts"]) for r in pairs.collect())
    want = sorted([(1, 0, 1000), (2, 0, 500), (2, 500, 1000), (5, 60000, 61000), (6, 0, 500),
                   (6, 500, 1000), (7, 0, 100), (7, 300, 400), (7, 400, 500)])
    assert got == [(u, ts_ms(a), ts_ms(b)) for u, a, b in want]


def _burst_model(events, threshold=2, delay=2000):
    """Plain replay of the counter-and-timer rule over each user's whole history."""
    out = set()
    by_user = {}
    for seq, (user, _ip, kind, ms) in enumerate(events):
        by_user.setdefault(user, []).append((ms, seq, kind == "fail"))
    for user, evs in by_user.items():
        evs.sort()
        n, timers = 0, set()
        for ms, _seq, failed in evs + [(None, None, None)]:
            for t in sorted(timers):
                if ms is None or t < ms:
                    timers.discard(t)
                    if n > threshold:
                        out.add((user, t, n))
                    n = 0
            if ms is None:
                break
            if failed:
                if n > 0:
                    timers.add(ms + delay)
                n += 1
            else:
                n = 0
    return out


def test_login_bursts_match_plain_model(spark):
    rng = random.Random(7)
    rows = []
    for user in range(1, 9):
        ms = rng.randrange(0, 5000)
        for _ in range(rng.randrange(5, 80)):
            ms += rng.choice([0, 50, 300, 900, 1500, 2000, 2100, 4000, 700_000])
            kind = rng.choice(["fail", "fail", "fail", "success", "logout", "FAIL", None])
            rows.append((user, "ip", kind, ms))
    events = _logins(spark, rows)
    got = {(r["user_id"], int((r["warned_at"] - EPOCH).total_seconds() * 1000), r["failures"]) for r in
           counter_timer_warnings(events, "user_id", "ts", "seq",
                                  F.coalesce(F.col("event_type") == "fail", F.lit(False))).collect()}
    assert got == _burst_model(rows)


def test_unbroken_burst_in_many_blocks(spark):
    # Made-up failures without any pause as long as the timer, followed in blocks down to half its length.
    rng = random.Random(11)
    rows = []
    for user, steps in enumerate(([0, 7, 40, 90], [300, 900, 1500], [1500], [1999, 2000, 2001], [1, 3000, 700]), 1):
        ms = rng.randrange(0, 5000)
        for _ in range(4000):
            ms += rng.choice(steps)
            rows.append((user, "ip", "fail" if user < 5 or rng.random() < 0.9 else "success", ms))
    events, want = _logins(spark, rows).persist(), _burst_model(rows)
    assert len({user for user, _, _ in want}) == 5
    for block_seconds in (1, 7, 60, 100_000):
        warnings = counter_timer_warnings(events, "user_id", "ts", "seq", F.col("event_type") == "fail",
                                          block_seconds=block_seconds)
        assert {(r["user_id"], round((r["warned_at"] - EPOCH).total_seconds() * 1000), r["failures"])
                for r in warnings.collect()} == want
    events.unpersist()


def test_pairs_across_bucket_edges(spark):
    # Failures straddling a bucket boundary, and a hot user split over many buckets.
    rows = [(1, "ip", "fail", 59_500), (1, "ip", "fail", 60_400), (1, "ip", "fail", 61_000),
            (2, "ip", "fail", 59_000), (2, "ip", "success", 60_000), (2, "ip", "fail", 60_100)]
    rows += [(3, "ip", "fail", 1000 * i) for i in range(300)]
    events = _logins(spark, rows)
    is_fail = F.col("event_type") == "fail"
    pairs = adjacent_pairs(events, ["user_id"], "ts", "seq", is_fail, is_fail, 2, [], bucket_seconds=60)
    counts = {r["user_id"]: r["count"] for r in pairs.groupBy("user_id").count().collect()}
    assert counts == {1: 2, 3: 299}


# ------------------------------------------------------------------ orders and caps
def test_order_payment_golden(spark):
    # Made-up order events for the test: what happens to an order, and the expected status of each creation.
    cases = {
        501: ([("create", 0), ("pay", 14)], ["paid"]),
        502: ([("create", 0), ("pay", 15)], ["timeout"]),
        503: ([("create", 30), ("cancel", 33)], ["timeout"]),
        504: ([("pay", 2)], []),
        505: ([("pay", 1), ("create", 9)], ["timeout"]),
        506: ([("create", 40), ("modify", 41), ("pay", 47), ("pay", 48)], ["paid"]),
        507: ([("create", 10), ("create", 12), ("pay", 20)], ["paid", "paid"]),
    }
    events = [(order, kind, at) for order, (own, _) in cases.items() for kind, at in own]
    rows = [(seq, ARRIVAL, order, kind, "t" if kind == "pay" else "", ARRIVAL + dt.timedelta(seconds=at))
            for seq, (order, kind, at) in enumerate(events)]
    records = spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, order_id bigint, event_type string, "
                                          "tx_id string, ts timestamp")
    got = sorted((r["order_id"], r["status"]) for r in orders.payment_results_from(records).collect())
    assert got == [(order, status) for order, (_, wanted) in cases.items() for status in wanted]


def test_daily_cap_positions(spark):
    # Made-up ad clicks for the test.
    day = dt.datetime(2025, 9, 1)
    rows, seq = [], 0
    def add(user, ad, when, n):
        nonlocal seq
        for i in range(n):
            seq += 1
            rows.append((seq, user, ad, "P", "C", when + dt.timedelta(seconds=i)))
    add(1, 1, day, 100)
    add(2, 1, day, 103)
    add(3, 1, day + dt.timedelta(hours=23, minutes=58), 101)
    add(3, 1, day + dt.timedelta(days=1), 101)
    add(4, 1, day, 100)
    add(4, 2, day, 100)
    clicks = spark.createDataFrame(rows, "seq bigint, user_id bigint, ad_id bigint, province string, "
                                         "city string, ts timestamp")
    accepted = {r["user_id"]: r["count"] for r in ads.accepted_clicks_from(clicks).groupBy("user_id").count().collect()}
    assert accepted == {1: 100, 2: 100, 3: 200, 4: 200}
    warnings = ads.blacklist_warnings_from(clicks).collect()
    assert sorted((w["user_id"], w["clicks"]) for w in warnings) == [(2, 103), (3, 101), (3, 101)]
    w2 = [w for w in warnings if w["user_id"] == 2][0]
    assert w2["warned_seq"] == 201


def test_kafka_records_become_log_rows(spark):
    from panewise.sources.kafka import as_log_rows
    # Made-up broker records for the test.
    rows = [(b"1,2,3,pv,100", 0, 5, ARRIVAL), (b"x", 3, 7, ARRIVAL)]
    records = spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
    got = {r["seq"]: r["line"] for r in as_log_rows(records).collect()}
    assert got == {5: "1,2,3,pv,100", (3 << 48) + 7: "x"}


def _brute_sliding(rows, size, slide):
    """Every (window end, key) count by direct enumeration of window starts."""
    out = {}
    for key, sec in rows:
        start = (sec // slide) * slide
        while start > sec - size:
            end = start + size
            out[(end, key)] = out.get((end, key), 0) + 1
            start -= slide
    return out


def test_sliding_counts_match_brute_force(spark):
    from panewise.operators.windows import sliding_counts
    rng = random.Random(11)
    rows = []
    for key in ["a", "b", None]:
        for _ in range(rng.randrange(20, 60)):
            rows.append((key, rng.choice([rng.randrange(0, 20_000), 3600 * rng.randrange(0, 5),
                                          3600 * rng.randrange(1, 5) - 1])))
    df = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=s)) for k, s in rows], "k string, ts timestamp")
    for size, slide in [(3600, 300), (600, 5), (60, 60), (100, 30)]:
        got = {(int((r["window_end"] - EPOCH).total_seconds()), r["k"]): r["n"]
               for r in sliding_counts(df, "ts", size, slide, ["k"], "n").collect()}
        assert got == _brute_sliding(rows, size, slide)


def test_running_aggregate_blocks_match_plain_scan(spark):
    from panewise.operators.prefix import running_aggregate
    rng = random.Random(5)
    rows = [(seq, rng.choice(["x", "y"]), rng.randrange(0, 1000)) for seq in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "seq bigint, part string, v bigint")
    # Short blocks, so that values are carried over many of them.
    best_so_far = running_aggregate(df, [], ["seq"], F.floor(F.col("seq") / 500), {"m": ("max", "v")}, inclusive=False)
    got = {r["seq"]: (r["m"], r["s"]) for r in
           running_aggregate(best_so_far, ["part"], ["seq"], F.floor(F.col("seq") / 300), {"s": ("sum", "v")}).collect()}
    ordered = sorted(rows)
    best, sums = None, {}
    for seq, part, v in ordered:
        sums[part] = sums.get(part, 0) + v
        assert got[seq] == (best, sums[part])
        best = v if best is None else max(best, v)


def test_login_burst_with_hundreds_of_failures_at_one_instant(spark):
    # Made-up login events: 300 failures in the same microsecond, then a success long after.
    at = dt.datetime(2025, 9, 2, 8)
    rows = [(5, seq, at, True) for seq in range(300)] + [(5, 300, at + dt.timedelta(minutes=5), False)]
    events = spark.createDataFrame(rows, "user_id bigint, seq bigint, ts timestamp, failed boolean")
    got = counter_timer_warnings(events, "user_id", "ts", "seq", F.col("failed")).collect()
    assert [tuple(r) for r in got] == [(5, at + dt.timedelta(seconds=2), 300)]


def test_bitmap_slot_extremes(spark):
    from panewise.functions.bitmap import bitmap_slot

    def model(uid):
        h = 0
        for ch in str(uid):
            h = (h * 71 + ord(ch)) % (1 << 29)
        return h

    ids = [0, 7, 3124, -1, -9223372036854775808, 9223372036854775807, 1000000000000000000]
    df = spark.createDataFrame([(i,) for i in ids], "u bigint")
    got = {r["u"]: r["s"] for r in df.select("u", bitmap_slot(df["u"]).alias("s")).collect()}
    assert got == {i: model(i) for i in ids}
