"""Shop visits against a split of each customer's events by their pauses; all events are made up for the tests."""

import datetime as dt
import random

from salesmart.streaming import pipeline, sessions

T0 = dt.datetime(2025, 6, 1, 10, tzinfo=dt.timezone.utc)
SECOND = dt.timedelta(seconds=1)


def expected(events):
    """Visits by a plain walk over the events in order of time."""
    first, found = {}, []
    for e in sorted(events, key=lambda e: e[5]):
        first.setdefault(e[0], e)
    counted = [e for e in first.values() if e[1] is not None and e[3].strip().lower() in ("view", "add_to_cart", "purchase") and e[5] - e[4] <= dt.timedelta(minutes=10)]
    for e in sorted(counted, key=lambda e: (e[1], e[4])):
        if found and found[-1][-1][1] == e[1] and e[4] - found[-1][-1][4] <= dt.timedelta(minutes=30):
            found[-1].append(e)
        else:
            found.append([e])
    rows = set()
    for visit in found:
        of = lambda kind: [e[2] for e in visit if e[3].strip().lower() == kind]
        rows.add((visit[0][1], visit[0][4], visit[-1][4], len(of("view")), len(of("add_to_cart")), len(of("purchase")),
                  len({e[2] for e in visit}), tuple(sorted(set(of("add_to_cart")) - set(of("purchase"))))))
    return rows


def found(df):
    assert df.count() == df.select("customer_id", "session_start").distinct().count()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return {(r[0], utc(r[1]), utc(r[2]), *r[3:7], tuple(r[7])) for r in df.collect()}


def run(spark, tmp_path):
    """Run both streams until no file is left, and write the visits."""
    d = {name: str(tmp_path / name) for name in ("landing", "dedup", "late", "parts", "sessions", "c1", "c2")}
    pipeline.start_event_dedup(spark, d["landing"], d["dedup"], d["late"], d["c1"]).awaitTermination()
    sessions.start_session_stream(spark, d["dedup"], d["parts"], d["c2"]).awaitTermination()
    return sessions.write_sessions(spark, d["parts"], d["sessions"])


def land(spark, tmp_path, name, events):
    spark.createDataFrame(events, pipeline.EVENT_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing" / f"file={name}"))


def test_a_late_event_joins_two_visits(spark, tmp_path):
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    early = [(1, 5, 70, "view", minutes(0), minutes(0)), (2, 5, 71, "add_to_cart", minutes(40), minutes(40))]
    land(spark, tmp_path, "a", early)
    assert found(run(spark, tmp_path)) == expected(early) and len(expected(early)) == 2
    late = [(3, 5, 70, " Purchase", minutes(30), minutes(39)), (4, 5, 72, "view", minutes(70) + SECOND, minutes(71))]
    land(spark, tmp_path, "b", late)
    visits = found(run(spark, tmp_path))
    assert visits == expected(early + late)
    assert (5, minutes(0), minutes(40), 1, 1, 1, 2, (71,)) in visits


def test_visits_equal_a_split_by_pauses(spark, tmp_path):
    draw = random.Random(2)
    events = []
    for event_id in range(600):
        at = T0 + draw.randrange(0, 40_000) * SECOND
        event = (event_id, draw.choice([None, 1, 2, 3, 4, 5, 6, 7]), draw.randrange(8), draw.choice(["view", "VIEW ", "add_to_cart", "purchase", "wishlist"]), at)
        events += [(*event, at + draw.choice([0, 1, 600, 601]) * SECOND)] + [(*event, at + 5000 * SECOND)] * (event_id % 9 == 0)
    assert found(sessions.shopping_sessions(spark.createDataFrame(events, pipeline.EVENT_SCHEMA))) == expected(events)
    events.sort(key=lambda e: e[5])
    for name, half in (("a", events[:300]), ("b", events[300:])):
        land(spark, tmp_path, name, half)
        visits = found(run(spark, tmp_path))
    assert visits == expected(events)
