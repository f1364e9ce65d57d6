"""Test point-in-time URL filtering against hand-written cases and a per-capture log replay. All URLs are synthetic."""

import datetime as dt
import random

from lotbook.llm.url_filter import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from lotbook.sources.frames import create_small_df
from tests.samples import NOW, rows


def timestamp_at_hour(hour):
    return None if hour is None else NOW + dt.timedelta(hours=hour)


def make_entries_df(spark, entries):
    records = [
        (name, pattern, action, timestamp_at_hour(start), timestamp_at_hour(end))
        for name, pattern, action, start, end in entries
    ]
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return create_small_df(spark, records, schema).selectExpr(
        "*", "0 AS day", "0 AS host"
    )


def make_captures_df(spark, captures):
    records = [
        (page_id, url, timestamp_at_hour(hour))
        for page_id, (url, hour) in enumerate(captures)
    ]
    df = create_small_df(
        spark, records, "page_id long, url string, fetched_at timestamp"
    )
    return df.selectExpr(
        "*",
        "'mine' AS verdict",
        "'mine' AS action",
        "'mine' AS `cap.ture`",
        "'mine' AS capture",
    )


def test_builds_validity_intervals_from_entries(spark):
    log = [
        ("a", "X.example.", "block", 0, None),
        ("a", "x.example", "remove", 5, None),
        ("a", "x.example", "allow", 50, None),
        ("a", "x.example", "BLOCK", 50, 60),
        ("a", "x.example", "block", 50, 55),
        (None, "https://x.example/p/", "allow", 1, None),
        ("a", "y.example", "block", 9, 9),
        ("a", None, "block", 1, None),
        ("a", "x.example", "block", None, None),
        ("a", "x.example", "ponder", 2, None),
    ]
    assert rows(build_validity_intervals(make_entries_df(spark, log * 2))) == [
        ("a", "x.example", "block", timestamp_at_hour(0), timestamp_at_hour(5)),
        ("a", "x.example", "block", timestamp_at_hour(50), timestamp_at_hour(60)),
        (None, "x.example/p", "allow", timestamp_at_hour(1), None),
    ]


def test_hosts_and_paths_match_at_their_boundaries(spark, capsys):
    entries_df = make_entries_df(
        spark,
        [
            ("a", "bad.example", "block", 1, 9),
            ("b", "bad.example/ok", "allow", 0, None),
        ],
    )
    verdicts = {
        ("HTTPS://user:pw@WWW.Bad.Example.:8080/a b?c", 1): "block",
        ("bad.example/okay", 8): "block",
        ("http://bad.example//ok/deep#x", 2): "allow",
        ("http://bad.example", 9): "unlisted",
        ("http://notbad.example/bad.example", 2): "unlisted",
        ("http://bad.example@good.example/?u=bad.example", 2): "unlisted",
        ("http://[::1]:80/", 2): "unlisted",
        (f"http://{'a.' * 50_000}bad.example/{'b/' * 50_000}", 2): "block",
        ("http://bad.example", None): "invalid",
        ("", 2): "invalid",
        (None, 2): "invalid",
    }
    captures_df = make_captures_df(spark, verdicts)
    classified_df = classify_captures(captures_df.union(captures_df), entries_df)
    expected = [
        (page_id, verdict, "mine") for page_id, verdict in enumerate(verdicts.values())
    ]
    assert rows(classified_df, "page_id", "verdict", "action") == sorted(expected * 2)
    assert rows(drop_blocked(captures_df, entries_df)) == rows(captures_df)[2:7]
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_verdicts_match_log_replay(spark, without_broadcasts):
    rng = random.Random(2)
    patterns = [
        "example",
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "w.a.example",
        "b.example",
    ]
    hours = rng.sample(range(300), 60)
    actions = ["block", "allow", "remove"]
    log = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(actions),
            hour,
            hour + rng.randrange(90),
        )
        for hour in sorted(hours)
    ]
    urls = [
        (host, path)
        for host in ("a.example", "w.a.example", "b.example")
        for path in ("/", "/x/", "/x/y/z/")
    ]
    fetches = [(*rng.choice(urls), rng.randrange(-10, 330)) for _ in range(500)]

    def replay_log(host, path, hour):
        latest = {
            (name, pattern): (action, end)
            for name, pattern, action, start, end in log
            if start <= hour
        }
        active_rules = [
            (*key[1].partition("/")[::2], action)
            for key, (action, end) in latest.items()
            if hour < end
        ]
        matching_rules = [
            (len(domain), len(prefix), action)
            for domain, prefix, action in active_rules
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path.startswith(f"/{prefix}")
        ]
        return max(matching_rules, default=(0, 0, "unlisted"))[2]

    captures_df = make_captures_df(
        spark, [(f"http://{host}{path}", hour) for host, path, hour in fetches]
    )
    actual = rows(
        classify_captures(captures_df, make_entries_df(spark, log)),
        "page_id",
        "verdict",
    )
    assert actual == [(n, replay_log(*fetch)) for n, fetch in enumerate(fetches)]


def test_handles_empty_entries_or_captures(spark):
    captures_df = make_captures_df(spark, [("a.example", 0)])
    assert rows(
        classify_captures(captures_df, make_entries_df(spark, [])), "verdict"
    ) == [("unlisted",)]
    assert (
        rows(
            classify_captures(
                make_captures_df(spark, []),
                make_entries_df(spark, [("a", "example", "block", 0, None)]),
            )
        )
        == []
    )
