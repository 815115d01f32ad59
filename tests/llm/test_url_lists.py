import datetime as dt
import random
from collections import Counter

from aerostat.llm import url_lists


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def entries_of(url: str | None) -> set[str]:
    if not url or "//" not in url:
        return set()
    host, _, path = url.split("//", 1)[1].partition("/")
    host = host.split("@")[-1].split(":")[0].split("?")[0].lower()
    labels, parts = host.split("."), [p for p in path.split("?")[0].lower().split("/") if p]
    return {".".join(labels[i:]) for i in range(len(labels))} | {f"{host}/{'/'.join(parts[:i])}" for i in range(1, len(parts) + 1)}


def test_against_replay(spark):
    # Made-up list history and captures, with repeats, contradictions at one time, nulls and broken URLs.
    rng = random.Random(2)
    names = ["bad.example", "www.bad.example", "shop.example/ads", "shop.example/ads/x", "Ok.example", "example"]
    changes = [(rng.choice(names), day(rng.randrange(100)), rng.random() < 0.5) for _ in range(80)]
    changes += [("bad.example", None, True), (None, day(3), True), ("ok.example", day(2), None)]
    urls = ["http://www.bad.example/", "https://bad.example:80/a?b", "//u@shop.example/ads/x/y/z", "http://SHOP.example/Ads",
            "http://notbad.example?x=/ads", "nonsense", "", None, "http://", "https://ok.example"]
    captures = [(i, rng.choice(urls), rng.choice([None, *map(day, range(105))]), "x") for i in range(500)]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures + captures[:9], "page_id long, url string, fetched_at timestamp, Blocked string"),
        spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")).collect()

    def listed(entry: str, at: dt.datetime) -> bool:
        past = [(when, not on) for name, when, on in changes
                if name and name.lower() == entry and when is not None and on is not None and when <= at]
        return bool(past) and not max(past)[1]

    want = Counter()
    for i, url, at, _ in captures + captures[:9]:
        valid = [e for e in entries_of(url) if at is not None and listed(e, at)]
        want[i, max(valid, key=lambda e: (len(e), e), default=None)] += 1
    assert Counter((r.page_id, r.blocked_by) for r in found) == want
    assert all(r.blocked == (r.blocked_by is not None) for r in found)
    assert sum(r.blocked for r in found) > 50


def test_entries_with_long_paths(spark):
    changes = spark.createDataFrame([("a.example/1/2/3/4/5", day(0), True)], "entry string, changed_at timestamp, listed boolean")
    urls = ["http://a.example/1/2/3/4/5", "http://a.example/1/2/3/4/5/6?q", "http://a.example/1/2/3/4", "http://a.example/1/2/3/4/55"]
    captures = spark.createDataFrame([(u, day(1)) for u in urls], "url string, fetched_at timestamp")
    assert {r.url for r in url_lists.judge_captures(captures, changes).collect() if r.blocked} == set(urls[:2])


def test_entries_as_lists_write_them(spark):
    # Made-up entries in the forms that published lists use.
    forms = ["a.example/ads/", " http://b.example", "c.example.", "https://D.example:443/", "e.example/X/y ", "//f.example", "10.0.0.1", "g.example:8080/z",
             "com.example", "", "/only/path"]
    changes = spark.createDataFrame([(f, day(0), True) for f in forms], "entry string, changed_at timestamp, listed boolean")
    asked = {"http://a.example/ads": "a.example/ads", "http://b.example/x": "b.example", "http://www.c.example": "c.example", "http://d.example": "d.example",
             "http://www.e.example/x/Y/z": "e.example/x/y", "http://f.example": "f.example", "http://10.0.0.1/a": "10.0.0.1",
             "http://g.example/z": "g.example/z", "http://x.com.example": "com.example", "http://a.example/other": None, "http://example": None}
    captures = spark.createDataFrame([(u, day(1)) for u in asked], "url string, fetched_at timestamp")
    assert {r.url: r.blocked_by for r in url_lists.judge_captures(captures, changes).collect()} == asked


def test_empty_tables(spark):
    none = spark.createDataFrame([], "entry string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://a.example", day(1))], "page_id long, url string, fetched_at timestamp")
    assert [tuple(r)[3:] for r in url_lists.judge_captures(captures, none).collect()] == [(False, None)]
    assert url_lists.judge_captures(captures.limit(0), none).count() == 0
