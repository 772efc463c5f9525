import datetime as dt
import random

from tunedeck.llm.url_filter import filter_captures

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def _plain(host, fetched, entries):
    """Brute force: the state of every list entry on the day of the fetch."""
    best = None
    for domain, name in {(d, n) for d, n, _, _ in entries}:
        if host and fetched and (host == domain or host.endswith("." + domain)):
            past = [(t, not on) for d, n, t, on in entries if (d, n) == (domain, name) and t <= fetched]
            if past and not max(past)[1]:
                best = min(best or (1, "", ""), (-len(domain), name, domain))
    return best and best[2]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    rng = random.Random(4)
    names = ["com", "a.com", "x.a.com", "b.org", "c.b.org"]
    entries = [(rng.choice(names[1:]), rng.choice("pq"), DAY(rng.randrange(30)), rng.random() < 0.6) for _ in range(40)]
    hosts = [*names, "y.x.a.com", "aa.com", "other.net"]
    captures = [(i, rng.choice(hosts), DAY(rng.randrange(35))) for i in range(400)]
    rows = [(i, f"https://u:p@{h.upper()}:80/p?q=//b.org", t, "clash") for i, h, t in captures]
    rows += [(900, None, DAY(9), ""), (901, "", DAY(9), ""), (902, "http://a.com/", None, ""), (903, "no url a.com", DAY(9), ""), (903, "no url a.com", DAY(9), "")]
    frame = spark.createDataFrame(rows, "capture_id long, url string, fetched timestamp, list string")
    listed = spark.createDataFrame([*entries, (None, "p", DAY(1), True), ("com", None, DAY(1), True)], "domain string, list string, dated timestamp, listed boolean")
    got = filter_captures(frame, listed).collect()
    assert len(got) == len(rows)
    by_id = {r.capture_id: r for r in got}
    for i, host, fetched in captures:
        want = _plain(host, fetched, entries)
        assert (by_id[i].domain, by_id[i].blocked) == (want, want is not None)
    assert not any(by_id[i].blocked for i in range(900, 904))
    assert filter_captures(frame, listed.limit(0)).where("blocked").count() == 0 == filter_captures(frame.limit(0), listed).count()
