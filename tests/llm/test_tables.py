"""Vector search and URL lists against brute force and stated cases; the rows are made up."""

import random
from datetime import datetime, timedelta

import numpy as np

from roadlake.llm.url_lists import match_lists
from roadlake.llm.vector_search import top_matches


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(1).normal(0, 0.3, (700, 6))
    vectors[100:300] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1.0, None]), (None, [1.0]), (702, [float("nan")])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 64).astype(int)
    want = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in top_matches(df, df.vec_id % 20 == 0, k=5).collect()} == want
    assert top_matches(df.limit(0), df.vec_id % 20 == 0).count() == 0


def test_entries_match_only_while_they_hold(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame([("ads", "Example.com", day(5), True), ("ads", "example.com", day(10), False), ("ads", "example.com", day(20), True),
                                     ("shop", "b.org/sale/", day(1), True), ("shop", None, day(1), True)], "list string, pattern string, at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://www.example.com/x?y", day(4)), (2, "https://EXAMPLE.com:80", day(5)), (3, "//a.example.com", day(10)),
                                      (4, "http://example.com", day(25)), (5, "http://b.org/sale/1#top", day(2)), (6, "http://b.org/sales", day(2)),
                                      (7, None, day(2)), (8, "http://notexample.com", day(6)), (9, "http://example.com", None)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.lists for r in match_lists(captures, entries).collect()}
    assert got == {1: [], 2: ["ads"], 3: [], 4: ["ads"], 5: ["shop"], 6: [], 7: [], 8: [], 9: []}
    assert match_lists(captures, entries.limit(0)).where("blocked").count() == 0


def test_lists_equal_brute_force(spark):
    rng, start = random.Random(8), datetime(2024, 1, 1)
    hosts, paths = ["a.com", "b.a.com", "c.com", "d.org", "com"], ["", "x", "x/y", "z"]
    place = lambda: (rng.choice(hosts), rng.choice(paths))
    entries = [(rng.choice("pq"), "/".join(filter(None, place())), start + timedelta(rng.randint(0, 40)), rng.random() < 0.6) for _ in range(90)]
    captures = [(i, "http://" + "/".join(place()), start + timedelta(rng.randint(0, 40))) for i in range(300)]

    def holds(name, pattern, at):
        """The last change up to ``at`` decides; a removal outweighs an addition of the same time."""
        changes = [(when, not listed) for n, p, when, listed in entries if (n, p) == (name, pattern) and when <= at]
        return bool(changes) and not max(changes)[1]

    def covers(pattern, url):
        host, _, path = url.removeprefix("http://").partition("/")
        if "/" in pattern:
            return f"{host}/{path}/".startswith(f"{pattern}/")
        return f".{host}".endswith(f".{pattern}")

    patterns = {(n, p) for n, p, *_ in entries}
    want = {i: sorted({n for n, p in patterns if covers(p, url) and holds(n, p, at)}) for i, url, at in captures}
    got = match_lists(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                      spark.createDataFrame(entries, "list string, pattern string, at timestamp, listed boolean")).collect()
    assert len(got) == len(captures) and {r.page_id: r.lists for r in got} == want
    assert {len(x) for x in want.values()} == {0, 1, 2}
