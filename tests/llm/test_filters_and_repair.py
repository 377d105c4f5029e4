"""URL rules, whitening and conversation repair against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from ledgerlens.llm import conversations as conv
from ledgerlens.llm import whitening
from ledgerlens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

RULES = [
    UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/"), UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"), UrlRule(BLOCK, "com", "/de/"), UrlRule(BLOCK, "bad.org", ""),
    UrlRule(ALLOW, "a.bad.org", "/x/"), UrlRule(ALLOW, "tie.net", "/a"), UrlRule(BLOCK, "tie.net", "/a"),
]
URLS = [
    None, "", "no scheme.org/es/", "https://WWW.Example.ORG/es/1?q=/en/", "http://example.org/es", "http://example.org/en/148.html",
    "http://example.org/en/248", "http://notexample.org/es/", "http://m.x.com/fr/1#top", "http://x.com/de/", "http://x.com/en/",
    "http://example.org", "http://example.org?x", "http://bad.org", "http://a.bad.org/x/y", "http://a.bad.org/x", "http://É.org/É",
    "http://tie.net/abc", "a://b://c.org/d", "http://x.com//fr/", "http://org/", "://org/", "http://example.org/" + "long/" * 5000,
]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else ALLOW


@pytest.mark.parametrize("at_once", [500_000, 2])
def test_url_rules(spark, at_once):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, verdict string")
    rows = filter_urls(pages, RULES, rules_at_once=at_once).collect()
    assert len(rows) == len(URLS) + 5
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url)
    assert filter_urls(pages.limit(0), RULES).count() == 0 and filter_urls(pages, []).where("verdict = 'allow'").count() == len(rows)


def test_whitening_equals_exact_sums(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    good += [good[0]] * 100 + [[0.0] * 5]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0], [], [1e300] * 5]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, n string")
    got = {r.vec_id: r for r in whitening.whiten(table.repartition(3), max_components=4).collect()}
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    d = [[n * c - s for c, s in zip(v, sums)] for v in x]
    cov = np.array([[float(Fraction(sum(r[a] * r[b] for r in d), n ** 3)) for b in range(5)] for a in range(5)])
    values = np.linalg.eigvalsh(cov)[::-1]
    assert sorted(got) == list(range(n))
    white = np.array([got[i].whitened for i in range(n)])
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-9)
    # Back along the components: each is an eigenvector with the eigenvalue of its place.
    back = np.array(d, float).T / n @ white / n
    assert np.allclose(cov @ back, back * values[:4], rtol=1e-9, atol=1e-6)
    for i, row in enumerate(d):
        assert (got[i].n, int(got[i].deviation)) == (n, sum(c * c for c in row))
    assert np.allclose(got[0].explained, values[:4] / values.sum()) and got[0].identity_error < 1e-9


def test_whitening_of_little(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    row = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).first()
    assert (row.n, row.deviation, row.whitened) == (3, 0, [])


def test_square_sums_of_any_size():
    for top in (10, 1 << 30, 1 << 41, 1 << 50):
        v = np.array([[top, -top + 3, 7], [1 - top, 0, top]])
        assert whitening.square_sums(v, 1) == [sum(int(c) ** 2 for c in row) for row in v]


def plain_repair(rows):
    """The cheapest edits by trying all, with up to two inserted turns at each place."""
    found = []
    for edits in product(["K", "D", "Ru", "Ra"], repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for e, (_, f) in zip(edits, rows)):
            continue
        for inserts in product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            roles, audit, cost = inserts[0], "I" * len(inserts[0]), 2 * sum(map(len, inserts))
            for e, (role, fault), more in zip(edits, rows, inserts[1:]):
                roles += {"K": role, "D": ""}.get(e, e[-1]) + more
                audit += e[0] + "I" * len(more)
                cost += {"K": 0, "D": 3}.get(e, 2) + (fault == "truncated" and e != "D")
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
    return min(found)


def edit_paths(rows, width=48):
    paths, settled = conv.EditPaths(width), ""
    for role, fault in rows:
        paths.read(role, fault)
        settled += paths.settled()
    return settled + paths.finish()


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(11)
    for size in [0, 1, 2] * 8 + [3] * 25:
        rows = [(rng.choice("uuaasx"), rng.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(size)]
        assert edit_paths(rows) == plain_repair(rows)[1]


def test_short_and_long_integers_agree():
    rng = random.Random(12)
    for _ in range(60):
        faults = rng.choice([[None, None, "blank"], ["blank", "blank", None], [None, "truncated", "duplicate"]])
        rows = [(rng.choice("uas"), rng.choice(faults)) for _ in range(200)] + [("u", "blank")] * 40
        whole = conv.EditPaths(width=1000)
        for role, fault in rows:
            whole.read(role, fault)
        assert edit_paths(rows, width=8) == whole.finish()


def test_repaired_conversations(spark):
    # Turns made up for this test.
    rows = [
        (1, 0, "user", "Hello?"), (1, 0, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 4, "user", "Hello?"), (1, 5, "user", " \n"),
        (2, 1, "user", "One."), (2, 2, "user", "Two"), (2, None, "system", "Be kind.\n"), (2, 9, None, "x."),
        (None, 1, "assistant", None), (4, 0, "user", "Only this!"),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 2, None, 4, 5, 5)], "conv_id long")
    got = {r.conv_id: r for r in conv.repair_report(table, ids).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == 5
    result = lambda i: tuple(got[i][c] for c in (*conv.COUNTS, "audit", "repaired_sha256"))
    assert result(1) == (2, 1, 2, 0, 2, 9, "KDKDD", sha("user:Hello?\nassistant:Hi."))
    # "Two" goes and the row without a role becomes the answer; to make "Two" the answer would cost 6.
    assert result(2) == (6, 0, 0, 1, 2, 5, "KKDR", sha("system:Be kind.\n\nuser:One.\nassistant:x."))
    assert result(None) == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert result(4) == (0, 0, 0, 0, 0, 2, "KI", sha("user:Only this!\nassistant:"))
    assert result(5) == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert conv.repair(table.limit(0)).count() == 0
    kept = conv.repair(table).where("conv_id = 4 and new_role is not null").orderBy("place").select("new_role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Only this!"), ("assistant", "")]
