"""URL rules, archive revisits, sharding and vectors against plain versions of the same rules."""

import datetime
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinicflow.llm import revisits, sharding, url_rules, vectors


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(1)
    hosts = ["com", "a.com", "B.a.com", "xa.com", "net", "a.net", "", "com.", "a.com:80", ".com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/x/y", "/EN/", "/é", "/enx"]
    urls = [rng.choice(["http://", "https://", ""]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/en/", "#/en/"]) for _ in range(400)]
    urls += [None, "", "://", "x://a.com/en/x://net/"] + ["http://a.com/en/x"] * 100
    rules = [("com", "/", "allow"), ("a.com", "/en", "block"), ("a.com", "/en/x", "allow"), ("a.com", "/en/x", "block"),
             ("b.a.com", "/en/", "allow"), ("net", "/en/", "block"), ("net", "", "allow"), ("a.net", "/é", "block")]
    pages = spark.createDataFrame([(i % 450, u, "clash") for i, u in enumerate(urls)], "id long, url string, site string")
    got = url_rules.judge(pages, "id", "url", spark.createDataFrame(rules, "host string, path string, verdict string"))

    def plain(url):
        url = url or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fit = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    assert Counter(tuple(r) for r in got.collect()) == Counter((i % 450, *plain(u)) for i, u in enumerate(urls))
    none = url_rules.judge(pages, "id", "url", spark.createDataFrame([], "host string, path string, verdict string"), "block")
    assert {r["verdict"] for r in none.collect()} == {"block"}


def test_revisits_equal_looking_back_one_by_one(spark):
    rng = random.Random(2)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        headers = [("ETag", rng.choice(["a", "W/a", "b"]))] * rng.randint(0, 1) + [("last-modified", rng.choice("xy"))] * rng.randint(0, 1)
        headers += [("Content-Length", str(i)), ("Date", str(i)), ("Set-Cookie", "1"), ("Set-Cookie", "2")]
        when = None if i % 50 == 7 else start + datetime.timedelta(hours=rng.randint(0, 60))
        url = rng.choice(["http://A.com", "https://a.com:443/#x", "http://a.com/b?c", None if i % 5 == 0 else "b.com"])
        rows.append((i, rng.choice(["response", "revisit", "revisit", "request"]), url, when, headers if i % 40 else None, "clash"))
    df = spark.createDataFrame(rows, "record_id long, type string, url string, captured_at timestamp, "
                                     "headers array<struct<name:string,value:string>>, etag string")
    address = {"http://A.com": "a.com/", "https://a.com:443/#x": "a.com/", "http://a.com/b?c": "a.com/b?c", "b.com": "b.com/", None: None}

    def value(headers, name):
        return next((v.removeprefix("W/") for n, v in headers or [] if n.lower() == name), None)

    got = {r["record_id"]: r for r in revisits.resolve(df).collect()}
    assert got.keys() == {r[0] for r in rows if r[1] == "revisit"}
    for i, r in got.items():
        _, _, url, when, headers, _ = rows[i]
        earlier = [x for x in rows if x[1] == "response" and url and when and x[3] and address[x[2]] == address[url] and x[3] < when]
        last = max(earlier, key=lambda x: (x[3], x[0]), default=None)
        status = "missing"
        if last:
            pairs = [(value(last[4], n), value(headers, n)) for n in ("etag", "last-modified")]
            known = next((a == b for a, b in pairs if a and b), None)
            status = {None: "unverified", True: "resolved", False: "mismatch"}[known]
        assert (r["status"], r["response_id"]) == (status, last[0] if status == "resolved" else None)
        if status == "resolved":
            merged = dict((h["name"].lower(), h["value"]) for h in r["headers"])
            assert merged["content-length"] == str(last[0]) and merged["date"] == str(i)
            assert sum(h["name"] == "Set-Cookie" for h in r["headers"]) == 2


def test_each_revisit_row_is_resolved_once(spark):
    """Also when ids are null or repeated."""
    day = [datetime.datetime(2024, 1, d) for d in (1, 2)]
    rows = [(1, "response", "a.com", day[0], [("ETag", "a")])] * 2 + [(i, "revisit", "a.com", day[1], [("ETag", "a")]) for i in (2, 2, None, None, 3)]
    df = spark.createDataFrame(rows, "record_id long, type string, url string, captured_at timestamp, headers array<struct<name:string,value:string>>")
    got = revisits.resolve(df).collect()
    assert Counter(r["record_id"] for r in got) == {2: 2, None: 2, 3: 1}
    assert all((r["status"], r["response_id"], len(r["headers"])) == ("resolved", 1, 1) for r in got)


@pytest.mark.parametrize("texts", [
    [None, ""] * 20 + ["same"] * 400 + [f"pair{i // 2}" for i in range(300)] + [f"own{i}" for i in range(437)],
    [f"group{i % 14}" for i in range(700)] + [f"large{i % 4}" for i in range(360)] + [f"own{i}" for i in range(440)],
    ["copy"] * 900, ["a", "a", None], []])
def test_shards_are_even_and_keep_copies_together(spark, texts):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "id long, text string, shard int, same string")
    got = sharding.assign(df, "id", "text", shards=10).collect()
    assert sorted(r["id"] for r in got) == list(range(len(texts)))
    seats = defaultdict(list)
    together = defaultdict(list)
    for r in got:
        text = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        seats[r["shard"]].append(r["slot"])
        together[texts[r["id"]]].append(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in seats.values())
    counts = [len(seats[s]) for s in range(10)]
    assert max(counts) - min(counts) <= 1
    if len(texts) > 1000:
        pairs = [s for t, s in together.items() if t and t.startswith("pair")]
        assert sum(len(set(s)) == 1 for s in pairs) >= 0.95 * len(pairs)
        # A group takes no more shards than it fills.
        assert all(len(set(s)) == -(-len(s) // max(counts)) for s in together.values())


@pytest.mark.parametrize("times", [1, 2**7, 2**15])
def test_vectors_equal_all_pairs(spark, monkeypatch, times):
    """Also with the longer keys of tables that many times as large."""
    sizes = vectors.key_sizes
    monkeypatch.setattr(vectors, "key_sizes", lambda n, *rest: sizes(n * times, *rest))
    monkeypatch.setattr(vectors, "GROUP_ROWS", 100)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 64))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 64)) * 0.12
    group = base[0] + rng.normal(size=(250, 64)) * 0.05  # a group beyond what one task compares
    x = np.concatenate([base, near, group, base[:20], base[:5] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 13 == 0), "clash") for i, v in enumerate(x)]
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0] * 3, []]
    rows += [(5000 + i, v, 0, "clash") for i, v in enumerate(odd)] + [(6000, x[0].tolist(), None, "clash")]
    df = spark.createDataFrame(rows, "id long, v array<float>, label int, unit string")
    got = {r["id"]: r for r in vectors.near_duplicates(df, "id", "v", "label").collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    label = np.arange(len(x)) % 13 == 0
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    want, have = linked.sum(axis=1), np.array([got[i]["n_links"] for i in range(len(x))])
    assert (have <= want).all() and have.sum() >= 0.95 * want.sum()
    assert len(got) == len(rows) and all(got[i]["n_links"] == 0 and got[i]["component"] == i for i in got if i >= 5000)
    root = np.arange(len(x))
    for _ in range(20):
        root = np.array([min(root[i], *root[linked[i]]) if linked[i].any() else root[i] for i in range(len(x))])
    assert np.mean([got[i]["component"] == root[i] for i in range(len(x))]) > 0.95
    assert vectors.near_duplicates(df.where("id >= 5000"), "id", "v", "label").count() == 8
    assert vectors.near_duplicates(df.where("false"), "id", "v", "label").count() == 0


def test_vectors_with_equal_ids_and_other_lengths(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=8), rng.normal(size=5)
    rows = [(1, a, 0), (1, a, 1), (2, a * 2, 0), (3, a, 1), (4, b, 0), (5, b, 0), (5, b, 0), (None, a, 0), (6, rng.normal(size=9), 0),
            (None, b, 1), (None, b, 1)]
    df = spark.createDataFrame([(i, v.tolist(), label) for i, v, label in rows], "id long, v array<double>, label int")
    got = Counter(tuple(r) for r in vectors.near_duplicates(df, "id", "v", "label").collect())
    assert got == Counter([(1, 2, 1), (2, 2, 1), (None, 2, 1), (1, 1, 1), (3, 1, 1), (4, 2, 4), (5, 2, 4), (5, 2, 4), (6, 0, 6),
                           (None, 1, None), (None, 1, None)])


@pytest.mark.parametrize("shift", [0, 1])
def test_least_similar_pairs_meet_at_any_size(shift):
    """Pairs right at the least cosine, around the origin or all to one side of it."""
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 4000, 64)) + [[[shift]], [[0]]]
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * b / np.linalg.norm(b, axis=1)[:, None]
    lengths = []
    for n in (5_000, 100_000, 10_000_000):
        bits, tables = vectors.key_sizes(n, a, a.mean(axis=0), 0.93)
        rotation = vectors.learn_rotation(a, bits * tables)
        keys = [vectors.table_keys(x, *rotation, bits, tables) for x in (a, b)]
        assert (keys[0] == keys[1]).any(axis=1).mean() >= 0.95
        lengths.append(bits)
    assert lengths == sorted(set(lengths))
