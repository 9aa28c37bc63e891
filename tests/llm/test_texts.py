"""Text operators against plain versions of the same rules, on small and irregular rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm import mixing, outliers, packing, simhash, tokens, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, _x int, root string, size string"
BASE = " ".join(f"word{i}" for i in range(300))
#: Made up for the test: nulls, empty and very long texts, ties, repeats and unusual white space.
ODD = [None, "", " \n\t ", "one", "one", "One two", BASE, BASE + " more", BASE.upper(), "x y\x1cz é é İ",
       "long " * 30_000 + BASE, "<|endoftext|> odd<|startoftext|>token", "a\nb\na\n\na", "!! ## $$ %% && || <> **"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4], i, "r", "z") for i, t in enumerate(ODD)]
    rows += [(100 + i, f"{BASE} tail{i} {i % 7}", "en", "s1", i, "r", "z") for i in range(80)] + rows[6:7]
    return spark.createDataFrame(rows, SCHEMA).cache()


def words(text):
    return (text or "").encode().split()


def plain_fingerprint(text, width=4):
    w = [x.lower() for x in words(text)]
    shingles = [b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_equal_all_pairs(docs):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = plain_components(prints, linked)
    got = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert len(got) == docs.count()
    assert {r["id"]: (r["print"] % (1 << 64), r["component"]) for r in got} == {i: (prints[i], want[i]) for i in prints}


def test_fingerprints_equal_spark_hash(spark):
    """The shingle hash is the one Spark gives a string."""
    value = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first()["h"]
    assert simhash.fingerprint(b"A b C d", 4) == value


@pytest.mark.parametrize("radius", [1, 4, 5])
def test_bit_sliced_links_equal_popcounts(radius):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = base[rng.integers(0, 40, 1500)] ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (6, 1500)).astype(np.uint64), axis=0)
    prints = np.unique(np.concatenate([base, near]))
    got = np.unpackbits(simhash.links(prints, radius).view(np.uint8), axis=1, bitorder="little")[:, :len(prints)]
    assert (got == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    """Groups beyond a task's share give the same components as whole ones."""
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2**12, 600) << 40)
    df = spark.createDataFrame([(int(p),) for p in prints], "print long")
    monkeypatch.setattr(simhash, "GROUP_ROWS", 64)
    got = simhash.connected_components(simhash.near_pairs(df, 1)).collect()
    linked = [(int(a), int(b)) for a in prints for b in prints if a < b and (int(a) ^ int(b)).bit_count() <= 1]
    want = plain_components([int(p) for p in prints], linked)
    assert {r["node"]: r["root"] for r in got} == {a: want[a] for pair in linked for a in pair}


def test_statistics_follow_their_definitions(docs):
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", outliers.statistics("text").alias("s")).collect()}
    for i, text in enumerate(ODD):
        w = words(text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[:5] == want, i


def test_outliers_lie_far_from_their_source(spark):
    rng = np.random.default_rng(1)
    # Made-up prose; every 20th text shouts and marks each word.
    texts = [" ".join(("w" * n).upper() + "!!" if i % 20 == 0 else "w" * n for n in rng.integers(2, 8, 120)) for i in range(400)]
    rows = spark.createDataFrame([(i, t, "en" if i % 3 else None, "s") for i, t in enumerate(texts)],
                                 "id long, text string, lang string, source string")
    rows = rows.withColumn("stats", outliers.statistics("text")).cache()
    judged = outliers.with_distance(rows, outliers.fit(rows, "stats", "lang", "source"), "stats", "lang", "source", "d").collect()
    assert {r["id"] for r in judged if r["d"] > outliers.Settings().cutoff} == {i for i in range(400) if i % 20 == 0}


def test_no_rows_give_no_results(docs):
    empty = docs.where("false")
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0
    assert packing.pack(empty, "doc_id", "text", TOKENIZER).count() == 0
    stats = empty.withColumn("stats", outliers.statistics("text"))
    assert outliers.fit(stats, "stats", "lang", "source").count() == 0
    assert mixing.mix(empty.select(F.col("doc_id").alias("id"), "source", F.lit(1).alias("size"))).count() == 0


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.pack(docs, "doc_id", "text", TOKENIZER, capacity=512).toPandas()
    ids = {r["doc_id"]: np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
           for r in docs.collect()}
    assert len(got) == sum(-(-len(ids[r["doc_id"]]) // 512) for r in docs.collect())
    for r in got.itertuples():
        part = ids[r.id][r.start:r.start + r.length]
        assert r.start == r.piece * 512 and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s["length"].sum() <= 512 and (s["offset"] == s["length"].cumsum() - s["length"]).all()
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 512 + 1


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    first = packing.best_fit(lengths, 10)
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = rng.integers(1, 60, 40)
        first = packing.best_fit(lengths, 100)
        then = packing.empty_bins(lengths, first, 100)
        assert np.bincount(then, lengths).max() <= 100 and then.max() <= first.max()
        assert np.sum(np.bincount(then, lengths) ** 2) >= np.sum(np.bincount(first, lengths) ** 2)
    lengths = np.array([40, 40, 60, 50, 10])
    assert packing.empty_bins(lengths, np.array([0, 1, 2, 0, 1]), 100).max() == 1


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(2)
    sources = ["a"] * 900 + ["b"] * 80 + ["c"] * 300 + [None] * 120 + ["é"] * 200
    rows = [(i, s, int(rng.integers(0, 50)), "clash") for i, s in enumerate(sources)] + [(5, "a", None, "clash")]
    got = mixing.mix(spark.createDataFrame(rows, "id long, source string, size long, row string")).toPandas()
    size = Counter()
    for _, s, n, _ in rows:
        size[s] += n or 0
    weight = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    target, open_ = {}, set(size)
    while True:
        left = sum(size.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * size[s]}
        if not full:
            break
        target |= {s: 3 * size[s] for s in full}
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    got["source"] = got["source_size"].map({n: s for s, n in size.items()})
    assert len(got) == len(rows) and got["passes"].between(0, 3).all()
    for r in got.groupby("source_size").agg({"taken": "sum", "target": "first"}).itertuples():
        s = next(k for k, n in size.items() if n == r.Index)
        assert r.target == pytest.approx(target[s]) and abs(r.taken - r.target) <= 50


def test_toxicity_learns_pairs_and_holds_out(spark):
    rng = np.random.default_rng(4)
    filler = [f"plain{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        text = list(rng.choice(filler, 12))
        insult, group = (rng.random(2) < 0.5).tolist()
        text += ["fool!"] * insult + ["those people"] * group  # made up: harmful only together
        rows.append((i, " ".join(text), int(insult and group)))
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    labels = df.select("id", "toxic").where("id % 3 > 0").union(spark.createDataFrame([(3, None), (None, 1)], "id long, toxic int"))
    machine = toxicity.train(df, labels, "id", "text", "toxic")
    scored = df.where("id % 3 = 0").select("toxic", toxicity.toxicity("text", machine).alias("p")).toPandas()
    assert ((scored["p"] >= 0.5) == scored["toxic"]).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity("text", machine).alias("p")).collect()
    assert odd[0] == odd[1] and 0 <= odd[0]["p"] <= 1
    nothing = toxicity.train(df, labels.where("false"), "id", "text", "toxic")
    assert df.select(toxicity.toxicity("text", nothing).alias("p")).where("p >= 0.5").count() == 0


def test_packing_leaves_no_words_in_idle_workers(spark, docs, tmp_path):
    own = tmp_path / "own.json"
    own.write_bytes(open(TOKENIZER, "rb").read())
    packing.pieces(docs, "doc_id", "text", str(own), 4096, 1).collect()

    def held(batches):
        for pdf in batches:
            made = tokens.WordEncoder._made.get(str(own))
            yield pdf.assign(id=len(made._ids) + len(made._older) + len(made._pieces) if made else -1)

    found = {r["id"] for r in spark.range(0, 64, 1, 16).mapInPandas(held, "id long").collect()}
    assert 0 in found and max(found) == 0


def test_word_encoder_equals_the_tokenizer():
    rng = np.random.default_rng(6)
    letters = list("abzAZ09éÉßñİΣς'\u0301\u00a0\u2028\x1c.,!<|>-_ \n\t") + ["'s", "'re", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(3000)]
    want = Tokenizer.from_file(TOKENIZER)
    got = tokens.WordEncoder(TOKENIZER).encode([t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == want.encode(text, add_special_tokens=False).ids, repr(text)
