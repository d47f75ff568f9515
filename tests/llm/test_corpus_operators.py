"""The corpus operators against plain versions, on small made-up rows."""

import random

import brute_force
import pytest
from pyspark.sql import functions as F

from ragloom.llm import (
    decontamination,
    language_id,
    license_scan,
    ngram_model,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    url_reputation,
)
from ragloom.llm.near_duplicates import fingerprint_links, near_duplicate_groups

STEMS = ["alpha", "Béta", "gamma#", "the", "of", "delta.", "über", "x"]


def prose(rng, n, variety=60):
    return " ".join(rng.choice(STEMS) + str(rng.randrange(variety)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, shared passages and odd cases."""
    rng = random.Random(5)
    passages = [prose(rng, 40) for _ in range(3)]
    out = [
        (i, f"{prose(rng, rng.randrange(60))}\n{rng.choice(passages)[rng.randrange(20):]}\n{prose(rng, rng.randrange(9), 2)}")
        for i in range(60)
    ]
    out += [(100 + i, out[i % 4][1]) for i in range(12)]
    out += [(200, None), (201, ""), (202, " \n\t "), (203, "ab" * 400), (204, "All rights reserved. CC-BY " * 5)]
    return [(i, t, f"host{i % 3}" if i % 7 else None, "clash") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns named like the operators' own."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, words string")
    return frame.withColumn("n_words", F.lit("x")).withColumn("fp", F.lit(1)).withColumn("host", F.lit(2))


def test_rule_counts_match(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        counts = brute_force.rule_counts(text)
        assert tuple(got[i])[1:6] == counts, i
        assert got[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (got[i]["kept"] and got[i]["base_failed"])


def test_bad_host_loses_its_borderline_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    symbols = good + " #" * 9
    rows = [(i, symbols if i < 80 else good, "bad" if i < 90 else "fine") for i in range(300)]
    rows += [(300, symbols, "fine")]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0] and got[85] and got[200] and got[300]


@pytest.mark.parametrize("crowded", [repeated_text.MAX_STRETCHES, 2])
def test_repeated_text_matches(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "MAX_STRETCHES", crowded)
    want = brute_force.without_repeats([r[:2] for r in rows])
    got = repeated_text.remove_repeated_text(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        kept, runs = want[r["doc"]["doc_id"]]
        assert (r["kept"], r["n_spans"]) == (kept.decode(errors="ignore"), runs)
        assert r["n_bytes"] - r["n_removed"] == len(kept)


@pytest.mark.parametrize("crowded", [repeated_text.MAX_STRETCHES, 2])
@pytest.mark.parametrize("parts", [1, 7])
def test_equal_rows_are_no_repeats_of_each_other(spark, rows, monkeypatch, crowded, parts):
    monkeypatch.setattr(repeated_text, "MAX_STRETCHES", crowded)
    once = [r[:2] for r in rows]
    want = brute_force.without_repeats(once)
    frame = spark.createDataFrame(once * 2 + once[::3], "doc_id long, text string").repartition(parts)
    got = repeated_text.remove_repeated_text(frame).collect()
    assert len(got) == len(once * 2 + once[::3])
    for r in got:
        kept, runs = want[r["doc"]["doc_id"]]
        assert (r["kept"], r["n_spans"]) == (kept.decode(errors="ignore"), runs)


@pytest.mark.parametrize("max_group", [1 << 14, 3])
def test_near_duplicates_match(spark, max_group):
    rng = random.Random(2)
    fps = {}
    for i in range(40):  # clusters of fingerprints some bits apart
        base = rng.getrandbits(64)
        for k in range(6):
            fps[len(fps)] = base
            for _ in range(rng.randrange(4)):
                base ^= 1 << rng.randrange(64)
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in fps.items()]
    links = fingerprint_links(spark.createDataFrame(signed, "id long, fp long").select("fp").distinct(), 3, max_group)
    parent = {x: x for x in fps.values()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links.collect():
        parent[root(a % (1 << 64))] = root(b % (1 << 64))
    want = brute_force.components(fps)
    got = {}
    for i, x in fps.items():
        got.setdefault(root(x), i)
    assert {i: got[root(x)] for i, x in fps.items()} == want


def test_near_duplicate_groups_match(docs, rows):
    fps = {i: brute_force.fingerprint(t) for i, t, *_ in rows}
    want = brute_force.components(fps)
    got = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in got} == {i: (fps[i], want[i]) for i in fps}


def test_license_phrases_match(docs, rows):
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text, *_ in rows:
        assert tuple(got[i])[1:6] == brute_force.phrase_places(text, license_scan.PHRASES), i


def test_license_notice_with_changed_words(spark):
    text = "x y this work is now licensed under the GNU General Public License, version 3. z"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "gpl,gpl-3.0"


def test_benchmark_passages_are_found(spark):
    rng = random.Random(9)
    items = [(k, prose(rng, 30, 10**6)) for k in range(8)]
    changed = items[3][1].split()
    changed[0] = "changed"
    rows = [
        (1, f"{prose(rng, 50)} {items[0][1].replace("alpha", "ALPHA")} {prose(rng, 50)}"),
        (2, " ".join(changed)),
        (3, prose(rng, 300)),
        (4, " ".join(items[5][1].split()[:15])),
        (5, None),
    ]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*items, (9, None), (10, "too short")], "item_id long, text string"),
    ).collect()
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    assert set(got) == {(1, 0), (2, 3)}
    assert got[2, 3] == pytest.approx(brute_force.shingle_similarity(changed, items[3][1].split()))


def test_edited_benchmark_passages_match(spark):
    """Every window of every text compared, with passages around the threshold."""
    rng = random.Random(3)
    items = [prose(rng, rng.randrange(15, 60), 10**6).split() for _ in range(60)]
    items += [(prose(rng, 9, 10**6) + " ").split() * 4, ["x"] * 30]  # with repeated shingles
    rows = []
    for item in items * 4:
        ws = list(item)
        for _ in range(rng.randrange(1, 4)):  # made-up edits, most of them near an end
            at = rng.choice([0, 1, len(ws) - 2, len(ws) - 1, rng.randrange(len(ws))])
            ws[at : at + rng.randrange(3)] = prose(rng, rng.randrange(3), 10**6).split()
        if rng.random() < 0.4:
            ws[-5:] = prose(rng, 5, 10**6).split()
        rows.append(prose(rng, rng.choice([0, 20])).split() + ws + prose(rng, rng.choice([0, 20])).split())
    want = {}
    for d, ws in enumerate(rows):
        for i, item in enumerate(items):
            if set(ws) & set(item):
                best = brute_force.best_window_similarity(ws, item)
                if best >= 0.8:
                    want[d, i] = best
    assert sum(x < 0.9 for x in want.values()) > 40
    found = decontamination.benchmark_matches(
        spark.createDataFrame([(d, " ".join(ws)) for d, ws in enumerate(rows)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(ws)) for i, ws in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == pytest.approx(want)
    for r in found:
        window = rows[r["doc_id"]][r["first_word"] :][: r["n_words"]]
        assert brute_force.shingle_similarity(window, items[r["item_id"]]) == pytest.approx(r["similarity"])


URLS = [
    "http://a.Example.ORG/es/1?x=/y", "https://example.org", "x.org/es/", None, "", "ftp://b.example.com/de/#a",
    "http://www.site.net/de/", "://", "HTTP://Q.com/fr/a://b", "http://notexample.org/es/2", "http://h.org?a/b",
]


def test_url_rules_match(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/")]
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_reputation.judge_urls(pages, rules).collect()}
    for i, url in enumerate(URLS):
        host, path = brute_force.url_parts(url)
        rule, verdict = brute_force.url_rule(host, path, rules)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (verdict or got[i]["verdict"])


def test_reputation_follows_labels(spark):
    rows = [("bad.site.com", False)] * 40 + [("good.site.com", True)] * 40 + [("new.site.com", None), ("o.net", True)]
    got = {r["host"]: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got["bad.site.com"]["bound"] < 0.5 < got["good.site.com"]["good"]
    assert got["bad.site.com"]["good"] < got["new.site.com"]["good"] < got["good.site.com"]["good"]


def test_text_probabilities(docs, rows, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD", 200)
    monkeypatch.setattr(ngram_model, "BLOCK", 500)
    learn = [i % 5 != 0 for i, *_ in rows]
    want = dict(zip((r[0] for r in rows), brute_force.single_word_scores([r[1] for r in rows], learn)))
    got = ngram_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        n, known, total, base = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_languages_and_mixed_text(spark):
    rng = random.Random(1)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "ter"], "cc": ["да", "не", "ро"]}  # made-up languages

    def text(language, n):
        return " ".join("".join(rng.choices(parts[language], k=3)) for _ in range(n))

    rows = [(i, text(x, 60), x) for i, x in enumerate(list(parts) * 10)]
    train = spark.createDataFrame(rows, "id int, text string, lang string")
    model = language_id.fit_language_model(train.select("id", "text"), train.select("id", "lang"))
    texts = [text("aa", 30), text("cc", 5), f"{text('aa', 20)} {text('bb', 30)}", None, "12 - 3"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["x"] for r in frame.select("i", language_id.language_spans(frame, model).alias("x")).orderBy("i").collect()]
    assert [g["language"] for g in got] == ["aa", "cc", "bb", "und", "und"]
    assert [tuple(s) for s in got[2]["spans"]] == [("aa", 0, 20), ("bb", 20, 30)]


def test_quality_of_unseen_text(spark):
    rng = random.Random(4)
    rows = [(prose(rng, 80) if i % 3 else prose(rng, 80).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(240)]
    rows = [(i, *r) for i, r in enumerate([*rows, (None, 1), ("", None)])]
    frame = spark.createDataFrame(rows, "id int, text string, quality int")
    model = quality_classifier.fit_quality_model(frame.select("id", "text"), frame.filter("id < 150").select("id", "quality"))
    got = frame.select("text", "quality", quality_classifier.quality_score(frame, model).alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in got)
    unseen = [r for r in got[150:] if r["text"]]
    assert sum((r["p"] >= 0.5) == r["quality"] for r in unseen) >= 0.95 * len(unseen)


def test_packing_places_every_piece_once(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([7, 30, 55, 93, 100, rng.randrange(1, 101)])) for i in range(900)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long").repartition(5)
    places = packing.pack(pieces, 100).collect()
    assert len(places) == len(rows)
    used = {}
    for r in places:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spots in used.values():
        end = 0
        for offset, n in sorted(spots):
            assert offset == end
            end += n
        assert end <= 100
    # No two pieces over half a sequence fit together.
    fewest = max(sum(n for _, n in rows) / 100, sum(n > 50 for _, n in rows))
    assert len(used) <= 1.02 * fewest + 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality_rules.judge_documents(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert ngram_model.score_texts(none, F.lit(True)).count() == 0
    model = quality_classifier.fit_quality_model(none.select("doc_id", "text"), none.select("doc_id", F.lit(1)))
    assert none.select(quality_classifier.quality_score(none, model)).count() == 0
    assert url_reputation.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), []).count() == 0


def test_labelled_sample_takes_the_smallest_hashes_of_a_large_label(spark):
    from ragloom.llm.native import labelled_sample

    texts = spark.range(20_000).selectExpr("id", "cast(id as string) as text")
    labels = spark.range(20_000).selectExpr("id", "if(id < 5, 'rare', 'common') as label")
    got = {(r.label, r.text) for r in labelled_sample(texts, labels, 30).collect()}
    common = labels.filter("id >= 5").orderBy(F.xxhash64("id")).limit(30).collect()
    assert got == {("common", str(r.id)) for r in common} | {("rare", str(i)) for i in range(5)}
