"""Stages of the corpus pipeline on small made-up rows."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "river", "stone", "walks", "under", "bright", "quiet", "cloud", "harbor", "window"]) + str(rng.randrange(90)) for _ in range(n))


def table(spark, rows):
    """Documents with the given ids and texts."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS).repartition(3)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder with labels, and a benchmark of two passages."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i) if i % 2 else "buy now " * 40 + str(i)) for i in range(400)]
    table(spark, docs).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose("b1", 40)), (2, prose("b2", 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_rejected_texts_go_whatever_their_ids(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    good, bad = prose("new"), "buy now " * 50
    odd = table(spark, [(1000, good), (1000, bad), (None, good), (None, bad), (1001, good), (1001, good)])
    got = corpus_pipeline.keep_good_text(spark, docs.union(odd), data_dir)
    assert got.columns == docs.columns
    new = [r for r in kept(got) if r[0] is None or r[0] >= 1000]
    assert new == sorted([(1000, good), (None, good), (1001, good), (1001, good)], key=str)


def test_repeated_passages_go(spark):
    passage, a, b = prose("shared", 30), prose("a", 20), prose("b", 20)
    rows = [(1, f"{a} {passage}"), (2, f"{passage} {b}"), (3, passage), (4, a), (4, b), (None, passage), (5, None), (6, "")]
    docs = table(spark, rows)
    got = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    by_id = defaultdict(list)
    for i, t in kept(got):
        by_id[i].append(t)
    assert by_id[1] == [f"{a} {passage}"] and by_id[None] == [passage]
    assert passage not in by_id[2][0] and by_id[2][0].endswith(b[5:])
    assert 3 not in by_id and by_id[5] == [None] and by_id[6] == [""]
    assert all(r["n_chars"] == len(r["text"] or "") for r in got.filter("text is not null").collect())


def test_leaks_go_and_clean_texts_with_their_ids_stay(spark, data_dir):
    leak, clean = f"{prose('x', 20)} {prose('b1', 40)} {prose('y', 20)}", prose("clean")
    docs = table(spark, [(1, leak), (1, clean), (None, leak), (None, clean), (2, clean), (2, clean), (3, None), (4, prose("b2", 40))])
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir)
    assert got.columns == docs.columns
    assert kept(got) == sorted([(1, clean), (None, clean), (2, clean), (2, clean), (3, None)], key=str)


def test_packing_places_every_piece_once(spark):
    docs = table(spark, [(1, prose(1, 3000)), (2, "short"), (2, "short"), (None, None), (3, "")])
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(r["length"] for r in rows)[:4] == [1, 1, 2, 2]
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= corpus_pipeline.SEQUENCE_TOKENS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, data_dir, name, stage):
    assert stage(spark, table(spark, []), data_dir).count() == 0


def test_all_stages_in_turn(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids and all(i % 2 for i in ids)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in ("one", "two", "three"))
    rows = [(1, a), (1, a), (2, a), (3, b), (4, c), (4, b), (5, c), (6, "alone"), (6, "alone"), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    kept = sorted(map(tuple, got.collect()), key=str)
    assert kept == sorted([(1, a), (3, b), (4, c), (6, "alone"), (None, a), (None, a)], key=str)
