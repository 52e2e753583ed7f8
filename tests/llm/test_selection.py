"""Line quality, importance resampling and clustering against plain versions, over made-up rows that include odd ones."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest

from meteostream.llm import chain_field, clustering, importance, line_quality

NO_ITEMS = "item_id long, text string"


def test_chain_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    field = chain_field.ChainField(rng.normal(size=3), rng.normal(size=2), rng.normal(size=(2, 2)))
    lengths = np.array([1, 5, 2, 7, 1, 3])
    x = rng.normal(size=(lengths.sum(), 3)) * 2
    want, at = [], 0
    for n in lengths.tolist():
        labellings = np.array(list(itertools.product((0, 1), repeat=n)))
        weight = np.exp([field.start[y[0]] + (x[at:at + n] @ field.weights) @ y + field.step[y[:-1], y[1:]].sum() for y in labellings])
        want += (weight @ labellings / weight.sum()).tolist()
        at += n
    assert np.allclose(chain_field.marginals(field, x, lengths), want)


def test_chain_learns_that_labels_stay():
    rng = np.random.default_rng(1)
    lengths = np.full(300, 12)
    y = np.repeat(rng.integers(0, 2, 900), 4)
    x = np.stack([np.ones(3600), 2 * y - 1 + rng.normal(size=3600) * 2], axis=1)
    field = chain_field.fit(x, y, lengths)
    alone = chain_field.fit(x, y, np.ones(3600, dtype=np.int64))
    right = [((chain_field.marginals(f, x, n) > 0.5) == y).mean() for f, n in ((field, lengths), (alone, np.ones(3600, dtype=np.int64)))]
    assert right[0] > right[1] + 0.05
    assert field.step[0, 0] > field.step[0, 1] and field.step[1, 1] > field.step[1, 0]


def made_up_quality(rng, good):
    """Prose, or the same kind of words with symbols behind them; a bad text ends with one good line."""
    def line(mark):
        return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) + mark for _ in range(rng.integers(5, 20)))
    return "\n".join([line("" if good else "##") for _ in range(rng.integers(2, 6))] + ([] if good else [line("")]))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(4)
    texts = [(i, made_up_quality(rng, i % 3 > 0)) for i in range(400)]
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts], "doc_id long, quality int")


def test_line_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    got = line_quality.score_documents(docs, line_quality.fit_line_quality(docs, labels)).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 50 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95


def test_line_quality_never_learns_from_held_out_labels(labelled):
    docs, labels = labelled
    flipped = labels.withColumn("quality", line_quality.F.expr("if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 1 - quality, quality)"))
    one, other = (line_quality.fit_line_quality(docs, x) for x in (labels, flipped))
    assert np.allclose(one.field.weights, other.field.weights)


def test_a_text_scores_alone_as_among_others(labelled, rows):
    model, texts = line_quality.fit_line_quality(*labelled), [t or "" for _, t, *_ in rows]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts])


def plain_runs(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [zlib.crc32(x) % 10000 for x in [*words, *(a + b" " + b for a, b in zip(words, words[1:]))]]


def test_importance_resampling(spark, docs, rows):
    items = [(1, rows[0][1]), (2, None), (3, rows[10][1]), (4, "é!É")]
    corpus, target = np.zeros(10000, dtype=int), np.zeros(10000, dtype=int)
    runs = {i: plain_runs(t) for i, t, *_ in rows}
    for _, found in runs.values():
        np.add.at(corpus, found, 1)
    for _, t in items:
        np.add.at(target, plain_runs(t)[1], 1)
    s_all, t_all = int(corpus.sum()), int(target.sum())
    gain = [math.floor(1000 * math.log((int(t) + 1) * (s_all + 10000) / ((int(s) + 1) * (t_all + 10000)))) for s, t in zip(corpus, target)]
    want = {}
    for i, (_, found) in runs.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    drawn = sorted((i for i in runs if runs[i][0] >= 20), key=lambda i: (-want[i][2], i))
    drawn = drawn[:25 * len(drawn) // 100]
    target_table = spark.createDataFrame(items, NO_ITEMS)
    got = importance.resampling_ranks(docs, target_table).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == want
    assert [r.doc_id for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == drawn
    assert {r["rank"] for r in got} == {None, *range(1, len(drawn) + 1)}
    kept = importance.draw_documents(docs, target_table)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(drawn)


def test_runs_of_three_words():
    n, runs = importance.RunHasher(1 << 20, 3)("A b, c d")
    want = [zlib.crc32(x) % (1 << 20) for x in (b"a", b"b", b"c", b"d", b"a b", b"b c", b"c d", b"a b c", b"b c d")]
    assert (n, np.frombuffer(runs, "<u4").tolist()) == (4, want)


def test_clusters(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(v) for v in x] for x in rng.normal(size=(300, 64)).round(1)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [*[1.0] * 63, None], [*[1.0] * 63, float("nan")], [*[1.0] * 63, float("-inf")]]
    rows = list(enumerate(vectors + vectors[:5] + odd))
    x = np.floor(64 * np.array(vectors + vectors[:5])).astype(np.int64)
    middle = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]].copy()
    for turn in range(4):
        away = ((x[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for c in range(16 if turn < 3 else 0):
            if (nearest == c).any():
                middle[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = away.min(axis=1)
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cells string, cluster int")
    got = {r.vec_id: r for r in clustering.cluster_vectors(table.repartition(3)).collect()}
    assert len(got) == len(x)
    for i, r in got.items():
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (nearest[i], least[i], least[nearest == nearest[i]].sum(), least.sum())
        assert r.centroid == middle[nearest[i]].tolist()


def test_nearest_centroid_with_ties_and_far_values():
    rng = np.random.default_rng(8)
    centroids = rng.integers(-2, 3, (9, 3))
    vectors = np.vstack([rng.integers(-4, 5, (500, 3)), [[10**8, 0, -10**8]], centroids])
    away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = clustering.nearest_centroids(vectors, centroids)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_odd_tables(spark, odd_docs, no_docs):
    items, labels = spark.createDataFrame([], NO_ITEMS), spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    n = odd_docs.count()
    for docs, size in ((odd_docs, n), (no_docs, 0)):
        assert importance.resampling_ranks(docs, items, percent=100, least_words=0).where("rank is not null").count() == size
        scores = line_quality.score_documents(docs, line_quality.fit_line_quality(docs, labels)).collect()
        assert len(scores) == size and all(r.score == 0.5 for r in scores)
    assert clustering.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    few = spark.createDataFrame([(None, [0.5] * 64), (3, [0.5] * 64), (3, [1e300] * 64)], "vec_id long, embedding array<double>")
    assert [r.distance for r in clustering.cluster_vectors(few).collect()] == [0, 0, 0]
