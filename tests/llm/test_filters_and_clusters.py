"""Quality rules, filter interactions and centroid clusters against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ludica.llm.centroid_clusters import build_tree, cluster_vectors, exact, search
from ludica.llm.filter_audit import filter_interactions
from ludica.llm.quality_rules import apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str) -> tuple[int, ...]:
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark, texts):
    odd = [(60, "a\nb\n\na\n a\n\x0b\na"), (61, "x y z\x1cq " * 3), (62, "# * \U0001f600$ <b>é|\n" * 40)]
    rows = [(i, t, None if i == 61 else "en", f"s{(i or 0) % 2}", 5) for i, t in texts + odd]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)).collect()
    expected = Counter((i, *_counts(t or "")) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_limits_follow_language_and_source(spark):
    rng = np.random.default_rng(4)
    prose = lambda size, end="": " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(size, size + 3))) + end for _ in range(80))
    # one site marks every word, another has long words; what is normal there is odd elsewhere
    rows = [(i, prose(3), "en", "plain") for i in range(120)] + [(i, prose(3, "*"), "en", "marked") for i in range(200, 320)] + [(i, prose(9), "de", "plain") for i in range(400, 520)]
    rows += [(1000, prose(3, "*"), "en", "plain"), (1001, prose(9), "en", "plain"), (1002, prose(9), "de", "plain"), (1003, prose(9), "de", "tiny"), (1004, prose(3, "*****"), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    failed = {r.doc_id: r.failed_rules for r in apply_rules(docs, least_group=100).collect() if not r.kept}
    assert set(failed) == {1000, 1001, 1004} and "symbols" in failed[1000] and failed[1001] == ["word_length"]
    assert apply_rules(docs.limit(0)).count() == 0


def test_filter_interactions_match_brute_force(spark, texts):
    rows = [(i, t, ("en", None, "", "fr")[n % 4]) for n, (i, t) in enumerate(texts)] + [(70, "A $ " * 60, "fr"), (71, "A $ " * 60, "en"), (9, "A $ " * 60, "fr"), (72, "Ab cde " * 2, "de")]
    labels = [(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(9, 72)] + [(9, 1, None), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(3)
    got = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}

    good, toxic = {i for i, q, _ in labels if q == 1 and i}, {i for i, _, t in labels if t == 1 and i}
    judged: dict[str, list] = {}
    for i, t, lang in rows:
        t = t or ""
        w = WORD.findall(t)
        earlier = i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in rows)
        failed = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": earlier}
        judged.setdefault(lang or "", []).append((i, {f for f in failed if failed[f]}))
    expected, removed_by = {}, Counter()
    for part, held in judged.items():
        for order in map("".join, permutations("ABCDE")):
            left = held
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [d for d in left if f not in d[1]]
                fails = sum(f in failed for _, failed in held)
                removed_by[part, f] += len(gone)
                expected[part, order, step] = (len(left), len(gone), fails - len(gone), sum(failed == {f} for _, failed in held), sum(i in good for i in gone), sum(i in toxic for i in gone))
    assert found == {(part, order, step): (*v, removed_by[part, order[step - 1]]) for (part, order, step), v in expected.items()}
    assert filter_interactions(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_tree_search_equals_a_full_search(size):
    rng = np.random.default_rng(size)
    for scale in (2, 1000, 2**40):
        centroids, vectors = (exact(rng.integers(-scale, scale, (n, 3))) for n in (size, 200))
        centroids[-1] = centroids[0]
        cluster, distance = search(build_tree(centroids), vectors)
        full = ((vectors[:, None, :].astype(object) - centroids[None]) ** 2).sum(2)
        assert cluster.tolist() == [min(range(size), key=lambda k, row=row: (row[k], k)) for row in full]
        assert distance.tolist() == full.min(1).tolist()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(np.float32(x)) for x in rng.normal(i % 3, 0.4, 4)]) for i in range(150)] + [(200 + i, [0.5] * 4) for i in range(60)]
    odd = [(300, None), (301, [1.0] * 3), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    points = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    centroids = [points[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(4):
        held: dict[int, list] = {}
        for v in points.values():
            held.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k], strict=True)] if k in held else c for k, c in enumerate(centroids)]
    found, final = cluster_vectors(table, clusters=5, rounds=4, dim=4)
    assert final.tolist() == centroids
    assert {r.vec_id: (int(r.distance), r.cluster) for r in found.collect()} == {i: near(v) for i, v in points.items()}
    few, held = cluster_vectors(table.where("vec_id in (1, 2, 303)"), dim=4)
    assert few.count() == len(held) == 2 and cluster_vectors(table.limit(0), dim=4)[0].count() == 0


def test_huge_components_are_exact(spark):
    table = spark.createDataFrame([(1, [1e12, -1e12]), (2, [1e12, 0.0]), (3, [1e300, 1.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.distance) for r in cluster_vectors(table, clusters=1, rounds=0, dim=2)[0].collect()}
    first = min((1, 2, 3), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    whole = {1: (1024 * 10**12, -1024 * 10**12), 2: (1024 * 10**12, 0), 3: (2**62, 1024)}
    assert found == {i: sum((a - b) ** 2 for a, b in zip(v, whole[first], strict=True)) for i, v in whole.items()}
