"""Hypothesis tests, exact ranks and box summaries against hand-worked values."""

from __future__ import annotations

import itertools
import random

import pytest

from ludica.operators import ranks, stats


def _two_groups(spark, a, b, value="v"):
    rows = [(1, float(x)) for x in a] + [(0, float(x)) for x in b]
    return spark.createDataFrame(rows, f"g int, {value} double")


def test_welch_example(spark):
    r = stats.welch_t_test(_two_groups(spark, [1, 2, 3], [2, 4, 6]), "g", "v").first()
    assert r["t"] == pytest.approx(-1.5492, abs=1e-4) and r["df"] == pytest.approx(2.9412, abs=1e-4)
    assert 0.2 < r["p_value"] < 0.25


def test_welch_degenerate(spark):
    r = stats.welch_t_test(_two_groups(spark, [1], [2, 4, 6]), "g", "v").first()
    assert r["t"] is None and r["p_value"] is None


def test_proportion_example(spark):
    rows = [(1, 1)] * 20 + [(1, 0)] * 10 + [(0, 1)] * 15 + [(0, 0)] * 30
    r = stats.proportion_z_test(spark.createDataFrame(rows, "c int, s int"), "c", "s").first()
    assert (r["x1"], r["n1"], r["x2"], r["n2"]) == (20, 30, 15, 45)
    assert r["z"] == pytest.approx(2.8347, abs=1e-4) and r["p_value"] == pytest.approx(0.00459, abs=1e-4)


def test_chi_square_with_and_without_correction(spark):
    table = [("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("b", 1, 15)]
    rows = [(k, lab) for k, lab, n in table for _ in range(n)]
    r = stats.chi_square_test(spark.createDataFrame(rows, "k string, y int"), "k", "y").first()
    assert r["chi2"] == pytest.approx(6.7522, abs=1e-4) and r["dof"] == 1 and r["n"] == 75
    three = table + [("c", 0, 5), ("c", 1, 5)]
    rows3 = [(k, lab) for k, lab, n in three for _ in range(n)]
    r3 = stats.chi_square_test(spark.createDataFrame(rows3, "k string, y int"), "k", "y").first()
    expected = _chi2_plain(three)
    assert r3["chi2"] == pytest.approx(expected, rel=1e-9) and r3["dof"] == 2 and r3["n_rows"] == 3


def _chi2_plain(cells):
    rows = {k for k, _, _ in cells}
    cols = {c for _, c, _ in cells}
    obs = {(k, c): n for k, c, n in cells}
    total = sum(obs.values())
    rt = {k: sum(obs.get((k, c), 0) for c in cols) for k in rows}
    ct = {c: sum(obs.get((k, c), 0) for k in rows) for c in cols}
    return sum((obs.get((k, c), 0) - rt[k] * ct[c] / total) ** 2 / (rt[k] * ct[c] / total) for k in rows for c in cols)


def test_chi_square_single_column_has_no_p_value(spark):
    r = stats.chi_square_test(spark.createDataFrame([("a", 0), ("b", 0)], "k string, y int"), "k", "y").first()
    assert r["dof"] == 0 and r["p_value"] is None and r["n_cols"] == 1


def test_chi_square_critical_value(spark):
    from pyspark.sql import functions as F

    from ludica.functions.numeric import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p

    df = spark.createDataFrame([(3.841458820694124, 1.959963984540054, 4.302652729911275)], "c double, z double, t double")
    r = df.select(chi_square_upper_p(F.col("c"), F.lit(1)), normal_two_sided_p(F.col("z")), student_t_two_sided_p(F.col("t"), F.lit(2))).first()
    assert all(v == pytest.approx(0.05, abs=1e-9) for v in r)


def test_spearman_example(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, 3.0), (3, 4.0)], "x int, y double")
    r = stats.spearman_test(df, "x", "y").first()
    assert r["n"] == 4 and r["rho"] == pytest.approx(0.9487, abs=1e-4)


def test_spearman_constant_is_null(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "x int, y double")
    assert stats.spearman_test(df, "x", "y").first()["rho"] is None


def test_mann_whitney_example_and_law(spark):
    r = stats.mann_whitney_test(_two_groups(spark, [1, 2, 2], [2, 3]), "g", "v").first()
    assert r["u"] == 1.0 and (r["n1"], r["n2"]) == (3, 2)
    rev = stats.mann_whitney_test(_two_groups(spark, [2, 3], [1, 2, 2]), "g", "v").first()
    assert r["u"] + rev["u"] == 6.0
    assert r["p_value"] == rev["p_value"]


def test_mann_whitney_matches_pair_count(spark):
    rng = random.Random(7)
    a = [rng.randint(0, 9) for _ in range(40)]
    b = [rng.randint(0, 12) for _ in range(55)]
    brute = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(a, b))
    r = stats.mann_whitney_test(_two_groups(spark, a, b), "g", "v").first()
    assert r["u"] == pytest.approx(brute)


def test_exact_auc_example(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)], "model string, label int, probability double")
    assert stats.exact_auc(df, "label", "probability", ["model"]).first()["roc_auc"] == pytest.approx(0.875)


def test_cumulative_counts_are_exact_with_few_buckets(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r["v"]: r["cum"] for r in ranks.cumulative_counts(df, "v", n_buckets=4).collect()}
    assert all(got[v] == sum(1 for x in vals if x <= v) for v in set(vals))


def test_surrogate_ids_are_dense_and_stable(spark):
    df = spark.createDataFrame([(k * 7919 % 1000,) for k in range(300)], "k long")
    a = {r["k"]: r["id"] for r in ranks.surrogate_ids(df, "k", "id", n_buckets=8).collect()}
    b = {r["k"]: r["id"] for r in ranks.surrogate_ids(df.repartition(5), "k", "id", n_buckets=8).collect()}
    assert sorted(a.values()) == list(range(1, 301)) and a == b


def test_box_summary_matches_numpy(spark):
    import numpy as np

    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 40.0, -30.0, 3.5]
    df = spark.createDataFrame([("g", v) for v in vals] + [("g", None)], "grp string, v double")
    r = {x["grp"]: x for x in stats.box_summary(df, "grp", "v", ["g", "empty"]).collect()}
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    g = r["g"]
    assert (g["n"], g["q1"], g["median"], g["q3"]) == (len(vals), q1, med, q3)
    assert (g["lower_whisker"], g["upper_whisker"]) == (min(inside), max(inside))
    assert g["n_outliers"] == len(vals) - len(inside)
    assert r["empty"]["n"] == 0 and r["empty"]["q1"] is None


def test_prior_max_matches_a_running_maximum(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 1000)) for i in range(200)]
    df = spark.createDataFrame(rows, "b long, v long")
    got = {r["b"]: r["m"] for r in ranks.prior_max(df, "b", "v", "m", n_buckets=6).collect()}
    best = None
    for b, v in rows:
        assert got[b] == best
        best = v if best is None else max(best, v)


def test_proportion_test_of_an_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "is_multi_platform int, is_high_rating int")
    assert tuple(stats.proportion_z_test(empty, "is_multi_platform", "is_high_rating").first()) == (0, 0, 0, 0, None, None)
