"""Hypothesis tests and distribution summaries as distributed aggregations.

Each test reduces the data with partial aggregates to a handful of sums, then
computes its statistic and p-value in one projection of the one-row result.
Rank-based tests rank per distinct value (see ``ranks``), never per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.numeric import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p
from ludica.operators.ranks import average_ranks, cumulative_counts

SIGNIFICANCE = 0.05
QUARTILES = (0.25, 0.5, 0.75)


def welch_t_test(df: DataFrame, group_col: str, value_col: str, first_value=1) -> DataFrame:
    """Welch's unequal-variance t-test of ``value_col``, group ``first_value`` against the rest."""
    v = F.col(value_col)
    in1 = F.col(group_col) == F.lit(first_value)
    valid = df.filter(v.isNotNull() & ~F.isnan(v))
    agg = valid.agg(
        F.count(F.when(in1, v)).alias("n1"),
        F.count(F.when(~in1, v)).alias("n2"),
        F.avg(F.when(in1, v)).alias("mean1"),
        F.avg(F.when(~in1, v)).alias("mean2"),
        F.var_samp(F.when(in1, v)).alias("var1"),
        F.var_samp(F.when(~in1, v)).alias("var2"),
    )
    return welch_from_moments(agg).select("n1", "n2", "mean1", "mean2", "t", "df", "p_value")


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Adds ``t``, ``df`` and ``p_value`` to rows of sizes, means and sample variances of two groups."""
    v1 = F.col("var1") / F.col("n1")
    v2 = F.col("var2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((v1 + v2) > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(v1 + v2))
    dof = F.when(ok, (v1 + v2) * (v1 + v2) / (v1 * v1 / (F.col("n1") - 1) + v2 * v2 / (F.col("n2") - 1)))
    out = moments.withColumns({"t": t, "df": dof})
    return out.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def cohort_counts(df: DataFrame, cohort_col: str, success_col: str, cohorts=(1, 0)) -> DataFrame:
    """Successes and sizes per cohort, every listed cohort present (0 and 0 when empty)."""
    aggs = []
    for c in cohorts:
        member = F.col(cohort_col) == F.lit(c)
        aggs += [F.count_if(member & (F.col(success_col) == 1)).alias(f"s{c}"), F.count_if(member).alias(f"n{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).cast("int").alias(cohort_col), F.col(f"s{c}").alias("n_success"), F.col(f"n{c}").alias("n_obs")) for c in cohorts])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def proportion_z_test(df: DataFrame, cohort_col: str, success_col: str) -> DataFrame:
    """Two-proportion z-test with a pooled proportion; cohort 1 against cohort 0."""
    c1 = F.col(cohort_col) == 1
    c0 = F.col(cohort_col) == 0
    s = F.col(success_col) == 1
    agg = df.agg(
        F.count_if(c1 & s).alias("x1"), F.count_if(c1).alias("n1"),
        F.count_if(c0 & s).alias("x2"), F.count_if(c0).alias("n2"),
    )
    return proportion_z_from_counts(agg)


def proportion_z_from_counts(agg: DataFrame) -> DataFrame:
    x1, n1, x2, n2 = (F.col(c).cast("double") for c in ("x1", "n1", "x2", "n2"))
    p = F.try_divide(x1 + x2, n1 + n2)
    ok = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    z = F.when(ok, (x1 / n1 - x2 / n2) / F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = agg.select("x1", "n1", "x2", "n2", z.alias("z"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z")))


def contingency_counts(df: DataFrame, row_col: str, label_col: str, labels=(0, 1)) -> DataFrame:
    """Per row value: counts of each label (``n_<label>``) and the row total. Null keys dropped."""
    keyed = df.filter(F.col(row_col).isNotNull() & F.col(label_col).isNotNull())
    aggs = [F.count_if(F.col(label_col) == F.lit(v)).alias(f"n_{v}") for v in labels]
    return keyed.groupBy(F.col(row_col).alias("row_value")).agg(*aggs, F.count("*").alias("row_total"))


def chi_square_test(df: DataFrame, row_col: str, label_col: str, labels=(0, 1)) -> DataFrame:
    """Chi-square test of independence, Yates-corrected when there is one degree of freedom.

    Empty cells count as 0; label columns that never occur are left out of the table.
    """
    rows = contingency_counts(df, row_col, label_col, labels)
    sums = []
    for v in labels:
        n = F.col(f"n_{v}").cast("double")
        sums += [F.sum(n).alias(f"C_{v}"), F.sum(n * n / F.col("row_total")).alias(f"S_{v}")]
    # A 2 x 2 table needs its cells for the continuity correction: first and last row by key.
    corner = [F.min_by(F.col(f"n_{labels[0]}"), F.col("row_value")).alias("a"), F.min_by(F.col("row_total"), F.col("row_value")).alias("ra")]
    g = rows.agg(F.count("*").alias("n_rows"), F.sum("row_total").alias("n"), *sums, *corner)
    n = F.col("n").cast("double")
    present = [F.col(f"C_{v}") > 0 for v in labels]
    n_cols = sum((F.when(p, 1).otherwise(0) for p in present), F.lit(0))
    dof = (F.col("n_rows") - 1) * (n_cols - 1)
    plain = n * (sum((F.when(p, F.col(f"S_{v}") / F.col(f"C_{v}")).otherwise(0.0) for p, v in zip(present, labels)), F.lit(0.0)) - F.lit(1.0))
    # Yates: every cell of a 2 x 2 table has the same |O - E|.
    c0 = F.col(f"C_{labels[0]}").cast("double")
    c1 = F.col(f"C_{labels[1]}").cast("double") if len(labels) > 1 else F.lit(0.0)
    ra = F.col("ra").cast("double")
    rb = n - ra
    dev = F.abs(F.col("a") - ra * c0 / n)
    adj = dev - F.least(F.lit(0.5), dev)
    inv_e = n / (ra * c0) + n / (ra * c1) + n / (rb * c0) + n / (rb * c1)
    yates = adj * adj * inv_e
    chi2 = F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit(None).cast("double")).when(dof == 1, yates).otherwise(F.greatest(plain, F.lit(0.0)))
    out = g.select(
        chi2.alias("chi2"),
        dof.cast("bigint").alias("dof"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        n_cols.cast("bigint").alias("n_cols"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    out = out.withColumn("p_value", F.when(F.col("dof") > 0, chi_square_upper_p(F.col("chi2"), F.col("dof"))))
    return out.select("chi2", "p_value", "dof", "n_rows", "n_cols", "n")


def spearman_test(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Spearman's rho over complete pairs, with a two-sided t-based p-value."""
    pairs = df.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull() & ~F.isnan(F.col(y_col).cast("double")) & ~F.isnan(F.col(x_col).cast("double")))
    cells = pairs.groupBy(x_col, y_col).agg(F.count("*").alias("w"))
    rx = average_ranks(cells, x_col, weight_col="w").select(x_col, F.col("avg_rank").alias("rx"))
    ry = average_ranks(cells, y_col, weight_col="w").select(y_col, F.col("avg_rank").alias("ry"))
    ranked = cells.join(rx, x_col).join(ry, y_col)
    n_all = F.sum("w")
    agg = ranked.agg(
        n_all.alias("n"),
        F.sum(F.col("w") * F.col("rx")).alias("sx"),
        F.sum(F.col("w") * F.col("ry")).alias("sy"),
        F.sum(F.col("w") * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(F.col("w") * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(F.col("w") * F.col("rx") * F.col("ry")).alias("sxy"),
    )
    n = F.col("n").cast("double")
    mean = (n + F.lit(1.0)) / F.lit(2.0)
    cov = F.col("sxy") - mean * (F.col("sx") + F.col("sy")) + n * mean * mean
    varx = F.col("sxx") - F.lit(2.0) * mean * F.col("sx") + n * mean * mean
    vary = F.col("syy") - F.lit(2.0) * mean * F.col("sy") + n * mean * mean
    ok = (n >= 3) & (varx > 1e-9) & (vary > 1e-9)
    rho = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(varx * vary))))
    out = agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho"))
    t = F.col("rho") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("rho") * F.col("rho")))
    p = F.when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0)).otherwise(student_t_two_sided_p(t, F.col("n") - 2))
    return out.withColumn("p_value", F.when(F.col("rho").isNotNull(), p))


def rank_sum_parts(df: DataFrame, group_col: str, value_col: str, first_value=1) -> DataFrame:
    """One row: n1, n2, R1 (rank sum of the first group) and the tie term sum(t^3 - t)."""
    v = F.col(value_col)
    valid = df.filter(v.isNotNull() & ~F.isnan(v.cast("double")))
    per_value = valid.groupBy(value_col).agg(
        F.count("*").alias("t"), F.count_if(F.col(group_col) == F.lit(first_value)).alias("t1")
    )
    ranked = average_ranks(per_value, value_col, weight_col="t").select(value_col, "avg_rank")
    joined = per_value.join(ranked, value_col)
    t = F.col("t").cast("double")
    return joined.agg(
        F.coalesce(F.sum("t1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.sum(F.col("t") - F.col("t1")), F.lit(0)).cast("bigint").alias("n2"),
        F.coalesce(F.sum(F.col("t1") * F.col("avg_rank")), F.lit(0.0)).alias("r1"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("ties"),
    )


def mann_whitney_test(df: DataFrame, group_col: str, value_col: str, first_value=1) -> DataFrame:
    """Two-sided Mann-Whitney U with tie correction and continuity correction (normal approximation)."""
    parts = rank_sum_parts(df, group_col, value_col, first_value)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + F.lit(1.0)) / F.lit(2.0)
    var = n1 * n2 / F.lit(12.0) * (big_n + F.lit(1.0) - F.col("ties") / (big_n * (big_n - F.lit(1.0))))
    sigma = F.sqrt(var)
    z = F.greatest(F.lit(0.0), F.abs(u - n1 * n2 / F.lit(2.0)) - F.lit(0.5)) / sigma
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (var > 0)
    p = F.least(F.lit(1.0), normal_two_sided_p(z))
    return parts.select("n1", "n2", u.alias("u"), F.when(ok, p).alias("p_value"))


def exact_auc(df: DataFrame, label_col: str, score_col: str, group_cols=()) -> DataFrame:
    """Area under the ROC curve from the rank sum of the positives; ties count one half."""
    g = list(group_cols)
    per_value = df.groupBy(*g, score_col).agg(F.count("*").alias("t"), F.count_if(F.col(label_col) == 1).alias("t1"))
    ranked = average_ranks(per_value, score_col, g, weight_col="t").select(*g, score_col, "avg_rank")
    parts = per_value.join(ranked, [*g, score_col]).groupBy(*g).agg(
        F.sum("t1").cast("double").alias("n1"),
        F.sum(F.col("t") - F.col("t1")).cast("double").alias("n0"),
        F.sum(F.col("t1") * F.col("avg_rank")).alias("r1"),
    )
    u = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2
    return parts.select(*g, F.when((F.col("n1") > 0) & (F.col("n0") > 0), u / (F.col("n1") * F.col("n0"))).alias("roc_auc"))


def box_summary(df: DataFrame, group_col: str, value_col: str, groups: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts per group.

    Exact: each quantile's neighbouring order statistics are located in the cumulative
    counts of distinct values, all in one aggregation. A value outside the whiskers is
    exactly a value outside the fences, so whiskers and outliers share a second pass.
    Listed groups without values give n 0 and nulls.
    """
    v = F.col(value_col)
    valid = df.filter(v.isNotNull() & ~F.isnan(v.cast("double")) & F.col(group_col).isNotNull()).select(group_col, v.cast("double").alias("v"))
    cc = cumulative_counts(valid, "v", [group_col])
    first_pos = F.col("cum") - F.col("cnt")
    last_pos = F.col("cum") - 1
    aggs = [F.first("n_group").alias("n")]
    for i, q in enumerate(QUARTILES):
        pos = (F.col("n_group") - 1) * F.lit(q)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("n_group") - 1)
        aggs += [
            F.min(F.when((first_pos <= lo) & (lo <= last_pos), F.col("v"))).alias(f"lo{i}"),
            F.min(F.when((first_pos <= hi) & (hi <= last_pos), F.col("v"))).alias(f"hi{i}"),
            F.first(pos - lo).alias(f"frac{i}"),
        ]
    parts = cc.groupBy(group_col).agg(*aggs)
    quart = parts.select(
        group_col, "n",
        *[(F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"frac{i}")).alias(name) for i, name in enumerate(("q1", "median", "q3"))],
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(group_col, (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"))
    outside = (F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence"))
    tails = cc.join(F.broadcast(fences), group_col).groupBy(group_col).agg(
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("n_outliers"),
    )
    full = quart.join(tails, group_col)
    spine = df.sparkSession.createDataFrame([(g,) for g in groups], f"{group_col} string")
    res = spine.join(F.broadcast(full), group_col, "left")
    return res.select(
        F.col(group_col).alias("grp"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def verdict(p_value: Column, alpha: float = SIGNIFICANCE) -> Column:
    return F.when(p_value.isNotNull(), p_value < F.lit(alpha))


def adjusted_for_many(tests: DataFrame, p_col: str = "p_value") -> DataFrame:
    """Adds ``adjusted_p``, which bounds the share of false findings among all tests (Benjamini and Hochberg); null stays null.

    One row is one test, so the table is small and is ranked in one task.
    """
    known = tests.where(F.col(p_col).isNotNull())
    counts = known.groupBy(p_col).agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(p_col)) / F.sum("_n").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    bounds = counts.withColumn("_bound", F.col(p_col) / upto)
    least = F.min("_bound").over(Window.orderBy(F.desc(p_col)))
    adjusted = bounds.select(F.col(p_col).alias("_p"), F.least(least, F.lit(1.0)).alias("adjusted_p"))
    return tests.join(adjusted, F.col(p_col) == F.col("_p"), "left").drop("_p")


def share_below(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``, the share of the other rows with a smaller value; 0 for a single row. Values must be filled."""
    counts = cumulative_counts(df, value_col).select(F.col(value_col).alias("_v"), (F.col("cum") - F.col("cnt")).alias("_below"), "n_group")
    share = F.when(F.col("n_group") > 1, F.col("_below") / (F.col("n_group") - 1)).otherwise(0.0)
    return df.join(counts, F.col(value_col) == F.col("_v")).withColumn(out_col, share).drop("_v", "_below", "n_group")
