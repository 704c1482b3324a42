"""Per-group z-scores, correlation matrices, principal components, KMO and factors.

Means, deviations and the covariance matrix come from one Gram aggregate per
group; the p x p eigen problems are solved inside grouped pandas tasks over those
small statistics; row scores are column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.models.linear import _matrix, gram_stats


def zscore(df: DataFrame, group: str, variables: Sequence[str]) -> DataFrame:
    """Replace each variable by its per-group z-score (population deviation; constant gives 0)."""
    stats = df.groupBy(group).agg(*[F.avg(v).alias(f"_m_{v}") for v in variables],
                                  *[F.stddev_pop(v).alias(f"_s_{v}") for v in variables])
    j = df.join(stats, on=group)
    for v in variables:
        j = j.withColumn(v, F.when(F.col(f"_s_{v}") > 0, (F.col(v) - F.col(f"_m_{v}"))
                                   / F.col(f"_s_{v}")).otherwise(F.lit(0.0)))
    return j.drop(*[c for c in j.columns if c.startswith(("_m_", "_s_"))])


def correlation_matrices(df: DataFrame, group: str, variables: Sequence[str]):
    """Gram statistics of the variables per group, ready for ``_covariance``."""
    x = df.select(group, F.array(*[F.col(v).cast("double") for v in variables]).alias("_x"),
                  F.lit(0.0).alias("_y"))
    return gram_stats(x, group, "_x", "_y")


def _covariance(pdf: pd.DataFrame):
    z = _matrix(pdf)
    n = z[0, 0]
    p = z.shape[0] - 2
    mean = z[0, 1:p + 1] / n
    moments = z[1:p + 1, 1:p + 1] / n
    cov = moments - np.outer(mean, mean)
    constant = np.diag(cov) <= 1e-12 * np.diag(moments)  # what rounding leaves of a constant's variance
    cov[constant, :] = cov[:, constant] = 0.0
    return n, cov


def _corr(cov: np.ndarray):
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    constant = sd <= 1e-12 * max(1.0, float(np.max(sd)) if len(sd) else 1.0)
    safe = np.where(constant, 1.0, sd)
    r = cov / np.outer(safe, safe)
    r[constant, :] = 0.0
    r[:, constant] = 0.0
    return r, constant


def principal_components(r: np.ndarray):
    """Eigenvalues (descending) and unit eigenvectors, each signed so that its largest-
    magnitude loading is positive (ties: earlier variable)."""
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        idx = int(np.argmax(np.abs(vecs[:, k]) >= np.max(np.abs(vecs[:, k])) - 1e-12))
        if vecs[idx, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return np.clip(vals, 0.0, None), vecs


PCA_SCHEMA = ("employer_id long, component int, variable string, eigenvalue double, "
              "variance_share double, loading double, contribution double")


def pca_summary(df: DataFrame, group: str, variables: Sequence[str]) -> DataFrame:
    """Eigenvalues, variance shares, loadings and contributions of the z-score covariance."""
    names = list(variables)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        n, cov = _covariance(pdf)
        r, _ = _corr(cov)
        vals, vecs = principal_components(r)
        total = vals.sum()
        rows = []
        for k in range(len(names)):
            for i, v in enumerate(names):
                rows.append((pdf[group].iloc[0], k + 1, v, float(vals[k]),
                             float(vals[k] / total) if total > 0 else None, float(vecs[i, k]),
                             float(100 * vecs[i, k] ** 2)))
        return pd.DataFrame(rows, columns=["employer_id", "component", "variable", "eigenvalue",
                                           "variance_share", "loading", "contribution"])

    stats = correlation_matrices(df, group, names)
    return stats.groupBy(group).applyInPandas(per_group, PCA_SCHEMA)


def pca_scores(zdf: DataFrame, summary: DataFrame, group: str, variables: Sequence[str],
               components: int = 2) -> DataFrame:
    """Dot products of each row's z-score vector with the first components."""
    load = summary.where(F.col("component") <= components)
    wide = load.groupBy(group).agg(*[
        F.max(F.when((F.col("component") == k) & (F.col("variable") == v), F.col("loading")))
        .alias(f"_l{k}_{i}") for k in range(1, components + 1) for i, v in enumerate(variables)])
    j = zdf.join(wide, on=group)
    for k in range(1, components + 1):
        j = j.withColumn(f"pc{k}", sum((F.col(v) * F.col(f"_l{k}_{i}") for i, v in enumerate(variables)),
                                       F.lit(0.0)))
    return j.drop(*[c for c in j.columns if c.startswith("_l")])


KMO_SCHEMA = "employer_id long, variable string, kmo double"


def sampling_adequacy(df: DataFrame, group: str, variables: Sequence[str]) -> DataFrame:
    """Kaiser-Meyer-Olkin measure, overall and per variable; NULL for the whole group when a
    variable is constant or the correlation matrix is singular."""
    names = list(variables)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        n, cov = _covariance(pdf)
        r, constant = _corr(cov)
        gid = pdf[group].iloc[0]
        out = {"overall": None, **{v: None for v in names}}
        ok = not constant.any()
        if ok:
            np.fill_diagonal(r, 1.0)
            try:
                if np.linalg.cond(r) > 1e12:
                    raise np.linalg.LinAlgError
                q = np.linalg.inv(r)
            except np.linalg.LinAlgError:
                ok = False
        if ok:
            d = np.sqrt(np.diag(q))
            pcor = -q / np.outer(d, d)
            off = ~np.eye(len(names), dtype=bool)
            r2, p2 = np.where(off, r ** 2, 0.0), np.where(off, pcor ** 2, 0.0)
            out["overall"] = float(r2.sum() / (r2.sum() + p2.sum()))
            for j, v in enumerate(names):
                out[v] = float(r2[:, j].sum() / (r2[:, j].sum() + p2[:, j].sum()))
        return pd.DataFrame([(gid, k, v) for k, v in out.items()], columns=["employer_id", "variable", "kmo"])

    return correlation_matrices(df, group, names).groupBy(group).applyInPandas(per_group, KMO_SCHEMA)


FACTOR_SCHEMA = ("employer_id long, factor int, variable string, loading double, "
                 "communality double, uniqueness double, weight double")


def factor_loadings(df: DataFrame, group: str, variables: Sequence[str], factors: int = 5,
                    iterations: int = 20_000, rest: float = 1e-6) -> DataFrame:
    """Unrotated principal-axis factor loadings and communalities per group.

    Communalities start at the squared multiple correlations and are refined by
    iterating the eigen decomposition of the reduced correlation matrix until none changes by
    more than ``rest``; fails if that takes more than ``iterations`` steps. ``weight`` is what a
    z-scored variable adds to the factor's regression score.
    """
    names = list(variables)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        n, cov = _covariance(pdf)
        r, _ = _corr(cov)
        np.fill_diagonal(r, 1.0)
        m = min(factors, len(names))
        try:
            h = 1.0 - 1.0 / np.diag(np.linalg.inv(r))
        except np.linalg.LinAlgError:
            h = np.ones(len(names))
        for _ in range(iterations):
            reduced = r.copy()
            np.fill_diagonal(reduced, h)
            vals, vecs = principal_components(reduced)
            lam = vecs[:, :m] * np.sqrt(np.clip(vals[:m], 0, None))
            new = np.clip((lam ** 2).sum(axis=1), 0.0, 1.0)
            change, h = np.max(np.abs(new - h)), new
            if change < rest:
                break
        else:
            raise RuntimeError(f"the factors of group {pdf[group].iloc[0]} still change by {change:.1e} after {iterations} steps")
        weight = np.linalg.pinv(r) @ lam
        rows = [(pdf[group].iloc[0], k + 1, v, float(lam[i, k]), float(h[i]), float(1 - h[i]), float(weight[i, k]))
                for k in range(m) for i, v in enumerate(names)]
        return pd.DataFrame(rows, columns=["employer_id", "factor", "variable", "loading",
                                           "communality", "uniqueness", "weight"])

    return correlation_matrices(df, group, names).groupBy(group).applyInPandas(per_group, FACTOR_SCHEMA)
