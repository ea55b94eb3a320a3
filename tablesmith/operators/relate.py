"""Relationships: rewrite a target column so that its Pearson correlation with
each (transformed) source equals a requested strength, keeping the target's
mean and sample deviation.

With ``z`` the standardized sources, ``R`` their correlation matrix, ``y`` the
standardized target, ``r`` its present correlations with ``z`` and ``rho`` the
requested strengths::

    e      = (y - z' R^-1 r) / sqrt(1 - r' R^-1 r)
    target = mean + sd * (z' R^-1 rho + sqrt(1 - rho' R^-1 rho) * e)

``e`` is the standardized residual of ``y`` on ``z``, uncorrelated with every
source, so all strengths hold at once. One aggregate supplies every moment;
only the small k x k system is solved on the driver, and the rewrite is a
narrow projection. Rows where the target or a source is missing keep their
value and are left out of the moments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import Draws
from ..specs import Categorical, Relationship, SpecError, TableSpec, dependency_order, relationship_problems

DEGENERATE = 1e-12


@dataclass(frozen=True)
class Source:
    """A source column as the relationship sees it, with its requested strength."""

    value: Column
    strength: float
    name: str


def transformed(col: Column, kind: str) -> Column:
    """The source as related: itself, its square, or its natural log (positive values only)."""
    x = col.cast("double")
    if kind == "linear":
        return x
    if kind == "quadratic":
        return x * x
    if kind == "logarithmic":
        return F.when(x > 0, F.ln(x))
    raise SpecError("relationship", ["unknown_kind"])


def scored(col: Column, scores: dict[Any, float]) -> Column:
    """Numeric score of a categorical label, matched exactly as stored; others null."""
    pairs = []
    for label, score in scores.items():
        pairs += [F.lit(label), F.lit(float(score))]
    return F.element_at(F.create_map(*pairs), col) if pairs else F.lit(None).cast("double")


def relate(
    df: DataFrame,
    target: str,
    sources: list[Source],
    key: str,
    draws: Draws | None = None,
) -> DataFrame:
    """Rewrite ``target`` so that corr(source_j, target) = strength_j for all j together."""
    return relate_many(df, [(target, sources)], key, draws)


def relate_many(
    df: DataFrame,
    targets: list[tuple[str, list[Source]]],
    key: str,
    draws: Draws | None = None,
) -> DataFrame:
    """:func:`relate` for several targets, none a source of another, with the
    moments of all of them gathered in one pass over ``df``."""
    if df.isStreaming:
        raise ValueError("relationships need whole-table moments and cannot run on a stream")
    draws = draws or Draws()
    targets = [(t, srcs) for t, srcs in targets if srcs]
    if not targets:
        return df
    staged = df
    plans = []
    for i, (target, sources) in enumerate(targets):
        staged, names, in_set = _stage(staged, target, sources, f"_r{i}_")
        plans.append((target, sources, names, in_set))
    moments = _moments_many(staged, [(names[: len(sources) + 1], in_set) for _, sources, names, in_set in plans])
    for (target, sources, names, in_set), m in zip(plans, moments):
        staged = _rewrite(staged, target, sources, names, in_set, m, key, draws)
    helpers = [c for _, _, names, in_set in plans for c in (in_set, *names)]
    return staged.drop(*helpers)


def _stage(
    df: DataFrame, target: str, sources: list[Source], prefix: str
) -> tuple[DataFrame, list[str], str]:
    """Add the set flag and the source and target values over the set (null elsewhere);
    the last name is kept free for a keyed Gaussian."""
    k = len(sources)
    y = F.col(target).cast("double")
    complete = y.isNotNull()
    for s in sources:
        complete = complete & s.value.isNotNull()
    in_set = f"{prefix}in"
    names = [f"{prefix}v{i}" for i in range(k + 2)]
    staged = df.withColumn(in_set, complete)
    for n, c in zip(names, [s.value for s in sources] + [y]):
        staged = staged.withColumn(n, F.when(F.col(in_set), c))
    return staged, names, in_set


def _rewrite(
    staged: DataFrame,
    target: str,
    sources: list[Source],
    names: list[str],
    in_set: str,
    moments: dict,
    key: str,
    draws: Draws,
) -> DataFrame:
    """Replace ``target`` by the solved combination of its staged columns."""
    k = len(sources)
    if moments["n"] < 3:
        return staged
    mean, sd, corr = _correlations(moments, names[: k + 1])
    if not np.all(sd[:k] > 0):
        raise SpecError(target, ["constant_source"])
    R = corr[:k, :k]
    rho = np.array([s.strength for s in sources])
    try:
        Rinv = np.linalg.inv(R)
    except np.linalg.LinAlgError as exc:
        raise SpecError(target, ["singular_sources"]) from exc
    a = Rinv @ rho
    explained_rho = float(rho @ a)
    if explained_rho > 1.0 + 1e-12:
        raise SpecError(target, ["infeasible"])
    residual_of = names[k]
    left = 1.0 - float(corr[:k, k] @ Rinv @ corr[:k, k]) if sd[k] > 0 else 0.0
    b = Rinv @ corr[:k, k] if sd[k] > 0 else np.zeros(k)
    if left <= DEGENERATE:
        # The sources explain the target fully: a keyed Gaussian supplies the part
        # of the new target that is independent of them (one more moments pass).
        residual_of = names[k + 1]
        staged = staged.withColumn(residual_of, F.when(F.col(in_set), draws.gaussian(key, f"relate:{target}")))
        g_moments = _moments_many(staged, [(names[:k] + [residual_of], in_set)])[0]
        g_mean, g_sd, g_corr = _correlations(g_moments, names[:k] + [residual_of])
        b = Rinv @ g_corr[:k, k]
        left = 1.0 - float(g_corr[:k, k] @ b)
        if left <= DEGENERATE:
            raise SpecError(target, ["degenerate_target"])
        mean = np.append(mean, g_mean[k])
        sd = np.append(sd, g_sd[k])
    index = {n: i for i, n in enumerate(names[: len(mean)])}
    mean_y, sd_y = float(mean[k]), float(sd[k]) if sd[k] > 0 else 0.0

    def std(name: str) -> Column:
        i = index[name]
        return (F.col(name) - F.lit(float(mean[i]))) / F.lit(float(sd[i]))

    fitted = sum((F.lit(float(b[j])) * std(names[j]) for j in range(k)), F.lit(0.0))
    e = (std(residual_of) - fitted) / F.lit(math.sqrt(left))
    new_std = sum((F.lit(float(a[j])) * std(names[j]) for j in range(k)), F.lit(0.0))
    new_std = new_std + F.lit(math.sqrt(max(0.0, 1.0 - explained_rho))) * e
    new_value = F.lit(float(mean_y)) + F.lit(float(sd_y)) * new_std
    return staged.withColumn(target, F.when(F.col(in_set), new_value).otherwise(F.col(target)))


def _moments_many(staged: DataFrame, groups: list[tuple[list[str], str]]) -> list[dict]:
    """Per group (names, set flag): count, means and pairwise sample covariances of
    the names over the set, all groups in one pass."""
    aggs = []
    for g, (names, in_set) in enumerate(groups):
        aggs.append(F.count_if(F.col(in_set)).alias(f"n{g}"))
        aggs += [F.avg(n).alias(f"m_{n}") for n in names]
        for i, a in enumerate(names):
            for b in names[i:]:
                aggs.append(F.covar_samp(a, b).alias(f"c_{a}_{b}"))
    row = staged.agg(*aggs).collect()[0].asDict()
    out = []
    for g, (names, _) in enumerate(groups):
        m = {"n": row[f"n{g}"]}
        m.update({f"m_{n}": row[f"m_{n}"] for n in names})
        for i, a in enumerate(names):
            for b in names[i:]:
                m[f"c_{a}_{b}"] = row[f"c_{a}_{b}"]
        out.append(m)
    return out


def _correlations(moments: dict, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    m = len(names)
    cov = np.zeros((m, m))
    for i, a in enumerate(names):
        for j in range(i, m):
            v = moments[f"c_{a}_{names[j]}"]
            cov[i, j] = cov[j, i] = float("nan") if v is None else v
    sd = np.sqrt(np.diag(cov))
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = cov / np.outer(sd, sd)
    mean = np.array([float(moments[f"m_{n}"] or 0.0) for n in names])
    return mean, sd, corr


def source_column(spec: TableSpec, rel: Relationship) -> Column:
    """The source of a spec relationship as a numeric column (categoricals scored)."""
    try:
        dist = spec.field(rel.source).dist
    except KeyError:
        dist = None
    if isinstance(dist, Categorical):
        scores = spec.scores.get(rel.source)
        if not scores:
            scores = {label: float(i + 1) for i, (label, _) in enumerate(dist.labels)}
        base = scored(F.col(rel.source), scores)
    else:
        base = F.col(rel.source)
    return transformed(base, rel.kind)


def relate_all(df: DataFrame, spec: TableSpec, key: str, draws: Draws | None = None) -> DataFrame:
    """Apply every relationship of ``spec``, each target after all targets it reads from.

    Targets are taken in levels: a level holds the targets whose sources are
    not targets still to be rewritten, and the moments of a whole level come
    from one pass over the table.
    """
    rels = list(spec.relationships)
    problems = relationship_problems(rels)
    if problems:
        raise SpecError(spec.name, problems)
    targets = set(dependency_order(rels))
    done: set[str] = set()
    while len(done) < len(targets):
        level = sorted(
            t for t in targets - done
            if {r.source for r in rels if r.target == t} & targets <= done
        )
        if not level:
            raise SpecError(spec.name, ["cycle"])
        jobs = [
            (t, [Source(source_column(spec, r), r.strength, r.source) for r in rels if r.target == t])
            for t in level
        ]
        df = relate_many(df, jobs, key, draws)
        done.update(level)
    return df
