"""Table specifications: distributions, trends, relationships, perturbation steps
and run configurations, with the checks that reject invalid ones.

Specs are configuration. They are read from small spec tables once, on the
driver, and turned into plans; the rows they describe are generated on the
executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from .session import table

FAMILIES = ("uniform", "normal", "lognormal", "categorical")
RELATION_KINDS = ("linear", "quadratic", "logarithmic")
OUTPUT_FORMATS = ("parquet", "csv")
PERTURB_OPERATIONS = ("noise", "scaled_noise", "anomaly", "seasonality")
ANOMALY_RULES = ("spike_dip", "threshold", "default")


class SpecError(ValueError):
    """A spec or run that cannot be executed; ``reasons`` lists the failing checks."""

    def __init__(self, name: str, reasons: list[str]):
        super().__init__(f"{name}: invalid ({', '.join(reasons)})")
        self.name = name
        self.reasons = reasons


@dataclass(frozen=True)
class Uniform:
    low: float
    high: float


@dataclass(frozen=True)
class Normal:
    mean: float
    sd: float


@dataclass(frozen=True)
class LogNormal:
    """exp of a Normal(mean, sd); both parameters are on the log scale."""

    mean: float
    sd: float


@dataclass(frozen=True)
class Categorical:
    """Weighted labels; weights are normalized by their sum."""

    labels: tuple[tuple[Any, float], ...]


Distribution = Uniform | Normal | LogNormal | Categorical


@dataclass(frozen=True)
class FieldSpec:
    name: str
    dist: Distribution


@dataclass(frozen=True)
class Relationship:
    source: str
    target: str
    strength: float
    kind: str = "linear"


@dataclass(frozen=True)
class TrendSpec:
    field: str
    base_value: float
    yearly_increase: float
    seasonal_amplitude: float | None = None
    noise_amplitude: float | None = None
    anchor_year: int = 2023
    period: float = 10.0
    time_field: str = "graduation_year"


@dataclass(frozen=True)
class PerturbStep:
    step: int
    operation: str
    field: str
    level: float
    source_field: str | None = None
    rule: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[FieldSpec, ...]
    relationships: tuple[Relationship, ...] = ()
    trends: tuple[TrendSpec, ...] = ()
    steps: tuple[PerturbStep, ...] = ()
    scores: dict[str, dict[Any, float]] = field(default_factory=dict)

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass(frozen=True)
class RunConfig:
    run_id: str
    spec_name: str
    num_records: int
    anomaly_fraction: float
    noise_level: float
    base_seed: int | None
    output_format: str
    partitions: int
    rows_per_table: int
    preserve_correlations: bool
    output_path: str


def _is_missing(x: Any) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def field_row_problems(rows: list[dict]) -> list[str]:
    """Reason codes for the field rows of one spec (empty when valid)."""
    reasons: set[str] = set()
    seen: set[str] = set()
    for r in rows:
        fam, p1, p2, labels = r["family"], r.get("p1"), r.get("p2"), r.get("labels")
        if r["field"] == "id":
            reasons.add("reserved_name")
        if r["field"] in seen:
            reasons.add("repeated_field")
        seen.add(r["field"])
        if fam not in FAMILIES:
            reasons.add("unknown_family")
            continue
        if fam == "categorical":
            if not labels:
                reasons.add("empty_labels")
                continue
            weights = [lw["weight"] for lw in labels]
            if any(_is_missing(w) or w < 0 for w in weights):
                reasons.add("negative_weight")
            if sum(w for w in weights if not _is_missing(w)) <= 0:
                reasons.add("zero_weight_sum")
            continue
        if _is_missing(p1) or _is_missing(p2):
            reasons.add("missing_parameter")
        elif fam == "uniform" and p1 >= p2:
            reasons.add("bad_bounds")
        if fam in ("normal", "lognormal") and not _is_missing(p2) and p2 <= 0:
            reasons.add("bad_deviation")
    return sorted(reasons)


def relationship_problems(rels: list[Relationship]) -> list[str]:
    """Reason codes for the relationships of one spec (empty when valid)."""
    reasons: set[str] = set()
    for r in rels:
        if r.kind not in RELATION_KINDS:
            reasons.add("unknown_kind")
        if _is_missing(r.strength) or not (0.0 <= r.strength <= 1.0):
            reasons.add("bad_strength")
    if has_cycle(rels):
        reasons.add("cycle")
    per_target: dict[str, float] = {}
    for r in rels:
        if not _is_missing(r.strength):
            per_target[r.target] = per_target.get(r.target, 0.0) + r.strength**2
    if any(total > 1.0 for total in per_target.values()):
        reasons.add("infeasible")
    return sorted(reasons)


def has_cycle(rels: list[Relationship]) -> bool:
    graph: dict[str, set[str]] = {}
    for r in rels:
        graph.setdefault(r.source, set()).add(r.target)
    state: dict[str, int] = {}

    def visit(node: str) -> bool:
        state[node] = 1
        for nxt in graph.get(node, ()):
            mark = state.get(nxt, 0)
            if mark == 1 or (mark == 0 and visit(nxt)):
                return True
        state[node] = 2
        return False

    return any(state.get(n, 0) == 0 and visit(n) for n in list(graph))


def dependency_order(rels: list[Relationship]) -> list[str]:
    """Targets ordered so that each comes after every target it reads from."""
    targets = {r.target for r in rels}
    deps = {t: {r.source for r in rels if r.target == t} & targets for t in targets}
    order: list[str] = []
    done: set[str] = set()
    while len(order) < len(targets):
        ready = sorted(t for t in targets - done if deps[t] <= done)
        if not ready:
            raise SpecError("relationships", ["cycle"])
        order.extend(ready)
        done.update(ready)
    return order


def run_problems(run: RunConfig, spec_problems: list[str] | None) -> list[str]:
    """Reason codes for one run; ``spec_problems`` is None when its spec is unknown."""
    reasons: set[str] = set()
    if spec_problems is None:
        reasons.add("unknown_spec")
    elif spec_problems:
        reasons.add("invalid_spec")
    if run.num_records < 0:
        reasons.add("negative_rows")
    if run.output_format not in OUTPUT_FORMATS:
        reasons.add("unknown_format")
    if run.partitions < 1:
        reasons.add("bad_partitions")
    for v in (run.anomaly_fraction, run.noise_level):
        if _is_missing(v) or not (0.0 <= v <= 1.0):
            reasons.add("bad_fraction")
    return sorted(reasons)


def _label_value(text: str, kind: str) -> Any:
    if kind == "long":
        return int(text)
    if kind == "double":
        return float(text)
    return text


def label_kind(labels: list[str]) -> str:
    """``long`` if every label reads as an integer, ``double`` if as a number, else ``string``."""

    def is_int(s: str) -> bool:
        try:
            int(s.strip())
            return s.strip() == s and s != ""
        except ValueError:
            return False

    def is_float(s: str) -> bool:
        try:
            float(s)
            return s.strip() == s and s.lower() not in ("nan", "inf", "-inf", "infinity", "-infinity")
        except ValueError:
            return False

    if labels and all(is_int(s) for s in labels):
        return "long"
    if labels and all(is_float(s) for s in labels):
        return "double"
    return "string"


def build_field(row: dict, typed_labels: bool = False) -> FieldSpec:
    fam = row["family"]
    if fam == "uniform":
        return FieldSpec(row["field"], Uniform(float(row["p1"]), float(row["p2"])))
    if fam == "normal":
        return FieldSpec(row["field"], Normal(float(row["p1"]), float(row["p2"])))
    if fam == "lognormal":
        return FieldSpec(row["field"], LogNormal(float(row["p1"]), float(row["p2"])))
    if fam == "categorical":
        texts = [lw["label"] for lw in row["labels"]]
        kind = label_kind(texts) if typed_labels else "string"
        labels = tuple((_label_value(lw["label"], kind), float(lw["weight"])) for lw in row["labels"])
        return FieldSpec(row["field"], Categorical(labels))
    raise SpecError(row["field"], ["unknown_family"])


@dataclass
class SpecCatalog:
    """All specs and runs of the spec tables, read once."""

    field_rows: dict[str, list[dict]]
    relationships: dict[str, list[Relationship]]
    trends: dict[str, list[TrendSpec]]
    steps: dict[str, list[PerturbStep]]
    scores: dict[str, dict[str, dict[Any, float]]]
    runs: dict[str, RunConfig]

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> SpecCatalog:
        def rows(name: str) -> list[dict]:
            return [r.asDict(recursive=True) for r in table(spark, tables_dir, name).collect()]

        field_rows: dict[str, list[dict]] = {}
        for r in sorted(rows("field_specs"), key=lambda r: (r["spec_name"], r["position"])):
            field_rows.setdefault(r["spec_name"], []).append(r)
        rels: dict[str, list[Relationship]] = {}
        for r in rows("relationship_specs"):
            rels.setdefault(r["spec_name"], []).append(
                Relationship(r["source"], r["target"], r["strength"], r["kind"])
            )
        trends: dict[str, list[TrendSpec]] = {}
        for r in rows("trend_specs"):
            trends.setdefault(r["spec_name"], []).append(
                TrendSpec(
                    r["field"], r["base_value"], r["yearly_increase"],
                    None if _is_missing(r["seasonal_amplitude"]) else r["seasonal_amplitude"],
                    None if _is_missing(r["noise_amplitude"]) else r["noise_amplitude"],
                    int(r["anchor_year"]), float(r["period"]), r["time_field"],
                )
            )
        steps: dict[str, list[PerturbStep]] = {}
        for r in sorted(rows("perturb_steps"), key=lambda r: (r["spec_name"], r["step"])):
            steps.setdefault(r["spec_name"], []).append(
                PerturbStep(r["step"], r["operation"], r["field"], r["level"], r["source_field"], r["rule"])
            )
        scores: dict[str, dict[str, dict[Any, float]]] = {}
        for r in rows("label_scores"):
            scores.setdefault(r["spec_name"], {}).setdefault(r["field"], {})[r["label"]] = r["score"]
        runs = {}
        for r in rows("run_configs"):
            runs[r["run_id"]] = RunConfig(
                r["run_id"], r["spec_name"], int(r["num_records"]), r["anomaly_fraction"],
                r["noise_level"], r["base_seed"], r["output_format"], int(r["partitions"]),
                int(r["rows_per_table"]), bool(r["preserve_correlations"]), r["output_path"],
            )
        return cls(field_rows, rels, trends, steps, scores, runs)

    def field_problems(self, spec_name: str) -> list[str] | None:
        rows = self.field_rows.get(spec_name)
        return None if rows is None else field_row_problems(rows)

    def run_problems(self, run_id: str) -> list[str]:
        run = self.runs[run_id]
        return run_problems(run, self.field_problems(run.spec_name))

    def table_spec(self, name: str, typed_labels: bool = False, check: bool = True) -> TableSpec:
        rows = self.field_rows.get(name)
        if rows is None:
            raise SpecError(name, ["unknown_spec"])
        if check:
            problems = field_row_problems(rows)
            if problems:
                raise SpecError(name, problems)
        return TableSpec(
            name=name,
            fields=tuple(build_field(r, typed_labels) for r in rows),
            relationships=tuple(self.relationships.get(name, [])),
            trends=tuple(self.trends.get(name, [])),
            steps=tuple(self.steps.get(name, [])),
            scores=self.scores.get(name, {}),
        )

    def valid_fields(self, family: str) -> list[tuple[str, dict]]:
        """(spec_name, row) for every field row of ``family`` whose own parameters are valid."""
        out = []
        for spec_name, rows in sorted(self.field_rows.items()):
            for r in rows:
                if r["family"] == family and not field_row_problems([dict(r, field="_")]):
                    out.append((spec_name, r))
        return out
