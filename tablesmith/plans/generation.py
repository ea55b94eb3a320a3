"""Jobs that generate tables from the spec tables: single columns per family,
whole tables, seeded runs, spec validation and full spec runs.

Specs are read once on the driver (they are small configuration tables);
the rows are generated on the executors by ``spark.range`` projections.
"""

from __future__ import annotations

import json
import logging
import secrets
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import FAST, Draws
from ..operators import generate as gen
from ..operators import anomalies, noise, perturb, profile, relate, trend
from ..session import job_dir, resolve_path
from ..sources import files
from ..specs import (
    Categorical,
    LogNormal,
    Normal,
    RunConfig,
    SpecCatalog,
    SpecError,
    TableSpec,
    Uniform,
    build_field,
    field_row_problems,
    relationship_problems,
)

log = logging.getLogger(__name__)

SEED = 42
N_PER_FIELD = 100_000
TYPED_SPEC, TYPED_FIELD = "typed_labels", "cohort"
DEMO_RUN = "run-a1"
# The demo chain perturbs salary and gpa: noise at this share of the run's
# noise level, and anomalies by this rule at the run's anomaly fraction.
DEMO_NOISE_SHARE = {"salary": 1.0, "gpa": 0.5}
DEMO_ANOMALY_RULES = {"salary": "spike_dip", "gpa": "threshold"}


def _long_family(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    catalog = SpecCatalog.load(spark, tables_dir)
    fields = [
        (spec_name, row["field"], build_field(row).dist)
        for spec_name, row in catalog.valid_fields(family)
    ]
    return gen.generate_long(spark, fields, N_PER_FIELD, Draws(SEED, FAST))


def gen_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..num_records of each run; none when the count is zero or negative."""
    catalog = SpecCatalog.load(spark, tables_dir)
    parts = [
        gen.ids(spark, run.num_records).select(F.lit(run.run_id).alias("run_id"), F.col("id"))
        for run in sorted(catalog.runs.values(), key=lambda r: r.run_id)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GEN_IDS_SQL = """
SELECT run_id, unnest(generate_series(1, num_records)) AS id FROM run_configs WHERE num_records >= 1
"""


def gen_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform column on [p1, p2) for every valid uniform field spec."""
    return _long_family(spark, tables_dir, "uniform")


def gen_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unclamped Gaussian column for every valid normal field spec."""
    return _long_family(spark, tables_dir, "normal")


def gen_lognormal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log-normal column for every valid lognormal field spec."""
    return _long_family(spark, tables_dir, "lognormal")


def gen_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weighted label column for every valid categorical field spec."""
    return _long_family(spark, tables_dir, "categorical")


def gen_categorical_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort field of the typed-labels spec, with labels in their own type."""
    catalog = SpecCatalog.load(spark, tables_dir)
    row = next(r for r in catalog.field_rows[TYPED_SPEC] if r["field"] == TYPED_FIELD)
    field = build_field(row, typed_labels=True)
    spec = TableSpec(TYPED_SPEC, (field,))
    return gen.generate(spark, spec, N_PER_FIELD, Draws(SEED, FAST))


def resolve_seed(base_seed: int | None) -> int:
    """The run's seed, or one chosen once for the run when none is configured."""
    return int(base_seed) if base_seed is not None else secrets.randbits(62)


def run_table(spark: SparkSession, catalog: SpecCatalog, run: RunConfig, seed: int) -> DataFrame:
    """Generate the table of one run (no trends, relationships or steps)."""
    spec = catalog.table_spec(run.spec_name)
    return gen.generate(spark, spec, run.num_records, Draws(seed, FAST))


def gen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo run's table: id plus one independent column per field."""
    catalog = SpecCatalog.load(spark, tables_dir)
    run = catalog.runs[DEMO_RUN]
    return run_table(spark, catalog, run, resolve_seed(run.base_seed))


def gen_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo run's table under its seed, with the seed used recorded beside it."""
    catalog = SpecCatalog.load(spark, tables_dir)
    run = catalog.runs[DEMO_RUN]
    seed = resolve_seed(run.base_seed)
    out = job_dir(spark, "seeded")
    write_run_record(spark, out, {"run_id": run.run_id, "seed_used": seed})
    return run_table(spark, catalog, run, seed)


def write_run_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Record run facts (such as the seed used) as a one-line JSON table in ``folder``."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{folder}/_run")


def spec_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field spec, relationship spec and run with the sorted reasons it fails."""
    catalog = SpecCatalog.load(spark, tables_dir)
    rows = []
    for name, frows in sorted(catalog.field_rows.items()):
        rows.append(("field_spec", name, field_row_problems(frows)))
    for name, rels in sorted(catalog.relationships.items()):
        rows.append(("relationship_spec", name, relationship_problems(rels)))
    for run_id in sorted(catalog.runs):
        rows.append(("run_config", run_id, catalog.run_problems(run_id)))
    df = spark.createDataFrame(rows, "kind string, name string, reasons array<string>")
    return df.select("kind", "name", (F.size("reasons") == 0).alias("valid"), "reasons")


@dataclass
class RunOutcome:
    run_id: str
    status: str
    rows: int
    format: str
    files: int
    seed_used: int | None
    reasons: list[str]
    path: str | None


def spec_run_frame(
    spark: SparkSession, catalog: SpecCatalog, run: RunConfig, seed: int
) -> DataFrame:
    """Generate, trend, relate and perturb one run's table (lazily, except for moments)."""
    problems = catalog.run_problems(run.run_id)
    if problems:
        raise SpecError(run.run_id, problems)
    spec = catalog.table_spec(run.spec_name)
    draws = Draws(seed, FAST)
    df = gen.generate(spark, spec, run.num_records, draws)
    for t in spec.trends:
        df = trend.linear_trend(df, t.field, t.base_value, t.yearly_increase, t.time_field, t.anchor_year)
    if spec.relationships:
        df = relate.relate_all(df, spec, "id", draws)
    trends = {t.field: t for t in spec.trends}
    return perturb.apply_steps(df, spec.steps, "id", draws, trends)


def numeric_fields(spec: TableSpec) -> list[str]:
    return [f.name for f in spec.fields if not isinstance(f.dist, Categorical)]


def write_profiled(
    spark: SparkSession, df: DataFrame, path: str, run: RunConfig, numeric: list[str], profile_path: str
) -> None:
    """Write ``df`` as the run asks and its numeric profile to ``profile_path``.

    The profile is observed while the rows are written, so the rows are
    computed once. They are generated on every core and shuffled to the writers,
    rather than generated in only as many tasks as the run wants files.
    """
    observation = Observation(f"profile:{run.run_id}:{path}")
    observed = df.observe(observation, *profile.profile_aggregates(numeric)) if numeric else df
    files.write_table(observed, path, run.output_format, run.partitions, spread=True)
    if numeric:
        rows = profile.profile_rows(observation.get, numeric)
        spark.createDataFrame(rows, profile.PROFILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            profile_path
        )


def execute_run(spark: SparkSession, catalog: SpecCatalog, run_id: str, out_root: str) -> tuple[RunOutcome, DataFrame | None]:
    """Validate, generate, profile and write one run. Invalid runs write nothing.

    The profile of every numeric field is observed while the rows are written,
    so the run makes one pass over its rows.
    """
    run = catalog.runs[run_id]
    problems = catalog.run_problems(run_id)
    if problems:
        return RunOutcome(run_id, "rejected", 0, run.output_format, 0, run.base_seed, problems, None), None
    seed = resolve_seed(run.base_seed)
    df = spec_run_frame(spark, catalog, run, seed)
    path = resolve_path(out_root, run.output_path)
    spec = catalog.table_spec(run.spec_name)
    write_profiled(spark, df, path, run, numeric_fields(spec), f"{path}_profile")
    written = files.read_table(spark, path, run.output_format, df.schema)
    outcome = RunOutcome(
        run_id, "written", run.num_records, run.output_format,
        files.data_files(spark, path), seed, [], path,
    )
    write_run_record(spark, f"{path}_meta", asdict(outcome))
    return outcome, written


def spec_generate_run(
    spark: SparkSession, tables_dir: str, run_id: str = DEMO_RUN, out_root: str | None = None
) -> DataFrame:
    """Run ``run_id`` end to end and return the rows it wrote.

    Relative output paths are resolved in ``out_root``, where a repeated run replaces
    its former output; without one, each call writes to a new folder.
    """
    catalog = SpecCatalog.load(spark, tables_dir)
    outcome, written = execute_run(spark, catalog, run_id, out_root or job_dir(spark, "spec_run"))
    if written is None:
        raise SpecError(run_id, outcome.reasons)
    return written


def run_all_configs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every configured run, with outputs as in :func:`spec_generate_run`.

    Invalid runs are reported as ``rejected``, runs that fail while they write as
    ``failed``; neither stops the others.
    """
    catalog = SpecCatalog.load(spark, tables_dir)
    root = out_root or job_dir(spark, "all_runs")
    outcomes = []
    for run_id in sorted(catalog.runs):
        try:
            outcome, _ = execute_run(spark, catalog, run_id, root)
        except SpecError as exc:
            run = catalog.runs[run_id]
            outcome = RunOutcome(run_id, "rejected", 0, run.output_format, 0, run.base_seed, exc.reasons, None)
        except Exception as exc:
            log.exception("run %s failed", run_id)
            run = catalog.runs[run_id]
            outcome = RunOutcome(run_id, "failed", 0, run.output_format, 0, run.base_seed, [type(exc).__name__], None)
        outcomes.append(outcome)
    return spark.createDataFrame(
        [(o.run_id, o.status, o.rows, o.format, o.files, o.seed_used) for o in outcomes],
        "run_id string, status string, rows long, format string, files int, seed_used long",
    )


def relate_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo run's table with every relationship of its spec applied in dependency order."""
    catalog = SpecCatalog.load(spark, tables_dir)
    run = catalog.runs[DEMO_RUN]
    spec = catalog.table_spec(run.spec_name)
    draws = Draws(resolve_seed(run.base_seed), FAST)
    df = gen.generate(spark, spec, run.num_records, draws)
    return relate.relate_all(df, spec, "id", draws)



def demo_chain(df: DataFrame, spec: TableSpec, run: RunConfig, draws: Draws) -> DataFrame:
    """Trends of the spec, then noise and anomalies on salary and gpa by the run's
    noise level and anomaly fraction. Relationships are not applied."""
    for t in spec.trends:
        df = trend.linear_trend(df, t.field, t.base_value, t.yearly_increase, t.time_field, t.anchor_year)
    present = set(spec.field_names)
    for field, share in DEMO_NOISE_SHARE.items():
        if field in present:
            df = noise.jitter(df, field, run.noise_level * share, "id", draws)
    for field, rule in DEMO_ANOMALY_RULES.items():
        if field in present:
            df = anomalies.inject(df, field, run.anomaly_fraction, rule, "id", draws)
    return df


def pipeline_graduates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo chain on the demo run: generate its spec's table, apply the chain,
    write the rows as the run asks with their numeric profile, record the seed,
    and return the rows written."""
    catalog = SpecCatalog.load(spark, tables_dir)
    run = catalog.runs[DEMO_RUN]
    problems = catalog.run_problems(run.run_id)
    if problems:
        raise SpecError(run.run_id, problems)
    seed = resolve_seed(run.base_seed)
    spec = catalog.table_spec(run.spec_name)
    draws = Draws(seed, FAST)
    df = demo_chain(gen.generate(spark, spec, run.num_records, draws), spec, run, draws)
    root = job_dir(spark, "pipeline_graduates")
    path = f"{root}/rows"
    write_profiled(spark, df, path, run, numeric_fields(spec), f"{root}/profile")
    write_run_record(spark, root, {"run_id": run.run_id, "seed_used": seed})
    return files.read_table(spark, path, run.output_format, df.schema)
