"""Jobs that fit metadata on real tables and generate synthetic tables from it,
and compare a synthetic table with the real one."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import FAST, Draws
from ..operators import dependent, metadata, profile
from ..session import job_dir, resolve_path, table
from ..sources import files
from ..specs import SpecCatalog
from . import graduates as grad_jobs
from .generation import DEMO_RUN, resolve_seed, write_run_record

SEED = 42
ROWS = 10_000
NUMERIC = ["age", "gpa", "salary", "graduation_year"]
CATEGORICAL = ["major", "university", "source_system"]
OUTPUT_ORDER = ["age", "gpa", "salary", "major", "university", "source_system", "graduation_year"]
CALIBRATION_TOLERANCE = 0.03


@dataclass(frozen=True)
class TableProfile:
    """How the columns of a real table are modelled; every column has one part.

    ``key`` is numbered anew. ``numeric`` columns follow their moments, ``times`` are even between their bounds, ``categorical``
    ones, of any type, take stored values by their shares. ``texts`` name or describe single rows and are made up.
    """

    name: str
    key: str
    numeric: list[str]
    categorical: list[str]
    times: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


REAL_TABLES = [
    TableProfile("graduates", "record_id", NUMERIC, CATEGORICAL, ["loaded_at"], ["student_ref", "comment"]),
    TableProfile("customer", "c_custkey", ["c_acctbal"], ["c_nationkey", "c_mktsegment"], texts=["c_name"]),
    TableProfile("orders", "o_orderkey", ["o_totalprice"], ["o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority"]),
]


def fit_graduates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata.fit(grad_jobs.graduates(spark, tables_dir), NUMERIC, CATEGORICAL)


def metadata_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments and bounds of each numeric column and label weights of each categorical
    column of graduates, written as a table."""
    out = f"{job_dir(spark, 'metadata')}/graduates"
    fit_graduates(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _write_meta(spark: SparkSession, meta: DataFrame, root: str, extra: dict | None = None) -> DataFrame:
    meta.write.mode("overwrite").parquet(f"{root}/metadata")
    if extra:
        spark.createDataFrame([(json.dumps(extra, sort_keys=True),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{root}/model")
    return spark.read.parquet(f"{root}/metadata")


def metadata_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent synthetic graduates: normal numeric columns by the fitted moments,
    labels by the fitted weights."""
    root = job_dir(spark, "metadata_generate")
    meta = _write_meta(spark, fit_graduates(spark, tables_dir), root)
    syn = metadata.synthesize(spark, meta, ROWS, NUMERIC, CATEGORICAL, Draws(SEED, FAST), column_order=OUTPUT_ORDER)
    syn.write.mode("overwrite").parquet(f"{root}/synthetic")
    return spark.read.parquet(f"{root}/synthetic")


def correlated_synthetic(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    g = grad_jobs.graduates(spark, tables_dir)
    corr = metadata.complete_correlations(g, NUMERIC)
    latent = metadata.nearest_correlation(corr)
    meta = _write_meta(spark, metadata.fit(g, NUMERIC, CATEGORICAL), root,
                       {"columns": NUMERIC, "correlation": corr.tolist()})
    return metadata.synthesize(
        spark, meta, ROWS, NUMERIC, CATEGORICAL, Draws(SEED, FAST), latent=latent, column_order=OUTPUT_ORDER
    )


def metadata_generate_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic graduates whose numeric columns keep the real pairwise correlations
    (Gaussian copula over rows complete in all numeric columns)."""
    root = job_dir(spark, "metadata_correlated")
    syn = correlated_synthetic(spark, tables_dir, root)
    syn.write.mode("overwrite").parquet(f"{root}/synthetic")
    return spark.read.parquet(f"{root}/synthetic")


def metadata_generate_dependent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic graduates whose labels, numbers and nulls depend on each other as in the real table, from a stored model alone."""
    root = job_dir(spark, "metadata_dependent")
    dependent.fit(grad_jobs.graduates(spark, tables_dir), NUMERIC, CATEGORICAL, f"{root}/model")
    dependent.generate(spark, f"{root}/model", ROWS, Draws(SEED, FAST)).select("id", *OUTPUT_ORDER).write.parquet(f"{root}/synthetic")
    return spark.read.parquet(f"{root}/synthetic")


def store_metadata(real: DataFrame, path: str, numeric: list[str], categorical: list[str]) -> None:
    """Write all that generation needs to know of ``real`` to ``path``: column metadata and correlations."""
    spark = real.sparkSession
    metadata.fit(real, numeric, categorical).write.mode("overwrite").parquet(f"{path}/columns")
    corr = metadata.complete_correlations(real, numeric)
    rows = [(a, b, float(corr[i, j])) for i, a in enumerate(numeric) for j, b in enumerate(numeric)]
    pairs = spark.createDataFrame(rows, "a string, b string, correlation double")
    pairs.coalesce(1).write.mode("overwrite").parquet(f"{path}/correlations")


def generate_stored(
    spark: SparkSession, path: str, rows: int, draws: Draws, preserve_correlations: bool, column_order: list[str] | None = None
) -> DataFrame:
    """``rows`` synthetic rows from the metadata at ``path`` alone; numeric columns are independent unless correlations are preserved."""
    meta = spark.read.parquet(f"{path}/columns")
    kinds = {r["column"]: r["kind"] for r in meta.select("column", "kind").distinct().collect()}
    numeric = sorted(c for c, kind in kinds.items() if kind == "numeric")
    latent = None
    if preserve_correlations:
        stored = {(r.a, r.b): r.correlation for r in spark.read.parquet(f"{path}/correlations").collect()}
        latent = metadata.nearest_correlation(np.array([[stored[a, b] for b in numeric] for a in numeric]))
    categorical = sorted(c for c, kind in kinds.items() if kind == "categorical")
    return metadata.synthesize(spark, meta, rows, numeric, categorical, draws, latent=latent, column_order=column_order)


def metadata_path_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic graduates for every run with a known format and a positive ``rows_per_table``.

    The metadata is stored first, and generation reads only the store. Each run's table is written in its format, with the seed
    used beside it.
    """
    root = job_dir(spark, "metadata_path")
    store_metadata(grad_jobs.graduates(spark, tables_dir), f"{root}/metadata", NUMERIC, CATEGORICAL)
    out = None
    for run in SpecCatalog.load(spark, tables_dir).runs.values():
        if run.output_format not in ("parquet", "csv") or run.rows_per_table < 1:
            continue
        seed, path = resolve_seed(run.base_seed), f"{resolve_path(root, run.output_path)}/{run.run_id}"
        rows = generate_stored(spark, f"{root}/metadata", run.rows_per_table, Draws(seed, FAST), run.preserve_correlations, OUTPUT_ORDER)
        files.write_table(rows, f"{path}/rows", run.output_format, max(1, run.partitions))
        write_run_record(spark, path, {"run_id": run.run_id, "seed_used": seed})
        written = files.read_table(spark, f"{path}/rows", run.output_format, rows.schema)
        written = written.select(F.lit(run.run_id).alias("run_id"), "*")
        out = written if out is None else out.unionByName(written)
    if out is None:
        raise ValueError("no run asks for rows in a known format")
    return out


def calibrate(marginals: list[metadata.Marginal], target: np.ndarray) -> tuple[np.ndarray, list[dict]]:
    """Latent correlations that give the target Pearson correlations under the marginals, and the pairs that miss their target.

    A pair can miss because its marginals cannot reach the target, or because all targets cannot hold together.
    """
    k = len(marginals)
    latent = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            latent[i, j] = latent[j, i] = metadata.latent_correlation(marginals[i], marginals[j], float(target[i, j]))[0]
    latent = metadata.nearest_correlation(latent)
    missed = []
    for i in range(k):
        for j in range(i + 1, k):
            reached = metadata.output_correlation(marginals[i], marginals[j], float(np.clip(latent[i, j], -1, 1)))
            if abs(reached - target[i, j]) > CALIBRATION_TOLERANCE / 3:
                missed.append({"pair": [i, j], "target": float(target[i, j]), "reachable": reached})
    return latent, missed


def metadata_generate_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic graduates with numeric columns in their best-fitting families,
    the copula tuned so that the real pairwise correlations hold."""
    root = job_dir(spark, "metadata_calibrated")
    g = grad_jobs.graduates(spark, tables_dir)
    fits = {r["column"]: r for r in profile.family_fit(g, NUMERIC).collect()}
    margins = []
    for c in NUMERIC:
        r = fits[c]
        if r["family"] is None:
            margins.append(metadata.Marginal("normal", float(r["p1"] or 0.0), 0.0))
        else:
            margins.append(metadata.Marginal(r["family"], float(r["p1"]), float(r["p2"])))
    target = metadata.complete_correlations(g, NUMERIC)
    latent, unreachable = calibrate(margins, target)
    for u in unreachable:
        u["pair"] = [NUMERIC[u["pair"][0]], NUMERIC[u["pair"][1]]]
    meta = _write_meta(
        spark, metadata.fit(g, NUMERIC, CATEGORICAL), root,
        {"families": {c: [m.family, m.p1, m.p2] for c, m in zip(NUMERIC, margins)},
         "target": target.tolist(), "latent": latent.tolist(), "unreachable": unreachable},
    )
    syn = metadata.synthesize(
        spark, meta, ROWS, NUMERIC, CATEGORICAL, Draws(SEED, FAST),
        marginals=dict(zip(NUMERIC, margins)), latent=latent, column_order=OUTPUT_ORDER,
    )
    syn.write.mode("overwrite").parquet(f"{root}/synthetic")
    return spark.read.parquet(f"{root}/synthetic")


def fidelity(real: DataFrame, synthetic: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Metric rows (mean, stddev, corr, tvd) of a real and a synthetic table, with differences."""

    def moments(df: DataFrame, side: str) -> DataFrame:
        aggs = []
        for c in numeric:
            aggs += [F.avg(F.col(c)).alias(f"mean|{c}"), F.stddev_samp(F.col(c)).alias(f"stddev|{c}")]
        for i, a in enumerate(numeric):
            for b in numeric[i + 1 :]:
                aggs.append(profile.pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"corr|{a}|{b}"))
        row = df.agg(*aggs)
        structs = []
        for c in numeric:
            for kind in ("mean", "stddev"):
                structs.append(F.struct(F.lit(kind).alias("kind"), F.lit(c).alias("column_a"),
                                        F.lit(None).cast("string").alias("column_b"),
                                        F.col(f"`{kind}|{c}`").alias(side)))
        for i, a in enumerate(numeric):
            for b in numeric[i + 1 :]:
                structs.append(F.struct(F.lit("corr").alias("kind"), F.lit(a).alias("column_a"),
                                        F.lit(b).alias("column_b"), F.col(f"`corr|{a}|{b}`").alias(side)))
        return row.select(F.inline(F.array(*structs)))

    keys = ["kind", "column_a", "column_b"]
    r, s = moments(real, "real_value").alias("r"), moments(synthetic, "synthetic_value").alias("s")
    on = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    num = r.join(s, on).select(*[F.col(f"r.{k}").alias(k) for k in keys], "real_value", "synthetic_value")

    def shares(df: DataFrame, side: str) -> DataFrame:
        stacked = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_a"), F.col(c).alias("label")) for c in categorical]))
        ).where(F.col("label").isNotNull())
        counts = stacked.groupBy("column_a", "label").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("column_a").agg(F.sum("n").alias("total"))
        return counts.join(F.broadcast(totals), "column_a").select(
            "column_a", "label", (F.col("n") / F.col("total")).alias(side)
        )

    if categorical:
        both = shares(real, "r").join(shares(synthetic, "s"), ["column_a", "label"], "full_outer")
        tvd = both.groupBy("column_a").agg(
            (F.sum(F.abs(F.coalesce("r", F.lit(0.0)) - F.coalesce("s", F.lit(0.0)))) / 2.0).alias("synthetic_value")
        ).select(
            F.lit("tvd").alias("kind"), "column_a", F.lit(None).cast("string").alias("column_b"),
            F.lit(0.0).alias("real_value"), "synthetic_value",
        )
        num = num.unionByName(tvd)
    return num.select(*keys, "real_value", "synthetic_value",
                      (F.col("synthetic_value") - F.col("real_value")).alias("difference"))


def fidelity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real graduates against a correlated synthetic table: moments, correlations, label distances."""
    root = job_dir(spark, "fidelity")
    syn = correlated_synthetic(spark, tables_dir, root)
    syn.write.mode("overwrite").parquet(f"{root}/synthetic")
    syn = spark.read.parquet(f"{root}/synthetic")
    return fidelity(grad_jobs.graduates(spark, tables_dir), syn, NUMERIC, CATEGORICAL)


def synthesize_table(real: DataFrame, t: TableProfile, rows: int, root: str, preserve_correlations: bool) -> tuple[DataFrame, DataFrame]:
    """(modelled part of ``real``, synthetic table with its columns and types), the latter and its metadata written to ``root``."""
    spark = real.sparkSession
    numeric = [*t.numeric, *t.times]
    model = real.select(*[F.col(c).cast("double").alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in t.categorical])
    metadata.fit(model, numeric, t.categorical).write.mode("overwrite").parquet(f"{root}/metadata")
    meta = spark.read.parquet(f"{root}/metadata")
    bounds = {r["column"]: r for r in meta.where(F.col("column").isin(t.times)).collect()}
    even = {c: metadata.Marginal("uniform", r["min"] or 0.0, r["max"] or 0.0) for c, r in bounds.items()}
    latent = metadata.nearest_correlation(metadata.complete_correlations(model, numeric)) if preserve_correlations else None
    made = metadata.synthesize(spark, meta, rows, numeric, t.categorical, Draws(SEED, FAST), marginals=even, latent=latent, table_tag=t.name)
    made = made.withColumns({t.key: F.col("id"), **{c: F.concat(F.lit(f"{c} "), "id") for c in t.texts}})
    made.select(*[F.col(f.name).cast(f.dataType) for f in real.schema]).write.mode("overwrite").parquet(f"{root}/synthetic")
    return model, spark.read.parquet(f"{root}/synthetic")


def metadata_generate_multi_table(
    spark: SparkSession, tables_dir: str, preserve_correlations: bool | None = None, out_root: str | None = None
) -> DataFrame:
    """Fit each real table and generate ``rows_per_table`` rows with all of its columns, one output folder per table in ``out_root``.

    Numeric columns are correlated as in the real table if ``preserve_correlations`` is set, by default as the demo run says.
    Returns the fidelity rows of every table, tagged with its name.
    """
    run = SpecCatalog.load(spark, tables_dir).runs[DEMO_RUN]
    preserve = run.preserve_correlations if preserve_correlations is None else preserve_correlations
    root, out = out_root or job_dir(spark, "metadata_multi"), None
    for t in REAL_TABLES:
        model, made = synthesize_table(table(spark, tables_dir, t.name), t, run.rows_per_table, f"{root}/{t.name}", preserve)
        made = made.select(*[F.col(f.name).cast(f.dataType) for f in model.schema])
        report = fidelity(model, made, [*t.numeric, *t.times], t.categorical).select(F.lit(t.name).alias("table"), "*")
        out = report if out is None else out.unionByName(report)
    return out


def _links(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows (n, customers, balance): how many customers have ``n`` orders, and their mean balance."""
    per = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count("*").alias("n"))
    counted = customers.select("c_custkey", "c_acctbal").join(per, "c_custkey", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return counted.groupBy("n").agg(F.count("*").alias("customers"), F.avg("c_acctbal").alias("balance"), F.count("c_acctbal").alias("balances"))


def metadata_generate_linked(spark: SparkSession, tables_dir: str, customers: int = ROWS) -> DataFrame:
    """Synthetic customers with their orders; a customer without orders has one row with null order columns.

    The number of orders follows the real customers', and is tied to the account balance by a common normal draw with the
    correlation that gives the real one. Writes the metadata of both tables, the link between them, and a table for each.
    """
    root, draws = job_dir(spark, "metadata_linked"), Draws(SEED, FAST)
    c, o = table(spark, tables_dir, "customer"), table(spark, tables_dir, "orders")
    text = {"nationkey": "c_nationkey", "mktsegment": "c_mktsegment"}
    metadata.fit(c.select("c_acctbal", *[F.col(x).cast("string").alias(n) for n, x in text.items()]), ["c_acctbal"], list(text)).write.parquet(f"{root}/customer_metadata")
    dated = o.select("o_totalprice", F.col("o_orderdate").cast("date").cast("string").alias("orderdate"), F.col("o_orderstatus").alias("orderstatus"), F.col("o_orderpriority").alias("orderpriority"))
    order_labels = ["orderstatus", "orderdate", "orderpriority"]
    metadata.fit(dated, ["o_totalprice"], order_labels).write.parquet(f"{root}/order_metadata")
    _links(c, o).write.parquet(f"{root}/link")

    meta = spark.read.parquet(f"{root}/customer_metadata")
    balance = meta.where("kind = 'numeric'").first()
    link = spark.read.parquet(f"{root}/link").orderBy("n").toPandas()
    share = link.customers.to_numpy() / link.customers.sum()
    upto = np.minimum(np.cumsum(share), 1.0)
    upto[-1] = 1.0
    rho = metadata.step_correlation(link.n.to_numpy(), upto, link.balance.to_numpy(float), link.balances.to_numpy(), balance["mean"], balance["stddev"])
    steps = spark.createDataFrame([(int(n), float(a), float(b)) for n, a, b in zip(link.n, [0.0, *upto[:-1]], upto)], "orders long, low double, high double")
    z = draws.gaussian("id", "customer/balance")
    other = F.lit(rho) * z + F.lit(float(np.sqrt(1 - rho**2))) * draws.gaussian("id", "customer/orders")
    made = spark.range(1, customers + 1).select(
        F.col("id"), (F.lit(balance["mean"] or 0.0) + F.lit(balance["stddev"] or 0.0) * z).alias("acctbal"), F.least(F.greatest(metadata.normal_cdf(other), F.lit(0.0)), F.lit(1 - 1e-12)).alias("u")
    )
    made = made.join(F.broadcast(steps), (F.col("u") >= F.col("low")) & (F.col("u") < F.col("high"))).drop("u", "low", "high")
    for name in text:
        made = metadata.sample_labels(made, draws.unit("id", f"customer/{name}"), meta.where(F.col("column") == name).select("label", "weight"), name)
    made = made.select(F.col("id").alias("customer_id"), F.col("nationkey").cast("int"), "acctbal", "mktsegment", "orders")
    made.write.parquet(f"{root}/customer")
    made = spark.read.parquet(f"{root}/customer")

    meta = spark.read.parquet(f"{root}/order_metadata")
    price = meta.where("kind = 'numeric'").first()
    most = int(link.n.max())
    rows = made.where("orders > 0").select("customer_id", F.explode(F.sequence(F.lit(1).cast("long"), "orders")).alias("i"))
    rows = rows.select("customer_id", ((F.col("customer_id") - 1) * most + F.col("i")).alias("id"))
    for name in order_labels:
        rows = metadata.sample_labels(rows, draws.unit("id", f"orders/{name}"), meta.where(F.col("column") == name).select("label", "weight"), name)
    total = F.lit(price["mean"] or 0.0) + F.lit(price["stddev"] or 0.0) * draws.gaussian("id", "orders/price")
    rows = rows.select("customer_id", F.col("id").alias("order_id"), "orderstatus", total.alias("totalprice"), F.col("orderdate").cast("date"), "orderpriority")
    rows.write.parquet(f"{root}/orders")
    return made.drop("orders").join(spark.read.parquet(f"{root}/orders"), "customer_id", "left")
