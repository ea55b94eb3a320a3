"""Jobs over the real graduates table: current records, trends, noise,
anomalies, perturbation by spec, profiles and sinks.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that must leave a table behind write it under the session's
shared folder and return what was written, read back.

The ``*_SQL`` constants state the same results in plain SQL over the tables;
the tests compare each job with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import Draws
from ..operators import anomalies, current, deal, detect, labels, noise, perturb, profile, relate, trend
from ..session import job_dir, table
from ..sources import files
from ..specs import SpecCatalog

SEED = 42
NUMERIC = ["age", "gpa", "salary", "graduation_year"]
GRADUATE_COLUMNS = [
    "record_id", "student_ref", "age", "gpa", "salary", "major", "university",
    "graduation_year", "source_system", "loaded_at", "comment",
]
PANEL = "alumni_panel"


def graduates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "graduates")


def _trend_spec(spark: SparkSession, tables_dir: str, field: str):
    catalog = SpecCatalog.load(spark, tables_dir)
    return next(t for t in catalog.trends[PANEL] if t.field == field), catalog


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per student: latest loaded_at, ties to the higher
    record_id; ``record_versions`` counts the student's rows. Writes the table."""
    g = graduates(spark, tables_dir)
    latest = current.latest(
        g, "student_ref", ["loaded_at", "record_id"], count_as="record_versions"
    ).select(*GRADUATE_COLUMNS, "record_versions")
    out = f"{job_dir(spark, 'graduates_current')}/current"
    files.write_table(latest, out, "parquet", partitions=None)
    return spark.read.parquet(out)


GRADUATES_DEDUP_LATEST_SQL = """
SELECT record_id, student_ref, age, gpa, salary, major, university, graduation_year,
       source_system, loaded_at, comment, record_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY student_ref ORDER BY loaded_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY student_ref) AS record_versions
  FROM graduates)
WHERE rn = 1
"""


def trend_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary replaced by base + slope * (anchor - graduation_year) where the year is known."""
    spec, _ = _trend_spec(spark, tables_dir, "salary")
    g = graduates(spark, tables_dir).select("record_id", "salary", spec.time_field)
    out = trend.linear_trend(
        g, "salary", spec.base_value, spec.yearly_increase, spec.time_field, spec.anchor_year
    )
    return out.select("record_id", "salary")


TREND_LINEAR_SQL = """
SELECT g.record_id,
       CASE WHEN g.graduation_year IS NOT NULL
            THEN t.base_value + t.yearly_increase * (t.anchor_year - g.graduation_year)
            ELSE g.salary END AS salary
FROM graduates g, (SELECT * FROM trend_specs WHERE spec_name = 'alumni_panel' AND field = 'salary') t
"""


def trend_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary times 1 + amplitude * sin(2 pi (anchor - year) / period)."""
    spec, _ = _trend_spec(spark, tables_dir, "salary")
    g = graduates(spark, tables_dir).select("record_id", "salary", spec.time_field)
    out = trend.seasonality(
        g, "salary", spec.seasonal_amplitude, spec.time_field, spec.anchor_year, spec.period
    )
    return out.select("record_id", "salary")


TREND_SEASONALITY_SQL = """
SELECT g.record_id,
       g.salary * (1.0::double + t.seasonal_amplitude
                   * sin(2.0::double * pi() * (t.anchor_year - g.graduation_year) / t.period)) AS salary
FROM graduates g, (SELECT * FROM trend_specs WHERE spec_name = 'alumni_panel' AND field = 'salary') t
"""


def trend_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trend curve of the panel spec evaluated per graduates row, one row per (record, field)."""
    catalog = SpecCatalog.load(spark, tables_dir)
    g = graduates(spark, tables_dir)
    curves = F.array(
        *[
            F.struct(
                F.lit(t.field).alias("field"),
                trend.trend_curve(
                    t.time_field, t.base_value, t.yearly_increase, t.anchor_year,
                    t.seasonal_amplitude, t.period,
                ).alias("value"),
            )
            for t in catalog.trends[PANEL]
        ]
    )
    return g.select("record_id", F.inline(curves))


TREND_CURVE_SQL = """
SELECT g.record_id, t.field,
       CASE WHEN t.seasonal_amplitude IS NULL
            THEN t.base_value + t.yearly_increase * (t.anchor_year - g.graduation_year)
            ELSE (t.base_value + t.yearly_increase * (t.anchor_year - g.graduation_year))
                 * (1.0::double + t.seasonal_amplitude
                    * sin(2.0::double * pi() * (t.anchor_year - g.graduation_year) / t.period))
       END AS value
FROM graduates g JOIN trend_specs t ON t.spec_name = 'alumni_panel'
"""

CURVE_NOISE_AMPLITUDE = 0.05


def trend_curve_noisy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary curve times a keyed factor uniform on [1 - a/2, 1 + a/2], a = 0.05."""
    spec, _ = _trend_spec(spark, tables_dir, "salary")
    amplitude = spec.noise_amplitude if spec.noise_amplitude is not None else CURVE_NOISE_AMPLITUDE
    g = graduates(spark, tables_dir)
    value = trend.noisy_trend_curve(
        spec.time_field, spec.base_value, spec.yearly_increase, amplitude, "record_id",
        Draws(SEED), "curve_noise:salary", spec.anchor_year, spec.seasonal_amplitude, spec.period,
    )
    return g.select("record_id", value.alias("salary"))


TREND_CURVE_NOISY_SQL = """
SELECT g.record_id,
       (t.base_value + t.yearly_increase * (t.anchor_year - g.graduation_year))
       * (1.0::double + t.seasonal_amplitude
          * sin(2.0::double * pi() * (t.anchor_year - g.graduation_year) / t.period))
       * (1.0::double + (((('0x' || substr(md5('42|curve_noise:salary|' || g.record_id::varchar), 1, 13))::bigint)::double
                          + 0.5::double) / 4503599627370496::double - 0.5::double) * 0.05::double) AS salary
FROM graduates g, (SELECT * FROM trend_specs WHERE spec_name = 'alumni_panel' AND field = 'salary') t
"""


def noise_multiplicative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary * (1 + (u - 0.5) * 0.1), u keyed on record_id."""
    g = graduates(spark, tables_dir).select("record_id", "salary")
    return noise.jitter(g, "salary", 0.1, "record_id", Draws(SEED))


NOISE_MULTIPLICATIVE_SQL = """
SELECT record_id,
       salary * (1.0::double + (((('0x' || substr(md5('42|noise:salary|' || record_id::varchar), 1, 13))::bigint)::double
                                 + 0.5::double) / 4503599627370496::double - 0.5::double) * 0.1::double) AS salary
FROM graduates
"""


def noise_source_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary + (age - mean age) * 0.1 * (u - 0.5)."""
    g = graduates(spark, tables_dir).select("record_id", "age", "salary")
    return noise.source_scaled_noise(g, "age", "salary", 0.1, "record_id", Draws(SEED)).select(
        "record_id", "salary"
    )


NOISE_SOURCE_SCALED_SQL = """
SELECT record_id,
       salary + (age - (SELECT avg(age) FROM graduates)) * 0.1::double
              * (((('0x' || substr(md5('42|scaled:salary|' || record_id::varchar), 1, 13))::bigint)::double
                  + 0.5::double) / 4503599627370496::double - 0.5::double) AS salary
FROM graduates
"""


def _panel_step(spark: SparkSession, tables_dir: str, step: int):
    catalog = SpecCatalog.load(spark, tables_dir)
    return next(s for s in catalog.steps[PANEL] if s.step == step)


def anomaly_spike_dip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 4 of the panel spec: 2% of salaries times 3 or 0.3."""
    step = _panel_step(spark, tables_dir, 4)
    g = graduates(spark, tables_dir).select("record_id", "salary")
    return perturb.apply_step(g, step, "record_id", Draws(SEED))


ANOMALY_SPIKE_DIP_SQL = """
SELECT record_id,
       CASE WHEN ((('0x' || substr(md5('42|anomaly:salary#4|' || record_id::varchar), 1, 13))::bigint)::double
                  + 0.5::double) / 4503599627370496::double < 0.02::double
            THEN salary * CASE WHEN ((('0x' || substr(md5('42|anomaly:salary#4|' || record_id::varchar), 14, 13))::bigint)::double
                                     + 0.5::double) / 4503599627370496::double < 0.5::double
                               THEN 3.0::double ELSE 0.3::double END
            ELSE salary END AS salary
FROM graduates
"""


def anomaly_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 5 of the panel spec: 1.5% of gpas times 0.7 above 3.5, else 1.5."""
    step = _panel_step(spark, tables_dir, 5)
    g = graduates(spark, tables_dir).select("record_id", "gpa")
    return perturb.apply_step(g, step, "record_id", Draws(SEED))


ANOMALY_THRESHOLD_SQL = """
SELECT record_id,
       CASE WHEN ((('0x' || substr(md5('42|anomaly:gpa#5|' || record_id::varchar), 1, 13))::bigint)::double
                  + 0.5::double) / 4503599627370496::double < 0.015::double
            THEN gpa * CASE WHEN gpa > 3.5::double THEN 0.7::double ELSE 1.5::double END
            ELSE gpa END AS gpa
FROM graduates
"""


def anomaly_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5% of customer balances times 2 or 0.5."""
    c = table(spark, tables_dir, "customer").select("c_custkey", "c_acctbal")
    return anomalies.inject(c, "c_acctbal", 0.05, "default", "c_custkey", Draws(SEED))


ANOMALY_DEFAULT_SQL = """
SELECT c_custkey,
       CASE WHEN ((('0x' || substr(md5('42|anomaly:c_acctbal|' || c_custkey::varchar), 1, 13))::bigint)::double
                  + 0.5::double) / 4503599627370496::double < 0.05::double
            THEN c_acctbal * CASE WHEN ((('0x' || substr(md5('42|anomaly:c_acctbal|' || c_custkey::varchar), 14, 13))::bigint)::double
                                        + 0.5::double) / 4503599627370496::double < 0.5::double
                                  THEN 2.0::double ELSE 0.5::double END
            ELSE c_acctbal END AS c_acctbal
FROM customer
"""


def perturb_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All perturbation steps of the panel spec on the real table, written as Parquet."""
    catalog = SpecCatalog.load(spark, tables_dir)
    g = graduates(spark, tables_dir)
    trends = {t.field: t for t in catalog.trends.get(PANEL, [])}
    out_df = perturb.apply_steps(g, catalog.steps[PANEL], "record_id", Draws(SEED), trends)
    out = f"{job_dir(spark, 'graduates_perturbed')}/perturbed"
    files.write_table(out_df.select(*GRADUATE_COLUMNS), out, "parquet", partitions=None)
    return spark.read.parquet(out)


def _md5_unit(tag: str, slot: int = 0) -> str:
    """The MD5 keyed draw of seed 42 on record_id, written in DuckDB SQL."""
    start = 1 + 13 * slot
    return (
        f"(((('0x' || substr(md5('42|{tag}|' || record_id::varchar), {start}, 13))::bigint)::double"
        " + 0.5::double) / 4503599627370496::double)"
    )


# The five steps of the panel spec in order: noise on salary (0.08) and gpa
# (0.04), source-scaled noise on salary by age (0.1), spike/dip on salary at
# 0.02 and threshold anomalies on gpa at 0.015; draws salted by step number.
GRADUATES_PERTURB_REAL_SQL = f"""
WITH d AS (
  SELECT *, {_md5_unit("noise:salary#1")} AS u1, {_md5_unit("noise:gpa#2")} AS u2,
         {_md5_unit("scaled:salary#3")} AS u3, {_md5_unit("anomaly:salary#4")} AS h4,
         {_md5_unit("anomaly:salary#4", 1)} AS s4, {_md5_unit("anomaly:gpa#5")} AS h5
  FROM graduates),
s1 AS (
  SELECT *, salary * (1.0::double + (u1 - 0.5::double) * 0.08::double) AS sal1,
            gpa * (1.0::double + (u2 - 0.5::double) * 0.04::double) AS gpa2
  FROM d),
s3 AS (
  SELECT *, sal1 + (age - (SELECT avg(age) FROM graduates)) * 0.1::double * (u3 - 0.5::double) AS sal3
  FROM s1)
SELECT record_id, student_ref, age,
       CASE WHEN h5 < 0.015::double
            THEN gpa2 * CASE WHEN gpa2 > 3.5::double THEN 0.7::double ELSE 1.5::double END
            ELSE gpa2 END AS gpa,
       CASE WHEN h4 < 0.02::double
            THEN sal3 * CASE WHEN s4 < 0.5::double THEN 3.0::double ELSE 0.3::double END
            ELSE sal3 END AS salary,
       major, university, graduation_year, source_system, loaded_at, comment
FROM s3
"""


def perturbation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many salaries the spike/dip step changed, and in which direction.

    Before and after are two columns of the same projection, so no join is needed.
    """
    step = _panel_step(spark, tables_dir, 4)
    g = graduates(spark, tables_dir).select("record_id", "salary")
    both = perturb.apply_step(g.withColumn("before", F.col("salary")), step, "record_id", Draws(SEED))
    old, new = F.col("before"), F.col("salary")
    eligible = old.isNotNull() & (old != 0)
    out = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & (new != old)).alias("changed"),
        F.count_if(eligible & (new != old) & (new == old * 3.0)).alias("up"),
        F.count_if(eligible & (new != old) & (new == old * 0.3)).alias("down"),
    )
    return out.select(
        *[F.col(c).cast("long").alias(c) for c in ("rows", "eligible", "changed", "up", "down")],
        F.when(F.col("eligible") > 0, F.col("changed") / F.col("eligible")).alias("share"),
    )


PERTURBATION_AUDIT_SQL = (
    "WITH a AS (" + ANOMALY_SPIKE_DIP_SQL + """),
j AS (SELECT g.salary AS old, a.salary AS new FROM graduates g JOIN a USING (record_id)),
e AS (SELECT old, new, old IS NOT NULL AND old <> 0 AS eligible FROM j)
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE eligible) AS eligible,
       count(*) FILTER (WHERE eligible AND new <> old) AS changed,
       count(*) FILTER (WHERE eligible AND new <> old AND new = old * 3.0::double) AS up,
       count(*) FILTER (WHERE eligible AND new <> old AND new = old * 0.3::double) AS down,
       CASE WHEN count(*) FILTER (WHERE eligible) > 0
            THEN (count(*) FILTER (WHERE eligible AND new <> old))::double / count(*) FILTER (WHERE eligible) END
         AS share
FROM e
"""
)


DRIFT_SCHEMA = (
    "field string, rows long, count_before long, count_after long, mean_before double, mean_after double, "
    "mean_shift double, stddev_before double, stddev_after double, stddev_ratio double, "
    "median_before double, median_after double, min_before double, min_after double, "
    "max_before double, max_after double, changed long, changed_share double"
)


def perturbation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the panel spec's perturbation steps do to each numeric column of graduates.

    Per column: counts, mean, sample deviation, approximate median, bounds before
    and after all steps, the mean shift, the deviation ratio and how many rows
    changed value. The original values ride along as extra columns of the same
    projection, so one scan and one aggregate give both sides.
    """
    catalog = SpecCatalog.load(spark, tables_dir)
    trends = {t.field: t for t in catalog.trends.get(PANEL, [])}
    g = graduates(spark, tables_dir).select(
        "record_id", *NUMERIC, *[F.col(c).alias(f"_was_{c}") for c in NUMERIC]
    )
    after = perturb.apply_steps(g, catalog.steps[PANEL], "record_id", Draws(SEED), trends)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(NUMERIC):
        b, a = F.col(f"_was_{c}").cast("double"), F.col(c).cast("double")
        aggs += [
            F.count(b).alias(f"nb{i}"), F.count(a).alias(f"na{i}"),
            F.avg(b).alias(f"mb{i}"), F.avg(a).alias(f"ma{i}"),
            F.stddev_samp(b).alias(f"sb{i}"), F.stddev_samp(a).alias(f"sa{i}"),
            F.percentile_approx(b, 0.5, 10000).alias(f"qb{i}"), F.percentile_approx(a, 0.5, 10000).alias(f"qa{i}"),
            F.min(b).alias(f"lb{i}"), F.min(a).alias(f"la{i}"),
            F.max(b).alias(f"hb{i}"), F.max(a).alias(f"ha{i}"),
            F.count_if(~b.eqNullSafe(a)).alias(f"ch{i}"),
        ]
    stats = after.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("field"), F.col("rows"),
            F.col(f"nb{i}").alias("count_before"), F.col(f"na{i}").alias("count_after"),
            F.col(f"mb{i}").alias("mean_before"), F.col(f"ma{i}").alias("mean_after"),
            (F.col(f"ma{i}") - F.col(f"mb{i}")).alias("mean_shift"),
            F.col(f"sb{i}").alias("stddev_before"), F.col(f"sa{i}").alias("stddev_after"),
            F.try_divide(F.col(f"sa{i}"), F.col(f"sb{i}")).alias("stddev_ratio"),
            F.col(f"qb{i}").alias("median_before"), F.col(f"qa{i}").alias("median_after"),
            F.col(f"lb{i}").alias("min_before"), F.col(f"la{i}").alias("min_after"),
            F.col(f"hb{i}").alias("max_before"), F.col(f"ha{i}").alias("max_after"),
            F.col(f"ch{i}").cast("long").alias("changed"),
            F.try_divide(F.col(f"ch{i}"), F.col("rows")).alias("changed_share"),
        )
        for i, c in enumerate(NUMERIC)
    ]
    return stats.select(F.inline(F.array(*rows))).select(
        *[F.col(f.split()[0]).cast(f.split()[1]) for f in DRIFT_SCHEMA.split(", ")]
    )


def anomaly_detectability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a per-university robust z-score finds the salary spikes and dips of
    the panel spec's anomaly step.

    The step is applied to the real salaries; a row is a true hit when its value
    changed, a spike when it grew in size. The detector scores the perturbed
    salaries by the modified z-score of their log within the university as
    stored and flags scores beyond 3.5. Reported for all hits, spikes and dips.
    """
    step = _panel_step(spark, tables_dir, 4)
    g = graduates(spark, tables_dir).select("record_id", "university", "salary")
    both = perturb.apply_step(g.withColumn("before", F.col("salary")), step, "record_id", Draws(SEED))
    scored = detect.robust_scores(both, "salary", "university")
    old, new = F.col("before"), F.col("salary")
    hit = old.isNotNull() & (new != old)
    up = F.abs(new) > F.abs(old)
    return detect.detection_report(scored, hit, up, F.col("score"))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of graduates with approximate distinct counts."""
    return profile.profile(graduates(spark, tables_dir), NUMERIC, exact=False)


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def profile_numeric_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numeric profile of the four lineitem measures."""
    return profile.profile(table(spark, tables_dir, "lineitem"), LINEITEM_MEASURES, exact=True)


PROFILE_NUMERIC_EXACT_SQL = """
SELECT field, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       count(DISTINCT v) AS distinct
FROM (SELECT 'l_quantity' AS field, l_quantity AS v FROM lineitem
      UNION ALL SELECT 'l_extendedprice', l_extendedprice FROM lineitem
      UNION ALL SELECT 'l_discount', l_discount FROM lineitem
      UNION ALL SELECT 'l_tax', l_tax FROM lineitem)
GROUP BY field
"""


def profile_by_university(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gpa and salary profiled per university as stored."""
    return profile.profile_by_group(graduates(spark, tables_dir), "university", ["gpa", "salary"])


PROFILE_BY_GROUP_SQL = """
SELECT university, field, count(*) AS rows, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max, count(DISTINCT v) AS distinct
FROM (SELECT university, 'gpa' AS field, gpa AS v FROM graduates
      UNION ALL SELECT university, 'salary', salary FROM graduates)
GROUP BY university, field
"""

PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def profile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each numeric column (rank error 1e-4 of the count)."""
    return profile.quantiles(graduates(spark, tables_dir), NUMERIC, PROBABILITIES)


def profile_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, blank texts and exact distinct values of every column."""
    return profile.completeness(graduates(spark, tables_dir).select(*GRADUATE_COLUMNS))


# Text columns of graduates, the only ones that can hold blanks.
GRADUATE_TEXT_COLUMNS = ["student_ref", "major", "university", "source_system", "comment"]

PROFILE_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS \"rows\", count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*'))" if c in GRADUATE_TEXT_COLUMNS else "0")
    + f" AS blanks, count(DISTINCT {c}) AS \"distinct\" FROM graduates"
    for c in GRADUATE_COLUMNS
)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spellings of major and university grouped by normalized form."""
    return labels.label_variants(graduates(spark, tables_dir), ["major", "university"])


def standard_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """graduates with one spelling per major and university: the most frequent of its variants.

    Writes the table and, beside it, the map from stored to standard spellings.
    """
    g, root = graduates(spark, tables_dir), job_dir(spark, "standard_labels")
    labels.standard_spellings(g, ["major", "university"]).write.parquet(f"{root}/spellings")
    labels.standardize(g, spark.read.parquet(f"{root}/spellings")).write.parquet(f"{root}/graduates")
    return spark.read.parquet(f"{root}/graduates")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of every pair of numeric columns, pairwise complete."""
    return profile.correlation_matrix(graduates(spark, tables_dir), NUMERIC)


CORRELATION_MATRIX_SQL = """
WITH pairs AS (
  SELECT * FROM (VALUES (1, 'age', 'gpa'), (2, 'age', 'salary'), (3, 'age', 'graduation_year'),
                        (4, 'gpa', 'salary'), (5, 'gpa', 'graduation_year'), (6, 'salary', 'graduation_year'))
           AS p(k, col_a, col_b)),
vals AS (
  SELECT p.col_a, p.col_b,
         CASE p.col_a WHEN 'age' THEN age WHEN 'gpa' THEN gpa WHEN 'salary' THEN salary END AS x,
         CASE p.col_b WHEN 'gpa' THEN gpa WHEN 'salary' THEN salary WHEN 'graduation_year' THEN graduation_year END AS y
  FROM graduates, pairs p)
SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN stddev_samp(x) FILTER (WHERE y IS NOT NULL) * stddev_samp(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE y IS NOT NULL) * stddev_samp(y) FILTER (WHERE x IS NOT NULL))
       END AS corr
FROM vals GROUP BY col_a, col_b
"""


def trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of salary and gpa over years before 2024."""
    return profile.trend_fit(graduates(spark, tables_dir), ["salary", "gpa"], "graduation_year", 2024)


TREND_FIT_SQL = """
SELECT field, count(*) AS n,
       CASE WHEN var_pop(t) > 0 THEN avg(v) - covar_pop(t, v) / var_pop(t) * avg(t) ELSE avg(v) END AS base_value,
       CASE WHEN var_pop(t) > 0 THEN covar_pop(t, v) / var_pop(t) END AS yearly_increase,
       CASE WHEN var_pop(t) > 0 AND var_pop(v) > 0 THEN covar_pop(t, v) * covar_pop(t, v) / (var_pop(t) * var_pop(v)) END AS r2
FROM (SELECT 'salary' AS field, 2024 - graduation_year AS t, salary AS v FROM graduates
      WHERE salary IS NOT NULL AND graduation_year IS NOT NULL
      UNION ALL
      SELECT 'gpa', 2024 - graduation_year, gpa FROM graduates
      WHERE gpa IS NOT NULL AND graduation_year IS NOT NULL)
GROUP BY field
"""


def family_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-fitting family of each numeric column by maximum likelihood."""
    return profile.family_fit(graduates(spark, tables_dir), NUMERIC)


FAMILY_FIT_SQL = (
    "WITH s AS (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS col, count({c})::double AS n, avg({c}) AS m, var_pop({c}) AS v, min({c}) AS lo,
       max({c}) AS hi, avg(CASE WHEN {c} > 0 THEN ln({c}) END) AS lm,
       var_pop(CASE WHEN {c} > 0 THEN ln({c}) END) AS lv, sum(CASE WHEN {c} > 0 THEN ln({c}) END) AS ls
FROM graduates"""
        for c in NUMERIC
    )
    + """),
f AS (
  SELECT *,
    CASE WHEN v > 0 THEN -n / 2.0 * (ln(v) + ln(2.0 * pi()) + 1.0) END AS ll_normal,
    CASE WHEN lo > 0 AND lv > 0 THEN -n / 2.0 * (ln(lv) + ln(2.0 * pi()) + 1.0) - ls END AS ll_log,
    CASE WHEN hi > lo THEN -n * ln(hi - lo) END AS ll_unif
  FROM s),
g AS (SELECT *, greatest(ll_normal, ll_log, ll_unif) AS loglik FROM f),
h AS (
  SELECT *, CASE WHEN ll_normal = loglik THEN 'normal' WHEN ll_log = loglik THEN 'lognormal'
                 WHEN ll_unif = loglik THEN 'uniform' END AS family
  FROM g)
SELECT col AS "column", family,
       CASE family WHEN 'normal' THEN m WHEN 'lognormal' THEN lm WHEN 'uniform' THEN lo END AS p1,
       CASE family WHEN 'normal' THEN sqrt(v) WHEN 'lognormal' THEN sqrt(lv) WHEN 'uniform' THEN hi END AS p2,
       loglik
FROM h
"""
)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """graduates written as Parquet in at most 8 files, read back."""
    g = graduates(spark, tables_dir)
    out = f"{job_dir(spark, 'graduates_parquet')}/graduates"
    files.write_table(g, out, "parquet", partitions=8)
    return files.read_table(spark, out, "parquet")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """graduates written as CSV with a header in at most 8 files, read back with its schema."""
    g = graduates(spark, tables_dir)
    out = f"{job_dir(spark, 'graduates_csv')}/graduates"
    files.write_table(g, out, "csv", partitions=8)
    return files.read_table(spark, out, "csv", g.schema)


def _relate_salary(spark: SparkSession, tables_dir: str, sources: list) -> DataFrame:
    g = graduates(spark, tables_dir).select("record_id", "age", "gpa", "salary", "university")
    return relate.relate(g, "salary", sources, "record_id", Draws(SEED)).select("record_id", "salary")


def relate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary rewritten so that corr(gpa, salary) = 0.55, keeping its mean and deviation."""
    return _relate_salary(
        spark, tables_dir, [relate.Source(relate.transformed(F.col("gpa"), "linear"), 0.55, "gpa")]
    )


def relate_quadratic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary rewritten so that corr(gpa squared, salary) = 0.55."""
    return _relate_salary(
        spark, tables_dir, [relate.Source(relate.transformed(F.col("gpa"), "quadratic"), 0.55, "gpa")]
    )


def relate_logarithmic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary rewritten so that corr(ln(age), salary) = 0.3 over rows with a positive age."""
    return _relate_salary(
        spark, tables_dir, [relate.Source(relate.transformed(F.col("age"), "logarithmic"), 0.3, "age")]
    )


def relate_multi_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary rewritten to correlate 0.55 with gpa and 0.3 with the university score at once."""
    catalog = SpecCatalog.load(spark, tables_dir)
    scores = catalog.scores[PANEL]["university"]
    return _relate_salary(
        spark,
        tables_dir,
        [
            relate.Source(relate.transformed(F.col("gpa"), "linear"), 0.55, "gpa"),
            relate.Source(relate.scored(F.col("university"), scores), 0.3, "university"),
        ],
    )


def relate_categorical_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """university dealt out anew so that its score has a rank correlation of 0.4 with gpa, each label keeping its number of rows.

    Rows without gpa or with an unscored university keep theirs.
    """
    scores = table(spark, tables_dir, "label_scores").where((F.col("spec_name") == PANEL) & (F.col("field") == "university"))
    scores = scores.groupBy("label").agg(F.max("score").alias("score"))
    rows = graduates(spark, tables_dir).select("record_id", "gpa", "university")
    marked = rows.join(F.broadcast(scores.select(F.col("label").alias("scored"))), F.col("university") == F.col("scored"), "left")
    among = F.col("gpa").isNotNull() & F.col("scored").isNotNull()
    dealt = deal.deal_labels(marked.where(among).drop("scored"), "gpa", "university", scores, 0.4, "record_id", Draws(SEED))
    return dealt.union(marked.where(~among).drop("scored")).select("record_id", "university")
