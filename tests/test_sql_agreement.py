"""Every job that has a SQL statement of its result agrees with it, row for row,
on the regular tables and on the small tables with nulls and repeated keys."""

import pytest

from tablesmith.plans import generation, graduates, intake, landing

from .helpers import assert_same

CASES = [
    (graduates.dedup_latest, graduates.GRADUATES_DEDUP_LATEST_SQL),
    (graduates.trend_linear, graduates.TREND_LINEAR_SQL),
    (graduates.trend_seasonality, graduates.TREND_SEASONALITY_SQL),
    (graduates.trend_curve, graduates.TREND_CURVE_SQL),
    (graduates.trend_curve_noisy, graduates.TREND_CURVE_NOISY_SQL),
    (graduates.noise_multiplicative, graduates.NOISE_MULTIPLICATIVE_SQL),
    (graduates.noise_source_scaled, graduates.NOISE_SOURCE_SCALED_SQL),
    (graduates.anomaly_spike_dip, graduates.ANOMALY_SPIKE_DIP_SQL),
    (graduates.anomaly_threshold, graduates.ANOMALY_THRESHOLD_SQL),
    (graduates.anomaly_default, graduates.ANOMALY_DEFAULT_SQL),
    (graduates.profile_numeric_exact, graduates.PROFILE_NUMERIC_EXACT_SQL),
    (graduates.profile_by_university, graduates.PROFILE_BY_GROUP_SQL),
    (graduates.profile_completeness, graduates.PROFILE_COMPLETENESS_SQL),
    (graduates.perturbation_audit, graduates.PERTURBATION_AUDIT_SQL),
    (graduates.perturb_real, graduates.GRADUATES_PERTURB_REAL_SQL),
    (graduates.trend_fit, graduates.TREND_FIT_SQL),
    (graduates.family_fit, graduates.FAMILY_FIT_SQL),
    (graduates.correlation_matrix, graduates.CORRELATION_MATRIX_SQL),
    (intake.payload_parse, intake.INTAKE_PAYLOAD_PARSE_SQL),
    (intake.upsert_current_job, intake.INTAKE_UPSERT_CURRENT_SQL),
    (intake.state_asof, intake.INTAKE_STATE_ASOF_SQL),
    (intake.reconcile, intake.INTAKE_RECONCILE_SQL),
    (intake.schema_drift, intake.INTAKE_SCHEMA_DRIFT_SQL),
    (intake.late_rows, intake.STREAM_LATE_ROWS_SQL),
    (landing.source_csv, landing.SOURCE_CSV_SQL),
    (landing.source_json, landing.SOURCE_JSON_SQL),
    (landing.csv_ingest, landing.CSV_LANDING_INGEST_SQL),
    (landing.json_ingest, landing.JSON_LANDING_INGEST_SQL),
    (landing.reject_summary, landing.LANDING_REJECT_SUMMARY_SQL),
    (landing.merge_current, landing.LANDING_MERGE_CURRENT_SQL),
    (landing.delivery_check, landing.LANDING_DELIVERY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_ids_per_run(spark, sf001):
    got = generation.gen_ids(spark, sf001).groupBy("run_id").count().collect()
    counts = {r["run_id"]: r["count"] for r in got}
    assert counts["run-a1"] == 250_000
    assert "run-bad2" not in counts
    assert generation.gen_ids(spark, sf001).where("id < 1").count() == 0
