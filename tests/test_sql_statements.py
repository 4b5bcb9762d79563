"""Each job that has a SQL statement of its result returns exactly what DuckDB computes from it."""

import pytest

from wastetrail.plans import configuration, configuration_sql, files, reporting, reporting_sql

from .compare import diff, duck_rows

CASES = {
    "pending_files": (files.pending_files, configuration_sql.PENDING_FILES_SQL),
    "latest_file": (files.latest_file, configuration_sql.LATEST_FILE_SQL),
    "tenant_dimension": (configuration.tenant_dimension, configuration_sql.TENANT_DIMENSION_SQL),
    "select_tenants": (configuration.select_tenants, configuration_sql.SELECT_TENANTS_SQL),
    "group_allow_list": (configuration.group_allow_list, configuration_sql.GROUP_ALLOW_LIST_SQL),
    "resolve_manual_requests": (configuration.resolve_manual_requests, configuration_sql.RESOLVE_MANUAL_REQUESTS_SQL),
    "validate_tenant_configs": (configuration.validate_tenant_configs, configuration_sql.VALIDATE_TENANT_CONFIGS_SQL),
    "read_ledger": (reporting.read_ledger, reporting_sql.READ_LEDGER_SQL),
    "percent_to_fraction": (reporting.percent_to_fraction, reporting_sql.PERCENT_TO_FRACTION_SQL),
    "flag_hazardous": (reporting.flag_hazardous, reporting_sql.FLAG_HAZARDOUS_SQL),
    "flag_final_disposal": (reporting.flag_final_disposal, reporting_sql.FLAG_FINAL_DISPOSAL_SQL),
    "waste_figures": (reporting.waste_figures, reporting_sql.WASTE_FIGURES_SQL),
    "waste_totals": (reporting.waste_totals, reporting_sql.WASTE_TOTALS_SQL),
    "recovery_breakdown": (reporting.recovery_breakdown, reporting_sql.RECOVERY_BREAKDOWN_SQL),
    "disposal_breakdown": (reporting.disposal_breakdown, reporting_sql.DISPOSAL_BREAKDOWN_SQL),
    "non_recycled_share": (reporting.non_recycled_share, reporting_sql.NON_RECYCLED_SHARE_SQL),
    "reporting_period": (reporting.reporting_period, reporting_sql.REPORTING_PERIOD_SQL),
    "waste_report": (reporting.waste_report, reporting_sql.WASTE_REPORT_SQL),
    "waste_composition": (reporting.waste_composition, reporting_sql.WASTE_COMPOSITION_SQL),
    "tenant_isolation_audit": (reporting.tenant_isolation_audit, reporting_sql.TENANT_ISOLATION_AUDIT_SQL),
    "ledger_duplicate_keys": (reporting.ledger_duplicate_keys, reporting_sql.LEDGER_DUPLICATE_KEYS_SQL),
    "unbucketed_disposal_rows": (reporting.unbucketed_disposal_rows, reporting_sql.UNBUCKETED_DISPOSAL_ROWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    base = f"{data_dir}/{folder}"
    df = job(spark, base)
    cols, expected = duck_rows(base, sql)
    assert len(cols) == len(df.columns)
    only_spark, only_duck = diff([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_duck, (only_spark[:3], only_duck[:3])
