"""Physical plans: built-in expressions only, pruned scans, and the expected shuffles."""

from wastetrail.operators import report
from wastetrail.operators.export import csv_rows, file_layouts
from wastetrail.plans.context import Deployment
from wastetrail.plans.workspace import COMPILED_METHOD_BYTES, METHOD_LIMIT_CONF, compiled_methods
from wastetrail.sources import landing
from wastetrail.sources.configs import tenant_dimension


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]


def test_cleaning_uses_no_python(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    plan = _plan(d.pending_plan.clean_rows())
    for python_node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_checked_files_are_parsed_once(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    assert len([s for s in _scans(d.pending_plan.typed) if "content" in s]) == 1
    # Rows and status are read back from what that one parse wrote.
    for df in (d.checked_plan.clean_rows(), d.checked_plan.findings()):
        assert _scans(df) and not any("landing_files" in s for s in _scans(df))


def test_listing_never_reads_content(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    scans = [s for s in _scans(landing.pending_files(d.landing_files, d.tenant_configs)) if "landing_files" in s]
    assert scans and all("content" not in s for s in scans)


def test_report_reads_only_its_columns(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    [scan] = [s for s in _scans(report.waste_report(d.ledger_rows)) if "ledger_rows" in s]
    for needed in ("tenant", "Paino", "EWCkoodi", "Tuoteryhma", "Pvm"):
        assert needed in scan
    for unused in ("Nimike", "Osoite", "Maksaja", "Viite", "Hinta"):
        assert unused not in scan


def test_only_key_shuffle_over_records(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    plan = _plan(d.pending_plan.typed)
    assert "hashpartitioning(path" in plan and "_key" in plan
    assert "SortAggregate" not in plan


def test_files_are_dealt_out_before_they_are_parsed(spark, data_dir):
    # One task reads a block of the listing, however many files it holds, so that task must not parse them.
    d = Deployment(spark, f"{data_dir}/sf0.001")
    for df in (d.pending_plan.typed, d.pending_plan.data_fields()):
        above, below = _plan(df).split("Exchange hashpartitioning(xxhash64(path", 1)
        assert "regexp_extract_all" in above and "regexp_extract_all" not in below


def test_export_lines_are_written_without_numbering_them(spark, data_dir):
    d = Deployment(spark, f"{data_dir}/sf0.001")
    plan = d.checked_plan
    layouts = file_layouts(plan.status, tenant_dimension(d.tenant_configs), plan.columns)
    assert "Window" not in _plan(csv_rows(plan.clean_rows(), layouts, plan.columns))


def test_long_methods_are_avoided_only_while_tables_are_written(spark):
    before = spark.conf.get(METHOD_LIMIT_CONF)
    with compiled_methods(spark):
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) <= COMPILED_METHOD_BYTES
    assert spark.conf.get(METHOD_LIMIT_CONF) == before
