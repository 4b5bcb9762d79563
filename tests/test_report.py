"""The ESRS E5-5 figures on a hand-worked ledger, odd rows included."""

import decimal

import pytest

from wastetrail.operators import report

from .deployment import LEDGER_SCHEMA, stored

# Made-up events: key, EWC code, product group, weight, material %, energy %, date.
CASE = [
    ("1", "20 03 01", "SEK", 10, 60, 40, "2024-01-05"),
    ("2", "20 01 01", "PAH", 4, 50, 25, "2024-02-10"),
    ("3", "17 09 04", "KAA", 2, 0, 0, "2024-03-15"),
    ("4", "17 06 04", "VI", 8, 25, 25, "2024-04-01"),
    ("5", None, None, 1, 100, 0, None),
    ("6", "20 03 01", "SEK", 5, None, 50, "2024-06-01"),
    ("7", "17 06 05*", "AS", 3, 0, 100, "2024-07-01"),
    ("8", "13 02 05*", "OLJ", 2, 75, 0, "2024-08-01"),
    ("9", "17 06 05*", "AS", 1, 75, 50, "2024-09-01"),
    ("11", "20 03 01", "SEK", None, 50, 50, "2024-12-31"),
]


def _ledger(spark, rows, tenant="demo"):
    data = [stored(tenant, i + 1, k, EWCkoodi=ewc, Tuoteryhma=g, Paino=w, Materiaalihyotyaste=m,
                   Energiahyotyaste=e, Pvm=d) for i, (k, ewc, g, w, m, e, d) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_hand_worked_case(spark):
    got = {r.hazardous: r for r in report.waste_figures(_ledger(spark, CASE)).collect()}
    n, h = got[False], got[True]
    assert (n.recovery, n.disposal, n.recycling, n.other_recovery_operations) == (14, 10, 11, 9.5)
    assert (n.landfilling, n.other_disposal_operations, n.non_recycled_weight) == (2, 8, 19.5)
    assert n.non_recycled_percentage == 81.25
    assert (h.recovery, h.disposal, h.recycling, h.other_recovery_operations) == (1.5, 4, 2.25, 3.5)
    assert (h.landfilling, h.other_disposal_operations, h.non_recycled_weight) == (3, 0, 6.5)
    assert h.non_recycled_percentage == 118.18
    assert n.preparation_for_reuse == n.incineration == h.preparation_for_reuse == h.incineration == 0
    periods = {r.reporting_period for r in report.waste_report(_ledger(spark, CASE)).collect()}
    assert periods == {"2024-01-05 - 2024-12-31"}


def test_zero_weight_rows_count_as_zero_and_extend_period(spark):
    rows = CASE + [("10", "20 03 01", "SEK", 0, 50, 50, "2023-01-01")]
    rep = {r.hazardous: r for r in report.waste_report(_ledger(spark, rows)).collect()}
    assert rep[False].recovery == 14 and rep[False].reporting_period == "2023-01-01 - 2024-12-31"


def test_missing_class_is_all_zeros(spark):
    rows = [("1", "20 03 01", "SEK", 10, 60, 40, "2024-01-05")]
    rep = {r.hazardous: r for r in report.waste_report(_ledger(spark, rows)).collect()}
    assert set(rep) == {False, True}
    hz = rep[True]
    assert hz.recovery == hz.disposal == hz.non_recycled_weight == hz.non_recycled_percentage == 0
    assert hz.reporting_period == "2024-01-05 - 2024-01-05" and hz.unit == "tonnes"


def test_exact_decimal_bucket_edges(spark):
    rows = [("a", None, "AS", 2, 0.01, 99.99, "2024-01-01"), ("b", None, "KAA", 3, 60, 50, "2024-01-01"),
            ("c", None, "VI", 5, -10, 5, "2024-01-01")]
    n = {r.hazardous: r for r in report.waste_figures(_ledger(spark, rows)).collect()}[False]
    assert n.landfilling == 2 and n.other_disposal_operations == 0 and n.disposal == 10


def test_rounding_half_away_from_zero(spark):
    rows = [("a", None, "SEK", decimal.Decimal("0.0005"), 100, 0, "2024-01-01")]
    r = {x.hazardous: x for x in report.waste_report(_ledger(spark, rows)).collect()}[False]
    assert r.recovery == pytest.approx(0.001)


def test_report_document_shape(spark):
    import json

    [doc] = report.report_documents(_ledger(spark, CASE)).collect()
    parsed = json.loads(doc.report)
    assert list(parsed) == ["reportingPeriod", "unit", "wasteByHazardousness"]
    assert list(parsed["wasteByHazardousness"]) == ["nonHazardous", "hazardous"]
    nh = parsed["wasteByHazardousness"]["nonHazardous"]
    assert list(nh) == ["totalWasteGenerated", "recovery", "disposal", "nonRecycled"]
    assert nh["nonRecycled"] == {"weight": 19.5, "percentage": 81.25}
    assert nh["recovery"] == {"preparationForReuse": 0, "recycling": 11, "otherRecoveryOperations": 9.5}
