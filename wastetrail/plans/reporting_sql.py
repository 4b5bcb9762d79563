"""What the ledger jobs return, stated as DuckDB SQL over tables named as stored.

Each statement states what its job returns in plain SQL; tests compare the
Spark job with it.
"""

_ROWS = """
WITH rows AS (
  SELECT tenant,
         coalesce(contains(EWCkoodi, '*'), false) AS hazardous,
         coalesce(Tuoteryhma IN ('AS', 'KAA', 'VI'), false) AS d,
         CAST(Paino AS DECIMAL(16,3)) AS w,
         CAST(Materiaalihyotyaste AS DECIMAL(16,2)) AS m,
         CAST(Energiahyotyaste AS DECIMAL(16,2)) AS e
  FROM ledger_rows),
classes AS (
  SELECT DISTINCT tenant, c.hazardous FROM ledger_rows, (VALUES (false), (true)) AS c(hazardous)),
sums AS (
  SELECT c.tenant, c.hazardous,
         coalesce(sum(CASE WHEN NOT r.d THEN (r.m + r.e) * r.w END), 0) / 100 AS recovery,
         coalesce(sum(CASE WHEN r.d THEN r.w END), 0) AS disposal,
         0 AS preparation_for_reuse,
         coalesce(sum(r.m * r.w), 0) / 100 AS recycling,
         coalesce(sum(r.e * r.w), 0) / 100 AS other_recovery_operations,
         0 AS incineration,
         coalesce(sum(CASE WHEN r.d AND (r.m + r.e = 0 OR r.m + r.e = 100) THEN r.w END), 0) AS landfilling,
         coalesce(sum(CASE WHEN r.d AND r.m + r.e > 0 AND r.m + r.e < 100 THEN r.w END), 0)
           AS other_disposal_operations
  FROM classes c LEFT JOIN rows r ON r.tenant = c.tenant AND r.hazardous = c.hazardous
  GROUP BY c.tenant, c.hazardous),
figures AS (
  SELECT *, other_recovery_operations + incineration + landfilling + other_disposal_operations
              AS non_recycled_weight,
         CASE WHEN recovery + disposal = 0 THEN 0
              ELSE round((other_recovery_operations + landfilling + other_disposal_operations)
                         / (recovery + disposal) * 100, 2) END AS non_recycled_percentage
  FROM sums)
"""

WASTE_FIGURES_SQL = _ROWS + """
SELECT tenant, hazardous,
       CAST(recovery AS DOUBLE) AS recovery, CAST(disposal AS DOUBLE) AS disposal,
       CAST(preparation_for_reuse AS DOUBLE) AS preparation_for_reuse, CAST(recycling AS DOUBLE) AS recycling,
       CAST(other_recovery_operations AS DOUBLE) AS other_recovery_operations,
       CAST(incineration AS DOUBLE) AS incineration, CAST(landfilling AS DOUBLE) AS landfilling,
       CAST(other_disposal_operations AS DOUBLE) AS other_disposal_operations,
       CAST(non_recycled_weight AS DOUBLE) AS non_recycled_weight,
       CAST(non_recycled_percentage AS DOUBLE) AS non_recycled_percentage
FROM figures
"""

WASTE_TOTALS_SQL = _ROWS + """
SELECT tenant, hazardous, CAST(recovery AS DOUBLE) AS recovery, CAST(disposal AS DOUBLE) AS disposal
FROM figures
"""

RECOVERY_BREAKDOWN_SQL = _ROWS + """
SELECT tenant, hazardous, CAST(preparation_for_reuse AS DOUBLE) AS preparation_for_reuse,
       CAST(recycling AS DOUBLE) AS recycling, CAST(other_recovery_operations AS DOUBLE) AS other_recovery_operations
FROM figures
"""

DISPOSAL_BREAKDOWN_SQL = _ROWS + """
SELECT tenant, hazardous, CAST(incineration AS DOUBLE) AS incineration,
       CAST(landfilling AS DOUBLE) AS landfilling, CAST(other_disposal_operations AS DOUBLE) AS other_disposal_operations
FROM figures
"""

NON_RECYCLED_SHARE_SQL = _ROWS + """
SELECT tenant, hazardous, CAST(non_recycled_weight AS DOUBLE) AS weight,
       CAST(non_recycled_percentage AS DOUBLE) AS percentage
FROM figures
"""

REPORTING_PERIOD_SQL = """
SELECT tenant,
       strftime(min(d), '%Y-%m-%d') || ' - ' || strftime(max(d), '%Y-%m-%d') AS reporting_period
FROM (SELECT tenant, CASE WHEN regexp_full_match(Pvm, '\\d{4}-\\d{2}-\\d{2}')
                          THEN try_cast(Pvm AS DATE) END AS d FROM ledger_rows)
GROUP BY tenant
"""

WASTE_REPORT_SQL = _ROWS + """, period AS (""" + REPORTING_PERIOD_SQL + """)
SELECT f.tenant, f.hazardous,
       CAST(round(recovery, 3) AS DOUBLE) AS recovery, CAST(round(disposal, 3) AS DOUBLE) AS disposal,
       CAST(round(preparation_for_reuse, 3) AS DOUBLE) AS preparation_for_reuse,
       CAST(round(recycling, 3) AS DOUBLE) AS recycling,
       CAST(round(other_recovery_operations, 3) AS DOUBLE) AS other_recovery_operations,
       CAST(round(incineration, 3) AS DOUBLE) AS incineration,
       CAST(round(landfilling, 3) AS DOUBLE) AS landfilling,
       CAST(round(other_disposal_operations, 3) AS DOUBLE) AS other_disposal_operations,
       CAST(round(non_recycled_weight, 3) AS DOUBLE) AS non_recycled_weight,
       CAST(non_recycled_percentage AS DOUBLE) AS non_recycled_percentage,
       p.reporting_period, 'tonnes' AS unit
FROM figures f JOIN period p ON p.tenant = f.tenant
"""

PERCENT_TO_FRACTION_SQL = """
SELECT tenant, Id, CAST(Materiaalihyotyaste / 100 AS DECIMAL(20,4)) AS material,
       CAST(Energiahyotyaste / 100 AS DECIMAL(20,4)) AS energy
FROM ledger_rows
"""

FLAG_HAZARDOUS_SQL = """
SELECT tenant, Id, coalesce(contains(EWCkoodi, '*'), false) AS hazardous FROM ledger_rows
"""

FLAG_FINAL_DISPOSAL_SQL = """
SELECT tenant, Id, coalesce(Tuoteryhma IN ('AS', 'KAA', 'VI'), false) AS final_disposal FROM ledger_rows
"""

READ_LEDGER_SQL = "SELECT * FROM ledger_rows"

TENANT_ISOLATION_AUDIT_SQL = """
WITH parsed AS (
  SELECT l.tenant, l.Id, l.TapahtumaId, l.Konserninumero, t.konserni,
         CASE WHEN regexp_full_match(trim(l.Konserninumero, ' \t\n\r'), '[+-]?[0-9]+')
              THEN try_cast(trim(l.Konserninumero, ' \t\n\r') AS BIGINT) END AS n
  FROM ledger_rows l LEFT JOIN tenant_configs t ON t.name = l.tenant)
SELECT tenant, Id, TapahtumaId, Konserninumero,
       CASE WHEN Konserninumero IS NULL THEN 'null'
            WHEN n IS NULL THEN 'not a number'
            ELSE 'not allowed' END AS reason
FROM parsed
WHERE Konserninumero IS NULL OR n IS NULL OR NOT coalesce(list_contains(konserni, n), false)
"""

LEDGER_DUPLICATE_KEYS_SQL = """
SELECT tenant, TapahtumaId, count(*) AS copies, list_sort(list(Id)) AS ids
FROM ledger_rows GROUP BY tenant, TapahtumaId HAVING count(*) >= 2
"""

UNBUCKETED_DISPOSAL_ROWS_SQL = """
SELECT tenant, Id, TapahtumaId, Paino, CAST(Materiaalihyotyaste + Energiahyotyaste AS DECIMAL(17,2)) AS rate_sum
FROM ledger_rows
WHERE coalesce(Tuoteryhma IN ('AS', 'KAA', 'VI'), false)
  AND (Materiaalihyotyaste IS NULL OR Energiahyotyaste IS NULL
       OR Materiaalihyotyaste + Energiahyotyaste < 0 OR Materiaalihyotyaste + Energiahyotyaste > 100)
"""

WASTE_COMPOSITION_SQL = r"""
WITH events AS (
  SELECT tenant, Paino, replace(replace(EWCkoodi, ' ', ''), '*', '') AS digits,
         CASE WHEN regexp_full_match(Pvm, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(TRY_CAST(Pvm AS DATE)) END AS y
  FROM ledger_rows),
coded AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{6}') THEN digits END AS c FROM events),
leveled AS (
  SELECT tenant, y, Paino, 'total' AS level, 'all' AS code FROM coded
  UNION ALL SELECT tenant, y, Paino, 'chapter', coalesce(left(c, 2), 'unknown') FROM coded
  UNION ALL SELECT tenant, y, Paino, 'subchapter', coalesce(left(c, 4), 'unknown') FROM coded
  UNION ALL SELECT tenant, y, Paino, 'code', coalesce(c, 'unknown') FROM coded),
sums AS (SELECT tenant, y, level, code, count(*) AS events, coalesce(sum(Paino), 0) AS w FROM leveled GROUP BY ALL)
SELECT s.tenant, CAST(s.y AS INT) AS year, s.level, s.code, s.events, CAST(s.w AS DECIMAL(38,3)) AS weight,
  CASE WHEN t.w != 0 THEN sign(s.w) * sign(t.w) * CAST(
    (abs(CAST(s.w * 1000 AS HUGEINT)) * 20000 + abs(CAST(t.w * 1000 AS HUGEINT)))
    // (2 * abs(CAST(t.w * 1000 AS HUGEINT))) AS DOUBLE) / 100 END AS share,
  CAST(p.w AS DECIMAL(38,3)) AS previous_weight
FROM sums s JOIN sums t ON t.level = 'total' AND t.tenant = s.tenant AND t.y IS NOT DISTINCT FROM s.y
LEFT JOIN sums p ON p.tenant = s.tenant AND p.level = s.level AND p.code = s.code AND p.y = s.y - 1
"""
