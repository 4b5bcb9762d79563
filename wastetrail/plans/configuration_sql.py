"""What the configuration jobs return, stated as DuckDB SQL over tables named as stored."""

TENANT_DIMENSION_SQL = """
SELECT name, enabled, konserni, source_container, destination_container, file_format, file_encoding,
       coalesce(extra_columns, []) AS extra_columns, coalesce(exclude_columns, []) AS exclude_columns,
       CASE WHEN lower(file_format) IN ('csv', 'json') THEN lower(file_format) END AS format_kind
FROM tenant_configs
"""

SELECT_TENANTS_SQL = "SELECT DISTINCT name FROM tenant_configs WHERE enabled"

GROUP_ALLOW_LIST_SQL = """
SELECT DISTINCT name AS tenant, unnest(konserni) AS group_number FROM tenant_configs
"""

RESOLVE_MANUAL_REQUESTS_SQL = """
WITH parts AS (
  SELECT DISTINCT request_id, lower(trim(p, ' \t\n\r')) AS part
  FROM run_requests, unnest(string_split(coalesce(names, ''), ',')) AS u(p)),
matched AS (
  SELECT DISTINCT p.request_id, t.name AS tenant
  FROM parts p JOIN tenant_configs t ON t.name = p.part WHERE p.part <> '')
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY tenant) AS INT) AS run,
       tenant, 200 AS status
FROM matched
UNION ALL
SELECT request_id, NULL, NULL, 400 FROM run_requests
WHERE request_id NOT IN (SELECT request_id FROM matched)
"""

VALIDATE_TENANT_CONFIGS_SQL = """
SELECT name AS tenant, 'format' AS finding, NULL AS "column" FROM tenant_configs
WHERE lower(file_format) NOT IN ('csv', 'json')
UNION ALL
SELECT name, 'groups', NULL FROM tenant_configs WHERE len(konserni) = 0
UNION ALL
SELECT name, 'encoding', NULL FROM tenant_configs
WHERE lower(file_encoding) NOT IN ('utf-8', 'iso-8859-1', 'windows-1252')
UNION ALL
SELECT name, 'dtype', x.source FROM (SELECT name, unnest(extra_columns) AS x FROM tenant_configs)
WHERE NOT (coalesce(starts_with(x.dtype, 'string'), false) OR coalesce(starts_with(x.dtype, 'float'), false)
           OR coalesce(starts_with(x.dtype, 'int'), false))
"""

PENDING_FILES_SQL = """
WITH files AS (
  SELECT path, modificationTime AS modification_time, length,
         regexp_extract(path, '^(.*/)[^/]*$', 1) AS folder,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM landing_files)
SELECT t.name AS tenant, f.path, f.modification_time, f.length,
       CAST(row_number() OVER (PARTITION BY t.name ORDER BY f.modification_time DESC, f.path DESC) AS INT) AS rank
FROM files f JOIN tenant_configs t ON f.folder = 'Rajapinta/' || t.source_container
WHERE lower(f.name) LIKE '%.csv' AND f.length > 0 AND NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
"""

LATEST_FILE_SQL = "SELECT tenant, path, modification_time FROM (" + PENDING_FILES_SQL + ") WHERE rank = 1"
