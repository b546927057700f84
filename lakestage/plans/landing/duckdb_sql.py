"""DuckDB reference queries for the expected output of the landing jobs."""

_FILES_WITH_ZONE = r"""(
    SELECT *, nullif(regexp_extract(path, '^[^/]*\.(txt|csv|pdf)$', 1), '') AS zone
    FROM landed_files
)"""

ROUTE_LANDED_FILES = f"""
SELECT path, zone, 'Raw/' || zone || '/' || path AS raw_path,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM {_FILES_WITH_ZONE}
"""

DAILY_ZONE_VOLUMES = f"""
SELECT zone, modified_at::DATE AS landed_day, count(*) AS n_files,
       sum(octet_length(content))::BIGINT AS n_bytes
FROM {_FILES_WITH_ZONE}
WHERE zone IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_LANDED_FILES = """
SELECT path, first(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path,
       octet_length(content) AS n_bytes, count(*) OVER (PARTITION BY content) AS n_copies
FROM landed_files
WHERE octet_length(content) > 0
QUALIFY path <> original_path
"""
