"""DuckDB reference queries defining the expected output of the report jobs."""

from lakestage.functions.duckdb_sql import (
    clean_text,
    lower_ascii,
    normalize_name,
    parse_number,
    null_if_missing,
    parse_integer,
)

NAMED_CELLS = """
SELECT source_file, table_idx, row_idx, len(header)::INT AS width, cells[1] AS record_no,
       cells[2] AS nama, cells[3] AS kegiatan_usaha, cells[4] AS lokasi,
       cells[5] AS tahun_komersil, cells[6] AS status_operasi, cells[7] AS jumlah_aset,
       cells[8] AS satuan, cells[9] AS mata_uang, cells[10] AS persentase
FROM report_rows
WHERE table_idx IN (1, 2)
"""

NUMBERED_ROWS = f"""
SELECT * REPLACE (
    last_value(record_no IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_idx) AS record_no
)
FROM ({NAMED_CELLS})
WHERE table_idx = 1 AND width = 10
"""

REPAIR_WRAPPED_RECORDS = f"""
SELECT source_file, record_no,
       row_number() OVER (
           PARTITION BY source_file ORDER BY {parse_number("record_no")} NULLS FIRST, record_no
       ) AS record_pos,
       count(*) AS n_rows,
       coalesce(string_agg(nama, ' ' ORDER BY row_idx), '') AS nama,
       coalesce(string_agg(kegiatan_usaha, ' ' ORDER BY row_idx), '') AS kegiatan_usaha,
       any_value(lokasi ORDER BY row_idx) AS lokasi,
       any_value(tahun_komersil ORDER BY row_idx) AS tahun_komersil,
       any_value(status_operasi ORDER BY row_idx) AS status_operasi,
       any_value(jumlah_aset ORDER BY row_idx) AS jumlah_aset,
       any_value(satuan ORDER BY row_idx) AS satuan,
       any_value(mata_uang ORDER BY row_idx) AS mata_uang,
       any_value(persentase ORDER BY row_idx) AS persentase
FROM ({NUMBERED_ROWS})
WHERE record_no IS NOT NULL
GROUP BY source_file, record_no
"""

_STATUSES = """
SELECT source_file,
       CASE WHEN count(DISTINCT table_idx) FILTER (table_idx IN (1, 2)) < 2 THEN 'lacks_table'
            WHEN bool_or(table_idx IN (1, 2) AND len(header) <> 10) THEN 'wrong_width'
            ELSE 'ok' END AS status
FROM report_rows
GROUP BY source_file
"""

STRUCTURE_FINANCIALS = f"""
WITH records AS (
    SELECT * REPLACE (replace(kegiatan_usaha, ' ', '') AS kegiatan_usaha),
           1 AS table_idx, record_pos AS row_idx
    FROM ({REPAIR_WRAPPED_RECORDS})
    WHERE record_pos > 1
    UNION ALL BY NAME
    FROM ({NAMED_CELLS}) WHERE table_idx = 2
)
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY table_idx, row_idx) AS row_pos,
       {clean_text("nama")} AS nama, {clean_text("kegiatan_usaha")} AS kegiatan_usaha,
       {clean_text("lokasi")} AS lokasi, tahun_komersil,
       {clean_text("status_operasi")} AS status_operasi,
       replace(jumlah_aset, '.', '') AS jumlah_aset, satuan, mata_uang, persentase
FROM records JOIN ({_STATUSES}) USING (source_file)
WHERE status = 'ok'
"""

CHECK_TABLE_WIDTHS = """
SELECT source_file, table_idx, len(arg_min(header, row_idx))::INT AS n_columns,
       arg_min(header, row_idx) AS header, count(*) AS n_rows
FROM report_rows
WHERE table_idx IN (1, 2)
GROUP BY source_file, table_idx
HAVING n_columns <> 10
"""

PREVIEW_REPORT_ROWS = """
SELECT source_file, row_idx, len(header) = 10 AS renamed,
       CASE WHEN renamed THEN ['No', 'Nama', 'Kegiatan Usaha', 'Lokasi', 'Tahun Komersil',
                               'Status Operasi', 'Jumlah Aset', 'Satuan', 'Mata Uang',
                               'Persentase (%)']
            ELSE header END AS column_names,
       cells
FROM report_rows
WHERE table_idx = 1
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_idx) <= 5
"""

AUDIT_REPORT_DOCUMENTS = f"""
WITH statuses AS ({_STATUSES}),
headers AS (
    SELECT source_file, bool_or(header[7] IS NOT DISTINCT FROM 'Jumlah Aset') AS asset_header
    FROM report_rows WHERE table_idx = 2 GROUP BY ALL
),
orphans AS (
    SELECT source_file, count(*) - count(record_no) AS orphan_rows
    FROM ({NUMBERED_ROWS}) GROUP BY ALL
),
dropped AS (
    SELECT source_file, record_no AS dropped_no, nama AS dropped_nama
    FROM ({REPAIR_WRAPPED_RECORDS}) WHERE record_pos = 1
),
outputs AS (SELECT source_file, count(*) AS n_output FROM ({STRUCTURE_FINANCIALS}) GROUP BY ALL)
FROM statuses LEFT JOIN (
    FROM headers JOIN orphans USING (source_file) LEFT JOIN dropped USING (source_file)
    JOIN outputs USING (source_file)
) USING (source_file)
"""

RECORD_NUMBER_GAPS = f"""
WITH numbers AS (
    SELECT DISTINCT source_file, {parse_integer("cells[1]")} AS n
    FROM report_rows WHERE table_idx IN (1, 2)
)
SELECT source_file, lag(n, 1, 0) OVER (PARTITION BY source_file ORDER BY n) + 1 AS gap_from,
       n - 1 AS gap_to
FROM numbers
WHERE n >= 1
QUALIFY gap_from <= gap_to
"""

SUBSIDIARY_REGISTER = rf"""
WITH named AS (
    SELECT *, regexp_extract(
        source_file, '^Laporan-(\d{{4}})-(I|II|III|IV)-([A-Z]+)(-r[1-9])?\.pdf$',
        ['year', 'quarter', 'code', 'revision']
    ) AS name
    FROM ({STRUCTURE_FINANCIALS})
)
SELECT name.code AS issuer_code,
       try_cast(name.year AS INT) * 10 + list_position(['I', 'II', 'III', 'IV'], name.quarter)
           AS report_period,
       row_pos, source_file, {normalize_name(null_if_missing("nama"))} AS company_key,
       {null_if_missing("nama")} AS nama, {null_if_missing("kegiatan_usaha")} AS kegiatan_usaha,
       {null_if_missing("lokasi")} AS lokasi, {parse_integer("tahun_komersil", "INT")} AS tahun_komersil,
       {null_if_missing("status_operasi")} AS status_operasi, {parse_integer("jumlah_aset")} AS jumlah_aset,
       {null_if_missing("satuan")} AS satuan, {null_if_missing("mata_uang")} AS mata_uang,
       {parse_number("persentase")} AS persentase
FROM named
WHERE name.code <> ''
QUALIFY rank() OVER (PARTITION BY issuer_code, report_period ORDER BY name.revision DESC) = 1
"""

_ASSET_VALUES = f"""
SELECT *, jumlah_aset::DECIMAL(38, 0)
          * CASE {lower_ascii("satuan")} WHEN 'ribuan' THEN 1000 WHEN 'jutaan' THEN 1000000 END
          AS assets
FROM ({SUBSIDIARY_REGISTER})
"""

ISSUER_ASSET_TOTALS = f"""
SELECT issuer_code, report_period, mata_uang, count(*) AS n_rows, count(assets) AS n_valued,
       count(*) FILTER ({lower_ascii("status_operasi")} = 'aktif') AS n_active,
       sum(assets) AS total_assets,
       sum(assets::DOUBLE * persentase / 100) FILTER (persentase BETWEEN 0 AND 100) AS owned_assets
FROM ({_ASSET_VALUES})
GROUP BY ALL
"""

TOP_SUBSIDIARIES = f"""
SELECT issuer_code, report_period, mata_uang,
       row_number() OVER (
           PARTITION BY issuer_code, report_period, mata_uang ORDER BY assets DESC, row_pos
       )::INT AS place,
       nama, row_pos, assets
FROM ({_ASSET_VALUES})
WHERE assets IS NOT NULL AND mata_uang IS NOT NULL
QUALIFY place <= 3
"""

STRAY_ASSET_UNITS = f"""
WITH units AS (
    SELECT issuer_code, report_period, row_pos, nama, jumlah_aset, {lower_ascii("satuan")} AS unit
    FROM ({SUBSIDIARY_REGISTER}) WHERE satuan IS NOT NULL
),
usual AS (
    SELECT issuer_code, report_period, unit AS usual_unit, count(*) AS n_usual
    FROM units
    GROUP BY issuer_code, report_period, unit
    QUALIFY 2 * n_usual > sum(count(*)) OVER (PARTITION BY issuer_code, report_period)
)
FROM units JOIN usual USING (issuer_code, report_period)
WHERE unit <> usual_unit
"""

BUSINESS_LOCATION_CUBE = f"""
WITH facts AS (
    SELECT *, {lower_ascii("replace(kegiatan_usaha, ' ', '')")} AS business,
           {lower_ascii("string_split(lokasi, ' ')[1]")} AS region
    FROM ({SUBSIDIARY_REGISTER})
)
SELECT report_period,
       ['both', 'business', 'region', 'total'][grouping(business, region) + 1] AS grain,
       business, region, count(*) AS n_rows, count(DISTINCT company_key) AS n_companies,
       count(DISTINCT issuer_code) AS n_issuers, min(tahun_komersil) AS first_year
FROM facts
GROUP BY report_period, CUBE (business, region)
"""

_HOLDINGS = f"""
register AS ({SUBSIDIARY_REGISTER}),
reports AS (
    SELECT *, lag(report_period) OVER in_order AS previous_period,
           lead(report_period) OVER in_order AS next_period, row_number() OVER in_order AS nth
    FROM (SELECT DISTINCT issuer_code, report_period FROM register)
    WINDOW in_order AS (PARTITION BY issuer_code ORDER BY report_period)
),
holdings AS (
    FROM register JOIN reports USING (issuer_code, report_period)
    WHERE company_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY issuer_code, report_period, company_key ORDER BY row_pos
    ) = 1
)
"""

SUBSIDIARY_CHANGES = f"""
WITH {_HOLDINGS},
later AS (
    SELECT issuer_code, report_period, company_key, previous_period, true AS in_later,
           persentase AS new_stake, status_operasi AS new_status
    FROM holdings WHERE previous_period IS NOT NULL
),
earlier AS (
    SELECT issuer_code, next_period AS report_period, company_key,
           holdings.report_period AS previous_period, true AS in_earlier,
           persentase AS old_stake, status_operasi AS old_status
    FROM holdings WHERE next_period IS NOT NULL
)
SELECT issuer_code, report_period, company_key, previous_period,
       CASE WHEN in_earlier IS NULL THEN 'added' WHEN in_later IS NULL THEN 'removed'
            WHEN old_stake IS DISTINCT FROM new_stake
              OR {lower_ascii("old_status")} IS DISTINCT FROM {lower_ascii("new_status")}
            THEN 'changed' END AS change_kind,
       old_stake, new_stake, old_status, new_status
FROM later FULL JOIN earlier USING (issuer_code, report_period, company_key, previous_period)
WHERE change_kind IS NOT NULL
"""

OWNERSHIP_HISTORY = f"""
WITH {_HOLDINGS},
runs AS (
    SELECT *, nth - row_number() OVER (
        PARTITION BY issuer_code, company_key, persentase ORDER BY report_period
    ) AS run
    FROM holdings
)
SELECT issuer_code, company_key, min(report_period) AS from_period,
       max(report_period) AS to_period, persentase, count(*) AS n_reports,
       bool_or(next_period IS NULL) AS is_current
FROM runs
GROUP BY issuer_code, company_key, persentase, run
"""

_ROWS_WITH_OWNER = f"""
FROM (
    SELECT *, report_period = max(report_period) OVER (PARTITION BY issuer_code) AS is_latest
    FROM ({SUBSIDIARY_REGISTER})
) JOIN (
    SELECT source_file, {normalize_name("first(cells[2] ORDER BY row_idx)")} AS owner_key
    FROM report_rows WHERE table_idx = 0 AND cells[1] = 'Nama Emiten' GROUP BY source_file
) USING (source_file)
WHERE owner_key IS NOT NULL
"""

OWNERSHIP_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT owner_key, company_key, max(persentase) / 100 AS share
    FROM ({_ROWS_WITH_OWNER})
    WHERE is_latest AND company_key <> owner_key AND persentase > 0 AND persentase <= 100
    GROUP BY ALL
),
chains AS (
    SELECT [owner_key, company_key] AS visited, share FROM links
    UNION ALL
    SELECT list_append(visited, company_key), chains.share * links.share
    FROM chains JOIN links ON visited[-1] = owner_key
    WHERE NOT list_contains(visited, company_key)
)
SELECT visited[1] AS owner_key, visited[-1] AS company_key, (min(len(visited)) - 1)::INT AS depth,
       100 * max(share) AS stake
FROM chains
GROUP BY ALL
"""

COMPANY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT owner_key AS a, coalesce(company_key, owner_key) AS b FROM ({_ROWS_WITH_OWNER})
),
both_ways AS MATERIALIZED (FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT a AS company_key, a AS origin FROM both_ways GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON company_key = a WHERE b > origin
)
SELECT company_key, min(origin) AS group_key, count(*) OVER (PARTITION BY group_key) AS group_size,
       company_key IN (SELECT a FROM links) AS is_issuer
FROM reached
GROUP BY company_key
"""

RESTORE_BUSINESS_SPELLING = f"""
WITH spellings AS (
    SELECT kegiatan_usaha, {lower_ascii("replace(kegiatan_usaha, ' ', '')")} AS letters,
           count(*) AS n_rows
    FROM financial_statement WHERE kegiatan_usaha IS NOT NULL GROUP BY ALL
)
SELECT kegiatan_usaha,
       first(kegiatan_usaha) OVER (
           PARTITION BY letters
           ORDER BY contains(kegiatan_usaha, ' ') DESC, n_rows DESC, kegiatan_usaha
       ) AS preferred,
       n_rows, count(*) OVER (PARTITION BY letters) AS n_spellings
FROM spellings
"""

SIMILAR_SUBSIDIARY_NAMES = f"""
WITH names AS (SELECT DISTINCT nama, {normalize_name("nama")} AS key FROM financial_statement)
SELECT a.nama AS name_a, b.nama AS name_b, levenshtein(a.key, b.key)::INT AS distance
FROM names a JOIN names b ON len(b.key) BETWEEN len(a.key) - 1 AND len(a.key) + 1
WHERE a.nama < b.nama AND distance <= 1
"""

RESOLVE_COMPANY_NAMES = f"""
WITH RECURSIVE names AS (
    SELECT nama, count(*) AS n_rows
    FROM financial_statement WHERE {normalize_name("nama")} IS NOT NULL GROUP BY nama
),
pairs AS MATERIALIZED (SELECT name_a, name_b FROM ({SIMILAR_SUBSIDIARY_NAMES})),
both_ways AS MATERIALIZED (FROM pairs UNION ALL SELECT name_b, name_a FROM pairs),
reached AS (
    SELECT nama, nama AS other FROM names
    UNION
    SELECT nama, name_b FROM reached JOIN both_ways ON other = name_a
)
SELECT own.nama, first(other ORDER BY others.n_rows DESC, other) AS canonical, own.n_rows,
       count(*) AS n_spellings
FROM reached JOIN names own USING (nama) JOIN names others ON others.nama = other
GROUP BY own.nama, own.n_rows
"""

RESTORE_CUT_LOCATIONS = f"""
WITH places AS (
    SELECT {normalize_name("nama")} AS company_key, lokasi, count(*) AS n_rows
    FROM financial_statement GROUP BY ALL
)
SELECT company_key, cut.lokasi AS cut_location, min(longer.lokasi) AS full_location, cut.n_rows
FROM places cut JOIN places longer USING (company_key)
WHERE starts_with(longer.lokasi, cut.lokasi || ' ')
GROUP BY company_key, cut.lokasi, cut.n_rows
HAVING count(*) = 1
"""
