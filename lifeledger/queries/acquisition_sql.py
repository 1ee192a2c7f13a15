"""Reference SQL for the catalogue, download and ingestion queries."""

from lifeledger.queries.shared_sql import (
    LISTINGS_CTES,
    RECORD_COLUMNS,
    RECORDS_CTES,
    WORKBOOK_CTES,
)

CATALOG_RESOURCES = f"WITH {LISTINGS_CTES} SELECT * FROM verdicts"

CATALOG_HISTORY = f"""
WITH {LISTINGS_CTES},
versions AS (
    SELECT title, url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(DISTINCT crawl_id) AS crawls
    FROM listings WHERE title IS NOT NULL AND url IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY first_seen, url) AS version_no,
           count(*) OVER (PARTITION BY title) AS highest
    FROM versions
)
SELECT title, url, version_no::INTEGER AS version_no, first_seen, last_seen, crawls,
       version_no = highest AND highest > 1 AND EXISTS (
           SELECT 1 FROM landed_files WHERE file_name = title AND landed_at < first_seen
       ) AS needs_refetch
FROM numbered"""

DOWNLOAD_SYNC = f"""
WITH {LISTINGS_CTES}
SELECT title, url, (SELECT count(*) FROM death_lines WHERE file_name = title) AS line_count
FROM verdicts WHERE verdict = 'pending'
QUALIFY row_number() OVER (
    PARTITION BY title ORDER BY fetched_at, crawl_id, page, position, url NULLS LAST) = 1"""

DEATHS_INGEST = f"WITH {RECORDS_CTES} SELECT {RECORD_COLUMNS} FROM records"

DEATHS_JSON_EXPORT = f"""
SELECT * REPLACE (date_naissance::VARCHAR AS date_naissance, date_deces::VARCHAR AS date_deces)
FROM ({DEATHS_INGEST})"""

DEATHS_VALIDATED_INGEST = f"""
WITH {RECORDS_CTES}
SELECT line_id, file_name, real_birth AS date_naissance, real_death AS date_deces,
       CASE WHEN trim(value, ' ') = '' THEN 'blank'
            WHEN length(value) < 167 THEN 'short'
            WHEN sex_text NOT IN ('1', '2') THEN 'bad_sex'
            WHEN real_birth IS NULL THEN 'bad_birth_date'
            WHEN real_death IS NULL THEN 'bad_death_date'
            WHEN real_death < real_birth THEN 'death_before_birth'
            WHEN NOT regexp_full_match(code_lieu_deces, '[0-9]{{5}}|2[AB][0-9]{{3}}')
                THEN 'bad_place' END AS reason
FROM records"""

DEATHS_INCREMENTAL_LOAD = f"""
WITH {RECORDS_CTES}
SELECT file_name, CASE WHEN landed_at IS NULL THEN 2 ELSE 1 END AS run_no, count(*) AS records,
       count(*) FILTER (date_naissance IS NULL OR date_deces IS NULL) AS missing_dates
FROM records LEFT JOIN landed_files USING (file_name) GROUP BY ALL"""

POPULATION_INGEST = f"""
WITH {WORKBOOK_CTES}
SELECT annee, departement, age_de, age_jusqua, population FROM workbook_bands"""

POPULATION_BY_SEX = f"""
WITH {WORKBOOK_CTES}
SELECT annee, departement, sexe, age_de, age_jusqua, population FROM loaded_cells WHERE sexe > 0"""

POPULATION_LOAD_ONCE = f"""
WITH {WORKBOOK_CTES},
attempts AS (
    SELECT unnest(['first', 'second', 'refresh']) AS attempt, annee, population FROM workbook_bands
    UNION ALL
    SELECT 'stale', annee, population FROM population_bands
)
SELECT attempt, annee, attempt IN ('first', 'refresh') AS built, count(*) AS band_rows,
       sum(population)::BIGINT AS population
FROM attempts GROUP BY attempt, annee"""
