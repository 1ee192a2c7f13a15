"""Reference SQL for the exact audits. Approximate audits are tested against their error bounds."""

from lifeledger.queries.shared_sql import (
    AGE,
    ALL_RECORDS_CTES,
    DELAYS_CTES,
    HAS_CERTIFICATE,
    RECORDS_CTES,
    ROUNDED_AGE,
    SURVIVAL_CTES,
    WORKBOOK_CTES,
)
from lifeledger.schemas import DEATHS

MISSING_DATES_REPORT = """
SELECT count(*) AS total,
       count(*) FILTER (date_naissance IS NULL OR date_deces IS NULL) AS missing_dates
FROM deaths"""

DATE_QUALITY_AUDIT = f"""
WITH {ALL_RECORDS_CTES},
dates AS (
    SELECT file_name, 'date_naissance' AS field, birth_text AS digits, real_birth AS real_day
    FROM all_records
    UNION ALL
    SELECT file_name, 'date_deces', death_text, real_death FROM all_records
)
SELECT file_name, field,
       CASE WHEN digits = '' THEN 'blank'
            WHEN NOT regexp_full_match(digits, '[0-9]{{8}}') THEN 'malformed'
            WHEN digits LIKE '0000____' THEN 'unknown_year'
            WHEN digits LIKE '____00__' THEN 'unknown_month'
            WHEN digits LIKE '______00' THEN 'unknown_day'
            WHEN real_day IS NULL THEN 'impossible'
            WHEN contains(digits, '0000') THEN 'real_but_dropped'
            ELSE 'kept' END AS status,
       count(*) AS line_count
FROM dates GROUP BY ALL"""

HEAPED_DATES = """
WITH dates AS (
    SELECT unnest(['date_naissance', 'date_deces']) AS field,
           coalesce(starts_with(code_lieu_naissance, '99'), false) AS born_abroad,
           unnest([date_naissance, date_deces]) AS stated
    FROM deaths
),
days AS (
    SELECT field, born_abroad, month(stated)::INTEGER AS "month", day(stated)::INTEGER AS "day",
           count(*) AS records
    FROM dates WHERE stated IS NOT NULL GROUP BY ALL
),
four_years AS (
    SELECT month(d) AS "month", day(d) AS "day", count(*) AS own_days,
           sum(count(*)) OVER (PARTITION BY month(d)) - count(*) AS other_days
    FROM range(DATE '2001-01-01', DATE '2005-01-01', INTERVAL 1 DAY) calendar(d)
    GROUP BY month(d), day(d)
),
levels AS (
    SELECT days.*, (sum(records) OVER (PARTITION BY field, born_abroad, "month") - records)
                   * own_days / other_days AS expected
    FROM days JOIN four_years USING ("month", "day")
)
SELECT *, records > 1.25 * expected + 4 * sqrt(expected + 1) AS heaped FROM levels"""

DEATHS_PROFILE = " UNION ALL ".join(f"""(
WITH texts AS (SELECT {name}::VARCHAR AS v FROM deaths),
top AS (SELECT v, count(*) AS n FROM texts WHERE v <> '' GROUP BY v ORDER BY n DESC, v LIMIT 1)
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER (v = '') AS empty_count, count(DISTINCT nullif(v, '')) AS distinct_count,
       min(nullif(v, '')) AS min_value, max(nullif(v, '')) AS max_value,
       (SELECT v FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
FROM texts)""" for name in DEATHS.names)

CERTIFICATE_NUMBERING = """
WITH numbered AS (
    SELECT code_lieu_deces, year(date_deces)::INTEGER AS annee_deces,
           try_cast(num_acte_deces AS BIGINT) AS number, count(*) AS records,
           count(DISTINCT (upper(nom_prenom), date_naissance, date_deces)) AS persons
    FROM deaths
    WHERE code_lieu_deces <> '' AND date_deces IS NOT NULL
      AND regexp_full_match(num_acte_deces, '[0-9]+')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER sequence AS so_far,
           lead(number) OVER sequence // power(10, greatest(length(number::VARCHAR) - 2, 0))::BIGINT
               IS DISTINCT FROM left(number::VARCHAR, 2)::BIGINT AS ends_stretch,
           regexp_full_match(code_lieu_deces, '([0-9]{2}|2[AB])[0-9]{3}') AND annee_deces >= 1970
               AND code_lieu_deces <> '00000' AND code_lieu_deces NOT LIKE '99%' AS checkable
    FROM numbered WHERE number > 0
    WINDOW sequence AS (PARTITION BY code_lieu_deces, annee_deces ORDER BY number)
),
ended AS (
    SELECT *, max(CASE WHEN ends_stretch AND 2 * so_far > number THEN number ELSE 0 END)
                  OVER (PARTITION BY code_lieu_deces, annee_deces) AS highest_number
    FROM ranked
)
SELECT code_lieu_deces, annee_deces, checkable, sum(records)::BIGINT AS records, highest_number,
       checkable::INTEGER * (highest_number - count(*) FILTER (number <= highest_number))
           AS missing_numbers,
       count(*) FILTER (number > highest_number) AS stray_numbers,
       count(*) FILTER (persons > 1) AS contested_numbers
FROM ended GROUP BY code_lieu_deces, annee_deces, checkable, highest_number"""

LIFE_TABLE_COVERAGE = f"""
WITH {SURVIVAL_CTES},
placed AS (
    SELECT nullif(left(code_lieu_deces, 2), '') AS code, year(date_deces)::INTEGER AS annee_deces,
           {ROUNDED_AGE} AS years
    FROM deaths
),
outcomes AS (
    SELECT code AS code_departement, annee_deces,
           CASE WHEN code IS NULL THEN 'no_place'
                WHEN years IS NULL THEN 'no_date'
                WHEN years < 0 THEN 'negative_age'
                WHEN NOT EXISTS (SELECT 1 FROM population_bands WHERE departement = code)
                    THEN 'unknown_departement'
                WHEN NOT EXISTS (SELECT 1 FROM population_bands
                                 WHERE departement = code AND annee = annee_deces)
                    THEN 'unknown_year'
                WHEN NOT EXISTS (SELECT 1 FROM single_ages s WHERE s.code_departement = code
                                 AND s.annee = annee_deces AND s.age = years)
                    THEN 'age_not_covered'
                WHEN years = 0 THEN 'age_zero'
                ELSE 'used' END AS outcome
    FROM placed
)
SELECT code_departement, annee_deces, outcome, count(*) AS records FROM outcomes GROUP BY ALL"""

SHEET_TOTALS_CHECK = f"""
WITH {WORKBOOK_CTES},
sums AS (
    SELECT annee, row_no, count(*) AS cells, count(number) AS readable, sum(number) AS total
    FROM block_cells WHERE sexe = 0 GROUP BY ALL
),
stated AS (
    SELECT annee, row_no, number FROM sheet_cells
    JOIN (SELECT annee, min(col) AS col FROM header_forms WHERE cell = 'Total' GROUP BY annee)
        USING (annee, col)
)
SELECT annee, row_no, departement AS code, regexp_full_match(departement, '[0-9]+') AS loaded,
       coalesce(cells, 0)::INTEGER AS band_columns,
       coalesce(cells - readable, 0)::INTEGER AS unreadable_cells,
       coalesce(total, 0)::BIGINT AS band_sum, number::BIGINT AS stated_total,
       band_sum = stated_total AS balanced
FROM sheet_rows LEFT JOIN sums USING (annee, row_no) LEFT JOIN stated USING (annee, row_no)
WHERE departement <> ''"""

FILE_OVERLAP = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS n
    FROM (SELECT DISTINCT file_name, rtrim(left(value, 176), ' ') AS content FROM death_lines)
    WHERE content <> ''
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.n AS contents_a, b.n AS contents_b,
       count(*) AS shared
FROM contents a JOIN contents b USING (content) WHERE a.file_name < b.file_name GROUP BY ALL"""

REGISTRATION_DELAYS = f"""
WITH {DELAYS_CTES}
SELECT *, sum(nombre_deces) OVER (PARTITION BY code_departement, annee_deces ORDER BY delay_years)
          / sum(nombre_deces) OVER (PARTITION BY code_departement, annee_deces) AS cumulative_share
FROM delays"""

# DuckDB computes edit distance on bytes, so first map each code point to a unique single byte.
NEAR_DUPLICATE_DEATHS = """
WITH people AS (
    SELECT DISTINCT code_lieu_deces, date_deces, upper(nom_prenom) AS name, date_naissance AS birth
    FROM deaths
    WHERE code_lieu_deces <> '' AND nom_prenom <> '' AND date_deces - date_naissance IS NOT NULL
),
pairs AS (
    SELECT code_lieu_deces, date_deces, a.name AS name_a, a.birth AS birth_a,
           b.name AS name_b, b.birth AS birth_b,
           list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM people a JOIN people b USING (code_lieu_deces, date_deces)
    WHERE (a.name < b.name AND a.birth = b.birth) OR (a.name = b.name AND a.birth < b.birth)
),
measured AS (
    SELECT * EXCLUDE (letters), levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_a, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_b, '')], '')
    )::INTEGER AS edits
    FROM pairs
)
SELECT * FROM measured WHERE edits <= 2"""

PERSON_CLUSTERS = f"""
WITH RECURSIVE {RECORDS_CTES},
line_keys AS (
    SELECT line_id, json_array(code_lieu_deces, year(date_deces), num_acte_deces) AS link
    FROM records WHERE {HAS_CERTIFICATE}
    UNION ALL
    SELECT line_id, json_array(upper(nom_prenom), date_naissance, date_deces)
    FROM records WHERE nom_prenom <> '' AND date_deces - date_naissance IS NOT NULL
),
links AS (
    SELECT a.line_id AS here, b.line_id AS there FROM line_keys a JOIN line_keys b USING (link)
),
reach(line_id, here) AS (
    SELECT line_id, line_id FROM records
    UNION
    SELECT line_id, there FROM reach JOIN links USING (here)
)
SELECT line_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY line_id"""

AGE_QUANTILES_COMMUNE = f"""
WITH communes AS (
    SELECT code_lieu_deces, count(*) AS n, list_sort(list({AGE})) AS ages
    FROM deaths WHERE code_lieu_deces <> '' AND {AGE} IS NOT NULL GROUP BY ALL
)
SELECT code_lieu_deces, n AS dated_records, ages[ceil(0.25 * n)::BIGINT] AS q1,
       ages[ceil(0.5 * n)::BIGINT] AS median, ages[ceil(0.75 * n)::BIGINT] AS q3
FROM communes"""
