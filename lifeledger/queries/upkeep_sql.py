"""SQL definitions of the expected table contents after each maintenance job."""

from lifeledger.queries.shared_sql import (
    HAS_CERTIFICATE,
    RECORD_COLUMNS,
    RECORDS_CTES,
    ROUNDED_AGE,
    WORKBOOK_CTES,
    life_expectancy_sql,
)
from lifeledger.schemas import DEATHS

_CERTIFICATE_JOIN_CONDITION = """d.code_lieu_deces = w.code_lieu_deces
    AND year(d.date_deces) = year(w.date_deces) AND d.num_acte_deces = w.num_acte_deces"""

_STORED_AND_NEW_CTES = f"""{RECORDS_CTES},
together AS (
    SELECT code_lieu_deces, date_naissance, date_deces, false AS is_new FROM deaths
    UNION ALL
    SELECT code_lieu_deces, date_naissance, date_deces, true FROM records
)"""

DEATHS_UPSERT = f"""
WITH {RECORDS_CTES},
winners AS (
    SELECT {RECORD_COLUMNS} FROM records WHERE {HAS_CERTIFICATE}
    QUALIFY row_number() OVER (PARTITION BY code_lieu_deces, year(date_deces), num_acte_deces
                               ORDER BY published_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS action FROM deaths d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {_CERTIFICATE_JOIN_CONDITION})
UNION ALL
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM deaths d WHERE {_CERTIFICATE_JOIN_CONDITION})
               THEN 'replaced' ELSE 'inserted' END
FROM winners w"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}, 1, {name}) OVER by_day THEN '{name}' END"
    for name in DEATHS.names
)

CERTIFICATE_HISTORY = f"""
WITH {RECORDS_CTES},
days AS (
    SELECT *, year(date_deces)::INTEGER AS annee_deces, published_at::DATE AS valid_from
    FROM records WHERE {HAS_CERTIFICATE}
    QUALIFY row_number() OVER (PARTITION BY code_lieu_deces, annee_deces, num_acte_deces, valid_from
                               ORDER BY published_at DESC, line_id DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER by_day = 1 AS is_first, [{_CHANGED_COLUMN_EXPRS}] AS changes
    FROM days
    WINDOW by_day AS (PARTITION BY code_lieu_deces, annee_deces, num_acte_deces ORDER BY valid_from)
)
SELECT code_lieu_deces, annee_deces, num_acte_deces,
       (row_number() OVER by_day)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER by_day AS valid_to, line_id, nom_prenom, sexe, date_naissance,
       code_lieu_naissance, commune_naissance, pays_ou_lieu_naissance, date_deces,
       list_filter(changes, lambda name: name IS NOT NULL) AS changed_fields
FROM compared WHERE is_first OR list_count(changes) > 0
WINDOW by_day AS (PARTITION BY code_lieu_deces, annee_deces, num_acte_deces ORDER BY valid_from)"""

DEATHS_DEDUP = f"""
WITH keyed AS (
    SELECT *,
           CASE WHEN nom_prenom <> '' AND date_naissance IS NOT NULL AND date_deces IS NOT NULL
                THEN json_array(upper(nom_prenom), date_naissance, date_deces)
                ELSE json_array({RECORD_COLUMNS}) END AS death,
           len([text FOR text IN json_array({RECORD_COLUMNS}) ->> '$[*]' IF text <> '']) AS filled
    FROM deaths
)
SELECT {RECORD_COLUMNS}, count(*) OVER (PARTITION BY death) AS copies
FROM keyed
QUALIFY row_number() OVER (PARTITION BY death ORDER BY filled DESC, {RECORD_COLUMNS}) = 1"""

DEATHS_STORE_BY_YEAR = """
WITH years AS (
    SELECT year(date_deces)::INTEGER AS annee_deces, count(*) AS records,
           min(date_deces) AS first_death, max(date_deces) AS last_death
    FROM deaths GROUP BY ALL
)
SELECT *, annee_deces IS NOT NULL AND row_number() OVER (
              ORDER BY annee_deces IS NULL, records DESC, annee_deces) = 1 AS rebuilt
FROM years"""

DEATH_COUNTS_MERGE = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT left(code_lieu_deces, 2) AS code_departement, year(date_deces)::INTEGER AS annee_deces,
       {ROUNDED_AGE} AS age_deces, count(*)::INTEGER AS nombre_deces,
       (count(*) FILTER (is_new))::INTEGER AS added
FROM together WHERE code_lieu_deces <> '' GROUP BY ALL"""

POPULATION_REFRESH = f"""
WITH {WORKBOOK_CTES},
edition AS (
    SELECT * FROM workbook_bands
    QUALIFY row_number() OVER (
        PARTITION BY annee, departement, age_de ORDER BY row_no DESC, col DESC) = 1
)
SELECT annee, departement, age_de,
       CASE WHEN e.population IS NULL THEN s.age_jusqua ELSE e.age_jusqua END AS age_jusqua,
       coalesce(e.population, s.population) AS population, s.population AS previous_population,
       CASE WHEN s.population IS NULL THEN 'inserted'
            WHEN e.population IS NULL THEN 'kept'
            WHEN e.population = s.population AND e.age_jusqua IS NOT DISTINCT FROM s.age_jusqua
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM population_bands s FULL JOIN edition e USING (annee, departement, age_de)"""

LIFE_EXPECTANCY_REVISION = f"""
WITH {_STORED_AND_NEW_CTES}, {WORKBOOK_CTES},
arrivals AS (
    SELECT left(code_lieu_deces, 2) AS code_departement, year(date_deces)::INTEGER AS annee,
           count(*) AS n
    FROM records GROUP BY ALL
)
SELECT code_departement, annee, coalesce(n, 0) AS new_records, b.esperance AS esperance_before,
       d.esperance AS esperance_new_deaths, a.esperance AS esperance_after
FROM ({life_expectancy_sql()}) b
FULL JOIN ({life_expectancy_sql("together")}) d USING (code_departement, annee)
FULL JOIN ({life_expectancy_sql("together", "workbook_bands")}) a USING (code_departement, annee)
LEFT JOIN arrivals USING (code_departement, annee)"""
