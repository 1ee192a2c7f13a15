"""SQL definitions of the streaming jobs' output tables after all lines have been processed."""

from lifeledger.queries.shared_sql import (
    HAS_CERTIFICATE,
    MEAN_AGE,
    RECORD_COLUMNS,
    RECORDS_CTES,
    expectancy_from_survival_sql,
    survival_ctes,
)

STREAM_DEATHS_INGEST = (
    f"WITH {RECORDS_CTES} SELECT file_name, {RECORD_COLUMNS} FROM records"
)

STREAM_MEAN_AGE = f"""
WITH {RECORDS_CTES}
SELECT code_lieu_deces, {MEAN_AGE} AS age_moyen_deces, count(*) AS nombre_individus,
       count(*) > 10000 AS publishable, max(published_at) AS last_published_at
FROM records WHERE code_lieu_deces <> '' GROUP BY ALL"""

STREAM_LATEST_CERTIFICATES = f"""
WITH {RECORDS_CTES}
SELECT code_lieu_deces, year(date_deces)::INTEGER AS annee_deces, num_acte_deces, line_id,
       nom_prenom, sexe, date_naissance, date_deces, count(*) OVER certificate AS times_sent,
       min(published_at) OVER certificate AS first_published_at
FROM records WHERE {HAS_CERTIFICATE}
WINDOW certificate AS (PARTITION BY code_lieu_deces, year(date_deces), num_acte_deces)
QUALIFY row_number() OVER (certificate ORDER BY published_at DESC, line_id DESC) = 1"""

STREAM_LIFE_EXPECTANCY = f"""
WITH {RECORDS_CTES}, {survival_ctes("records")}
SELECT code_departement, annee, sum(nombre_deces)::BIGINT AS nombre_deces, esperance
FROM ({expectancy_from_survival_sql()}) JOIN survival USING (code_departement, annee) GROUP BY ALL"""

STREAM_WEEKLY_DEATHS = f"""
WITH {RECORDS_CTES},
first_sent AS (
    SELECT code_lieu_deces, date_deces, min(published_at)::DATE - date_deces AS delay
    FROM records WHERE code_lieu_deces <> '' AND date_deces IS NOT NULL
    GROUP BY nom_prenom, date_naissance, date_deces, code_lieu_deces
)
SELECT left(code_lieu_deces, 2) AS code_departement,
       date_deces - (isodow(date_deces) - 1)::INTEGER AS week_start,
       count(*) AS nombre_deces, count(*) FILTER (delay > 400) AS late_deaths
FROM first_sent GROUP BY ALL"""
