"""SQL definitions of the mean ages, rankings, map tables and reports."""

from lifeledger.queries.shared_sql import (
    LISTINGS_CTES,
    MEAN_AGE,
    RECORDS_CTES,
    WORKBOOK_CTES,
    life_expectancy_sql,
)

_THRESHOLD_EXPR = "unnest([10000, 10]) AS threshold"
_CODE_EXPRS = {
    "code_lieu_deces": "code_lieu_deces",
    "code_departement": "left(code_lieu_deces, 2)",
}


def _mean_ages_sql(code_col: str, deaths_table: str = "deaths") -> str:
    return f"""
SELECT * FROM (
    SELECT {_THRESHOLD_EXPR}, * FROM (
        SELECT {_CODE_EXPRS[code_col]} AS {code_col}, {MEAN_AGE} AS age_moyen_deces, count(*) AS nombre_individus
        FROM {deaths_table} WHERE code_lieu_deces <> '' GROUP BY ALL)
) WHERE nombre_individus > threshold"""


def _rankings_sql(code_col: str, deaths_table: str = "deaths") -> str:
    return " UNION ALL ".join(
        f"""
SELECT threshold, '{direction}' AS direction,
       row_number() OVER (PARTITION BY threshold ORDER BY age_moyen_deces {sort_order}, {code_col})::INTEGER
           AS position,
       {code_col}, age_moyen_deces, nombre_individus
FROM ({_mean_ages_sql(code_col, deaths_table)}) QUALIFY position <= 10"""
        for direction, sort_order in (
            ("highest", "DESC NULLS LAST"),
            ("lowest", "ASC NULLS FIRST"),
        )
    )


def _life_expectancy_map_sql(
    deaths_table: str = "deaths", bands_table: str = "population_bands"
) -> str:
    return f"""
SELECT code, nom, annee, esperance
FROM departement_outlines
LEFT JOIN ({life_expectancy_sql(deaths_table, bands_table)}) ON code = code_departement"""


def _mean_age_map_sql(deaths_table: str = "deaths") -> str:
    return f"""
SELECT o.threshold, code, nom, age_moyen_deces
FROM (SELECT {_THRESHOLD_EXPR}, code, nom FROM departement_outlines) o
LEFT JOIN ({_mean_ages_sql("code_departement", deaths_table)}) m
    ON code = code_departement AND o.threshold = m.threshold"""


def _report_sql(deaths_table: str, bands_table: str) -> str:
    return f"""
SELECT 'total' AS section, NULL::INTEGER AS threshold, NULL::VARCHAR AS code,
       NULL::INTEGER AS annee, NULL::INTEGER AS position, NULL::DOUBLE AS value,
       count(*) AS headcount
FROM {deaths_table}
UNION ALL
SELECT 'missing_dates', NULL, NULL, NULL, NULL, NULL, count(*)
FROM {deaths_table} WHERE date_naissance IS NULL OR date_deces IS NULL
UNION ALL
SELECT 'commune_' || direction, threshold, code_lieu_deces, NULL, position, age_moyen_deces,
       nombre_individus
FROM ({_rankings_sql("code_lieu_deces", deaths_table)})
UNION ALL
SELECT 'departement_' || direction, threshold, code_departement, NULL, position, age_moyen_deces,
       nombre_individus
FROM ({_rankings_sql("code_departement", deaths_table)})
UNION ALL
SELECT 'map_life_expectancy', NULL, code, annee, NULL, esperance, NULL
FROM ({_life_expectancy_map_sql(deaths_table, bands_table)})
UNION ALL
SELECT 'map_mean_age', threshold, code, NULL, NULL, age_moyen_deces, NULL
FROM ({_mean_age_map_sql(deaths_table)})"""


MEAN_AGE_COMMUNE = _mean_ages_sql("code_lieu_deces")
MEAN_AGE_DEPARTEMENT = _mean_ages_sql("code_departement")
COMMUNE_RANKINGS = _rankings_sql("code_lieu_deces")
DEPARTEMENT_RANKINGS = _rankings_sql("code_departement")
MAP_LIFE_EXPECTANCY = _life_expectancy_map_sql()
MAP_MEAN_AGE = _mean_age_map_sql()
MORTALITY_REPORT = _report_sql("deaths", "population_bands")

FULL_RUN = f"""
WITH {LISTINGS_CTES}, {RECORDS_CTES}, {WORKBOOK_CTES},
downloaded AS (
    SELECT code_lieu_deces, date_naissance, date_deces FROM records
    WHERE file_name IN (SELECT file_name FROM landed_files
                        UNION SELECT title FROM verdicts WHERE verdict = 'pending')
)
{_report_sql("downloaded", "workbook_bands")}"""

COMMUNE_NAMES = """
WITH votes AS (
    SELECT code_lieu_naissance AS code, upper(trim(commune_naissance, ' ')) AS nom, count(*) AS n
    FROM deaths WHERE code <> '' AND NOT starts_with(code, '99') AND nom <> '' GROUP BY ALL
)
SELECT code, nom, (sum(n) OVER place)::BIGINT AS records, count(*) OVER place AS spellings,
       n / records AS agreement
FROM votes WINDOW place AS (PARTITION BY code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, nom) = 1"""

PUBLISHABLE_MEAN_AGES = f"""
WITH communes AS (
    SELECT *, CASE WHEN count(DISTINCT date_deces) OVER (
                       PARTITION BY year(date_deces), code_lieu_deces) >= 5
                   THEN code_lieu_deces END AS commune
    FROM deaths WHERE code_lieu_deces <> '' AND date_deces - date_naissance IS NOT NULL
),
departements AS (
    SELECT *, CASE WHEN count(DISTINCT date_deces) OVER (
                       PARTITION BY year(date_deces), left(code_lieu_deces, 2), commune) >= 5
                   THEN left(code_lieu_deces, 2) END AS area
    FROM communes
),
years AS (
    SELECT *, CASE WHEN count(DISTINCT date_deces) OVER (
                       PARTITION BY year(date_deces), area, commune) >= 5
                   THEN year(date_deces)::INTEGER END AS period
    FROM departements
),
sized AS (
    SELECT *, count(*) OVER own AS records, count(DISTINCT date_deces) OVER own < 5 AS small
    FROM years WINDOW own AS (PARTITION BY period, area, commune)
),
joined AS (
    SELECT *, bool_or(small) OVER () AND dense_rank() OVER (
        ORDER BY small, records, period NULLS FIRST, area NULLS FIRST, commune NULLS FIRST
    ) = 1 AS joins_rest
    FROM sized
)
SELECT CASE WHEN NOT joins_rest THEN period END AS annee_deces,
       CASE WHEN NOT joins_rest THEN area END AS code_departement,
       CASE WHEN NOT joins_rest THEN commune END AS code_lieu_deces,
       count(*) AS nombre_individus,
       CASE WHEN count(DISTINCT date_deces) >= 5 THEN {MEAN_AGE} END AS age_moyen_deces
FROM joined GROUP BY 1, 2, 3"""

MEAN_AGE_CUBE = f"""
SELECT grouping(code_departement, annee_deces, sexe)::INTEGER AS level,
       code_departement, annee_deces, sexe, count(*) AS nombre_individus,
       {MEAN_AGE} AS age_moyen_deces
FROM (SELECT *, left(code_lieu_deces, 2) AS code_departement,
             year(date_deces)::INTEGER AS annee_deces
      FROM deaths WHERE code_lieu_deces <> '')
GROUP BY CUBE (code_departement, annee_deces, sexe) HAVING count(*) > 0"""

BIRTH_DEATH_FLOWS = f"""
WITH flows AS (
    SELECT CASE WHEN code_lieu_naissance LIKE '99%' THEN code_lieu_naissance
                ELSE nullif(left(code_lieu_naissance, 2), '') END AS birth_area,
           left(code_lieu_deces, 2) AS code_departement, count(*) AS n, {MEAN_AGE} AS mean_age
    FROM deaths WHERE code_lieu_deces <> '' GROUP BY ALL
)
SELECT birth_area, code_departement, n AS nombre_individus,
       n / sum(n) OVER (PARTITION BY birth_area) AS share_of_origin,
       n / sum(n) OVER (PARTITION BY code_departement) AS share_of_destination,
       mean_age AS age_moyen_deces
FROM flows"""
