"""Reference SQL for the models with a closed-form solution."""

from lifeledger.queries.shared_sql import AGE, DELAYS_CTES

COMMUNE_MEAN_AGE_SHRUNK = f"""
WITH ages AS (
    SELECT code_lieu_deces, left(code_lieu_deces, 2) AS area, {AGE} AS age
    FROM deaths WHERE code_lieu_deces <> '' AND {AGE} IS NOT NULL
),
centred AS (
    SELECT *, count(*) OVER commune AS n, avg(age) OVER commune AS own,
           avg(age) OVER (PARTITION BY area) AS parent
    FROM ages WINDOW commune AS (PARTITION BY code_lieu_deces)
),
variances AS (
    SELECT count(DISTINCT code_lieu_deces) AS communes,
           sum((age - own) ^ 2) / nullif(count(*) - communes, 0) AS noise,
           greatest(0, sum((own - parent) ^ 2) - noise * (communes - count(DISTINCT area)))
               / count(*) AS signal
    FROM centred
),
weighted AS (
    SELECT DISTINCT code_lieu_deces, n, own, parent,
           (SELECT coalesce(n * signal / nullif(n * signal + noise, 0), 1) FROM variances) AS weight
    FROM centred
)
SELECT code_lieu_deces, n AS dated_records, own AS age_moyen_deces, weight,
       parent + weight * (own - parent) AS shrunk_age
FROM weighted"""

SEASONAL_DEATHS_MODEL = """
WITH months AS (
    SELECT *, unnest(range(1, 13))::INTEGER AS month
    FROM (SELECT DISTINCT departement AS code_departement, annee
          FROM population_bands WHERE length(departement) = 2)
),
observed AS (
    SELECT code_departement, annee, month, count(date_deces) AS nombre_deces,
           cos(2 * pi() * month / 12) AS c, sin(2 * pi() * month / 12) AS s
    FROM months LEFT JOIN deaths ON left(code_lieu_deces, 2) = code_departement
        AND year(date_deces) = annee AND month(date_deces) = month
    GROUP BY code_departement, annee, month
),
fitted AS (
    SELECT code_departement, annee, month, nombre_deces,
           avg(nombre_deces) OVER area
           + coalesce(covar_pop(nombre_deces, annee) OVER area
                      / nullif(var_pop(annee) OVER area, 0), 0) * (annee - avg(annee) OVER area)
           + regr_slope(nombre_deces, c) OVER area * c
           + regr_slope(nombre_deces, s) OVER area * s AS expected
    FROM observed WINDOW area AS (PARTITION BY code_departement)
)
SELECT *, expected + 2 * sqrt(avg((nombre_deces - expected) ^ 2)
                              OVER (PARTITION BY code_departement)) AS upper_limit,
       nombre_deces - upper_limit > 0.000001 AS alert
FROM fitted"""

LATE_DEATHS_NOWCAST = f"""
WITH {DELAYS_CTES},
spanned AS (
    SELECT *, (SELECT max(file_year) FROM yearly) AS last_year FROM delays
    WHERE annee_deces BETWEEN (SELECT min(file_year) FROM yearly)
                          AND (SELECT max(file_year) FROM yearly)
),
steps AS (SELECT unnest(range(max(file_year) - min(file_year) + 1)) AS k FROM yearly),
factors AS (
    SELECT k, sum(nombre_deces) FILTER (delay_years <= k + 1)
              / sum(nombre_deces) FILTER (delay_years <= k) AS factor
    FROM steps JOIN spanned ON annee_deces + k + 1 <= last_year GROUP BY k
),
completed AS (
    SELECT code_departement, annee_deces, sum(nombre_deces)::BIGINT AS reported,
           (SELECT coalesce(product(factor), 1) FROM factors WHERE k >= last_year - annee_deces)
               AS completion
    FROM spanned GROUP BY code_departement, annee_deces, last_year
)
SELECT *, reported * completion AS expected_final FROM completed"""
