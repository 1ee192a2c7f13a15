"""Reference SQL for the life table queries."""

from lifeledger.queries.shared_sql import (
    AGE,
    NATIONAL_CTES,
    ROUNDED_AGE,
    SURVIVAL_CTES,
    WORKBOOK_CTES,
    expectancy_from_survival_sql,
    life_expectancy_sql,
)

DEATH_AGES = f"""
SELECT code_lieu_deces, date_naissance, date_deces, left(code_lieu_deces, 2) AS code_departement,
       year(date_deces)::INTEGER AS annee_deces, {ROUNDED_AGE} AS age_rounded,
       {AGE} AS age_fractional
FROM deaths"""

DEATH_COUNTS = f"""
WITH {SURVIVAL_CTES}
SELECT code_departement, annee AS annee_deces, age AS age_deces, nombre_deces FROM counts"""

POPULATION_SINGLE_AGES = f"WITH {SURVIVAL_CTES} SELECT * FROM single_ages"

SURVIVAL_PROBABILITIES = f"WITH {SURVIVAL_CTES} SELECT * FROM survival"

SURVIVAL_LISTS = f"""
WITH {SURVIVAL_CTES},
observed AS (
    SELECT code_departement, annee, max(age) AS max_age, list(age ORDER BY age) AS ages,
           list(pi ORDER BY age) AS chances
    FROM survival GROUP BY ALL
)
SELECT code_departement, annee, max_age, ages,
       [coalesce(chances[list_position(ages, a)], 1) FOR a IN range(1, max_age + 1)] AS pis
FROM observed"""

LIFE_EXPECTANCY = life_expectancy_sql()

LIFE_EXPECTANCY_OPTIONS = f"""
WITH {SURVIVAL_CTES},
floored AS (SELECT * REPLACE (greatest(pi, 0) AS pi) FROM survival),
variants AS (
    SELECT false AS include_age_zero, false AS clamped, * FROM ({expectancy_from_survival_sql("survival", 1)})
    UNION ALL SELECT true, false, * FROM ({expectancy_from_survival_sql("survival", 0)})
    UNION ALL SELECT false, true, * FROM ({expectancy_from_survival_sql("floored", 1)})
    UNION ALL SELECT true, true, * FROM ({expectancy_from_survival_sql("floored", 0)})
)
SELECT code_departement, annee, include_age_zero, clamped, esperance FROM variants"""

_TERRITORY_LENGTH = (
    "CASE WHEN left(code_lieu_deces, 2) IN ('97', '98') THEN 3 ELSE 2 END"
)

LIFE_EXPECTANCY_ALL_TERRITORIES = f"""
WITH {WORKBOOK_CTES},
all_bands AS (
    SELECT * FROM block_cells WHERE sexe = 0 AND regexp_full_match(departement, '[0-9]+|2A|2B')
)
SELECT * FROM ({life_expectancy_sql("deaths", "all_bands", _TERRITORY_LENGTH)})"""

LIFE_EXPECTANCY_BY_SEX = f"""
WITH {WORKBOOK_CTES},
men AS (SELECT * FROM deaths WHERE sexe = 1),
women AS (SELECT * FROM deaths WHERE sexe = 2),
male_bands AS (SELECT * FROM loaded_cells WHERE sexe = 1),
female_bands AS (SELECT * FROM loaded_cells WHERE sexe = 2)
SELECT code_departement, annee, m.esperance AS esperance_hommes, f.esperance AS esperance_femmes
FROM ({life_expectancy_sql("men", "male_bands")}) m
FULL JOIN ({life_expectancy_sql("women", "female_bands")}) f USING (code_departement, annee)"""

LIFE_EXPECTANCY_POOLED = f"""
WITH {SURVIVAL_CTES},
spans AS (
    SELECT code_departement, e.annee, s.annee AS pooled_year
    FROM (SELECT DISTINCT code_departement, annee FROM single_ages) e
    JOIN (SELECT DISTINCT code_departement, annee FROM single_ages) s USING (code_departement)
    WHERE s.annee BETWEEN e.annee - 4 AND e.annee
),
yearly_cells AS (
    SELECT code_departement, annee AS pooled_year, age, population, nombre_deces
    FROM single_ages LEFT JOIN counts USING (code_departement, annee, age)
),
pooled AS (
    SELECT code_departement, annee, age, sum(nombre_deces) AS d, sum(population) AS p,
           CASE WHEN p = 0 THEN 0 ELSE (p - d) / p END AS pi
    FROM spans JOIN yearly_cells USING (code_departement, pooled_year)
    GROUP BY code_departement, annee, age HAVING d > 0
)
SELECT code_departement, annee, years_pooled, nombre_deces, esperance
FROM ({expectancy_from_survival_sql("pooled")})
JOIN (SELECT code_departement, annee, count(*)::INTEGER AS years_pooled FROM spans GROUP BY ALL)
    USING (code_departement, annee)
JOIN (SELECT code_departement, annee, sum(d)::BIGINT AS nombre_deces FROM pooled GROUP BY ALL)
    USING (code_departement, annee)"""

LIFE_EXPECTANCY_RANKING = f"""
WITH places AS (
    SELECT *, rank() OVER (PARTITION BY annee ORDER BY esperance DESC)::INTEGER AS position,
           count(*) OVER (PARTITION BY annee)::INTEGER AS ranked,
           median(esperance::DOUBLE) OVER (PARTITION BY annee) AS year_median
    FROM ({LIFE_EXPECTANCY})
)
SELECT p.*, b.position AS previous_position, b.position - p.position AS places_gained
FROM places p
LEFT JOIN places b ON b.code_departement = p.code_departement AND b.annee = p.annee - 1"""

NATIONAL_LIFE_TABLE = f"""
WITH {NATIONAL_CTES},
onwards AS (
    SELECT s.annee, s.age, product(t.pi) OVER (PARTITION BY s.annee, s.age ORDER BY t.age) AS alive
    FROM nationwide s JOIN nationwide t ON t.annee = s.annee AND t.age >= s.age
)
SELECT annee, age, nombre_deces, population, pi,
       product(pi) OVER (PARTITION BY annee ORDER BY age) AS survivors, remaining_years
FROM nationwide
JOIN (SELECT annee, age, sum(alive) AS remaining_years FROM onwards GROUP BY ALL)
    USING (annee, age)"""

LIFE_EXPECTANCY_CHANGE_BY_AGE = f"""
WITH {NATIONAL_CTES},
paired AS (
    SELECT n.annee, n.age, o.pi AS pi_old, n.pi AS pi_new
    FROM nationwide n JOIN nationwide o ON o.annee = n.annee - 1 AND o.age = n.age
),
onwards AS (
    SELECT s.annee, s.age,
           product(t.pi_old) OVER (PARTITION BY s.annee, s.age ORDER BY t.age) AS alive
    FROM paired s JOIN paired t ON t.annee = s.annee AND t.age > s.age
)
SELECT *,
       coalesce((SELECT product(y.pi_new) FROM paired y
                 WHERE y.annee = p.annee AND y.age < p.age), 1)
       * (pi_new - pi_old)
       * (1 + coalesce((SELECT sum(alive) FROM onwards o
                        WHERE o.annee = p.annee AND o.age = p.age), 0)) AS contribution
FROM paired p"""

STANDARDIZED_DEATH_RATES = f"""
WITH {SURVIVAL_CTES},
band_deaths AS (
    SELECT departement, annee, age_de, population AS p,
           (SELECT coalesce(sum(nombre_deces), 0) FROM counts c
            WHERE c.code_departement = b.departement AND c.annee = b.annee
              AND c.age >= b.age_de AND (b.age_jusqua IS NULL OR c.age <= b.age_jusqua)) AS d
    FROM population_bands b WHERE length(departement) = 2 AND population > 0
),
standard AS (SELECT annee, age_de, sum(d) AS all_d, sum(p) AS all_p FROM band_deaths GROUP BY ALL)
SELECT departement AS code_departement, annee, sum(d)::BIGINT AS nombre_deces,
       sum(p)::BIGINT AS population, 1000 * sum(d) / sum(p) AS crude_rate,
       1000 * sum(all_p * d / p) / sum(all_p) AS standardized_rate,
       sum(p * all_d / all_p) AS expected_deaths,
       sum(d) / nullif(expected_deaths, 0) AS mortality_ratio
FROM band_deaths JOIN standard USING (annee, age_de) GROUP BY departement, annee"""

PREMATURE_MORTALITY = f"""
WITH {NATIONAL_CTES},
sums AS (
    SELECT code_departement, annee, sum(population)::BIGINT AS population,
           sum(nombre_deces)::BIGINT AS nombre_deces,
           sum(nombre_deces * (65 - age))::BIGINT AS years_lost
    FROM cells WHERE age < 65 GROUP BY ALL
)
SELECT *, 1000 * nombre_deces / nullif(population, 0) AS death_rate,
       1000 * years_lost / nullif(population, 0) AS years_lost_rate
FROM sums"""

COHORT_SURVIVAL = """
WITH lives AS (
    SELECT year(date_naissance)::INTEGER AS annee_naissance, sexe,
           (year(date_deces) - year(date_naissance)
            - (strftime(date_deces, '%m%d') < strftime(date_naissance, '%m%d'))::INTEGER
           )::INTEGER AS age
    FROM deaths WHERE sexe IN (1, 2) AND date_deces >= date_naissance
)
SELECT annee_naissance, sexe, a.age, count(*) FILTER (l.age = a.age) AS nombre_deces,
       count(*) AS reached_age, count(*) FILTER (l.age > a.age) / count(*) AS pi,
       avg(l.age) - a.age + 0.5 AS remaining_years
FROM (SELECT DISTINCT * FROM lives) a JOIN lives l USING (annee_naissance, sexe)
WHERE l.age >= a.age GROUP BY annee_naissance, sexe, a.age"""

WEEKLY_EXCESS_DEATHS = """
WITH weeks AS (
    SELECT left(code_lieu_deces, 2) AS code_departement, isoyear(date_deces)::INTEGER AS iso_year,
           weekofyear(date_deces)::INTEGER AS iso_week, count(*) AS nombre_deces
    FROM deaths WHERE code_lieu_deces <> '' AND date_deces IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN iso_year >= 1975 THEN (
               SELECT coalesce(sum(b.nombre_deces), 0) / 5 FROM weeks b
               WHERE b.code_departement = w.code_departement AND b.iso_week = least(w.iso_week, 52)
                 AND b.iso_year BETWEEN w.iso_year - 5 AND w.iso_year - 1) END AS baseline
    FROM weeks w
)
SELECT *, nombre_deces - baseline AS excess FROM compared"""

NET_MIGRATION = """
WITH cohorts AS (
    SELECT a.departement AS code_departement, a.annee, a.age_de,
           a.population AS population_start, b.population AS population_end,
           count(date_deces) AS nombre_deces
    FROM population_bands a
    JOIN population_bands b
      ON b.departement = a.departement AND b.annee = a.annee + 5
     AND b.age_de = a.age_de + 5 AND b.age_jusqua = a.age_jusqua + 5
    LEFT JOIN (
        SELECT * FROM deaths JOIN (SELECT DISTINCT departement AS area FROM population_bands)
                   ON starts_with(code_lieu_deces, area)
    ) ON area = a.departement AND year(date_deces) BETWEEN a.annee AND a.annee + 4
     AND year(date_naissance) BETWEEN a.annee - a.age_jusqua - 1 AND a.annee - a.age_de - 1
    WHERE a.population > 0 AND b.population > 0
    GROUP BY ALL
)
SELECT *, nombre_deces + population_end - population_start AS net_migration,
       1000 * net_migration / (2.5::DOUBLE * (population_start::BIGINT + population_end))
           AS yearly_rate
FROM cohorts"""
