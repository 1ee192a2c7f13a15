"""Common table expressions (CTEs) shared by the SQL query definitions."""

ALL_RECORDS_CTES = """
fields AS (
    SELECT line_id, file_name, published_at, value,
           trim(substr(value, 1, 80), ' ') AS nom_prenom,
           substr(value, 81, 1) AS sex_text,
           trim(substr(value, 82, 8), ' ') AS birth_text,
           trim(substr(value, 90, 5), ' ') AS code_lieu_naissance,
           trim(substr(value, 95, 30), ' ') AS commune_naissance,
           trim(substr(value, 125, 30), ' ') AS pays_ou_lieu_naissance,
           trim(substr(value, 155, 8), ' ') AS death_text,
           trim(substr(value, 163, 5), ' ') AS code_lieu_deces,
           trim(substr(value, 168, 9), ' ') AS num_acte_deces
    FROM death_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(sex_text, '[0-9]') THEN sex_text::INTEGER END AS sexe,
           CASE WHEN regexp_full_match(birth_text, '[0-9]{8}') AND birth_text >= '0001'
                THEN try_strptime(birth_text, '%Y%m%d')::DATE END AS real_birth,
           CASE WHEN regexp_full_match(death_text, '[0-9]{8}') AND death_text >= '0001'
                THEN try_strptime(death_text, '%Y%m%d')::DATE END AS real_death
    FROM fields
),
all_records AS (
    SELECT *,
           CASE WHEN NOT contains(birth_text, '0000') THEN real_birth END AS date_naissance,
           CASE WHEN NOT contains(death_text, '0000') THEN real_death END AS date_deces
    FROM typed
)"""

RECORDS_CTES = f"""{ALL_RECORDS_CTES},
records AS (SELECT * FROM all_records WHERE ends_with(file_name, '.txt'))"""

RECORD_COLUMNS = """nom_prenom, sexe, date_naissance, code_lieu_naissance, commune_naissance,
    pays_ou_lieu_naissance, date_deces, code_lieu_deces, num_acte_deces"""

HAS_CERTIFICATE = """coalesce(
    code_lieu_deces <> '' AND date_deces IS NOT NULL AND num_acte_deces NOT IN ('', '0'), false)"""

AGE = "(date_deces - date_naissance) / 365"

MEAN_AGE = """sum(date_deces - date_naissance)::DOUBLE
    / (365 * count(date_deces - date_naissance))"""

ROUNDED_AGE = """round((
    12 * (year(date_deces) - year(date_naissance)) + month(date_deces) - month(date_naissance)
    + CASE WHEN date_deces = last_day(date_deces) AND date_naissance = last_day(date_naissance)
           THEN 0 ELSE (day(date_deces) - day(date_naissance)) / 31 END
) / 12)::INTEGER"""

LISTINGS_CTES = """
readable AS (
    SELECT crawl_id, page, fetched_at, json_extract(document, '$.data[*]') AS resources
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
          FROM catalog_pages)
    WHERE json_type(document, '$.data') = 'ARRAY'
),
elements AS (
    SELECT crawl_id, page, fetched_at,
           generate_subscripts(resources, 1)::INTEGER AS position, unnest(resources) AS resource
    FROM readable p
    WHERE NOT EXISTS (SELECT 1 FROM readable e
                      WHERE e.crawl_id = p.crawl_id AND e.page < p.page AND len(e.resources) = 0)
),
listings AS (
    SELECT crawl_id, page, fetched_at, position, resource ->> 'format' AS format,
           resource ->> 'title' AS title, resource ->> 'url' AS url
    FROM elements
),
verdicts AS (
    SELECT *, CASE WHEN format IS DISTINCT FROM 'txt' THEN 'other_format'
                   WHEN title IS NULL OR NOT contains(title, 'deces-') THEN 'other_title'
                   WHEN contains(lower(title), 'm') THEN 'monthly'
                   WHEN contains(lower(title), 't4') THEN 'fourth_quarter'
                   WHEN title IN (SELECT file_name FROM landed_files) THEN 'present'
                   ELSE 'pending' END AS verdict
    FROM listings
)"""

WORKBOOK_CTES = r"""
cell_texts AS (
    SELECT try_cast(sheet_name AS INTEGER) AS annee, row_no, generate_subscripts(cells, 1) AS col,
           regexp_replace(unnest(cells), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cell
    FROM population_sheets WHERE regexp_full_match(sheet_name, '[0-9]{4}')
),
sheet_cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '[0-9]+(\.[0-9]+)?')
                   THEN split_part(cell, '.', 1)::INTEGER END AS number
    FROM cell_texts
),
header_forms AS (
    SELECT annee, col, cell,
           len(regexp_extract_all(cell, '[0-9]+ à [0-9]+ ans')) = 1 AS closed,
           len(regexp_extract_all(cell, '[0-9]+ ans et plus')) = 1 AS open_ended
    FROM sheet_cells WHERE row_no = 4
),
band_headers AS (
    SELECT annee, col,
           CASE WHEN closed THEN regexp_extract(cell, '([0-9]+) à [0-9]+ ans', 1)
                ELSE regexp_extract(cell, '([0-9]+) ans et plus', 1) END::INTEGER AS age_de,
           CASE WHEN closed THEN regexp_extract(cell, '[0-9]+ à ([0-9]+) ans', 1)::INTEGER
                END AS age_jusqua
    FROM header_forms WHERE closed OR open_ended
),
block_starts AS (
    SELECT DISTINCT annee, 0 AS sexe, 3 AS start FROM sheet_cells
    UNION ALL
    SELECT annee, CASE cell WHEN 'Hommes' THEN 1 ELSE 2 END, min(col)
    FROM sheet_cells WHERE row_no = 3 AND cell IN ('Hommes', 'Femmes') GROUP BY annee, cell
),
block_columns AS (
    SELECT annee, sexe, col, age_de, age_jusqua
    FROM block_starts JOIN band_headers USING (annee) WHERE col >= start
    QUALIFY row_number() OVER (PARTITION BY annee, sexe ORDER BY col) = col - start + 1
),
sheet_rows AS (
    SELECT annee, row_no, cell AS departement FROM sheet_cells WHERE row_no > 4 AND col = 1
),
block_cells AS (
    SELECT annee, row_no, col, sexe, departement, age_de, age_jusqua, number,
           coalesce(number, 0) AS population
    FROM sheet_rows JOIN block_columns USING (annee)
    LEFT JOIN sheet_cells USING (annee, row_no, col)
),
loaded_cells AS (SELECT * FROM block_cells WHERE regexp_full_match(departement, '[0-9]+')),
workbook_bands AS (SELECT * FROM loaded_cells WHERE sexe = 0)"""

DELAYS_CTES = f"""{ALL_RECORDS_CTES},
yearly AS (
    SELECT *, try_cast(substr(file_name, 7, 4) AS INTEGER) AS file_year
    FROM all_records WHERE regexp_full_match(file_name, 'deces-[0-9]{{4}}[.]txt')
),
registered AS (
    SELECT code_lieu_deces, date_deces, min(file_year) AS file_year
    FROM yearly WHERE date_deces IS NOT NULL AND code_lieu_deces <> ''
    GROUP BY nom_prenom, date_naissance, date_deces, code_lieu_deces
),
delays AS (
    SELECT left(code_lieu_deces, 2) AS code_departement, year(date_deces)::INTEGER AS annee_deces,
           greatest(file_year - year(date_deces), 0)::INTEGER AS delay_years,
           count(*) AS nombre_deces
    FROM registered GROUP BY ALL
)"""


def survival_ctes(
    deaths_table: str = "deaths",
    bands_table: str = "population_bands",
    code_length: str = "2",
) -> str:
    """Build the `counts`, `single_ages` and `survival` CTEs from the given tables."""
    return f"""
counts AS (
    SELECT left(code_lieu_deces, {code_length}) AS code_departement,
           year(date_deces)::INTEGER AS annee, {ROUNDED_AGE} AS age,
           count(*)::INTEGER AS nombre_deces
    FROM {deaths_table} WHERE code_lieu_deces <> '' GROUP BY ALL
),
single_ages AS (
    SELECT annee, departement AS code_departement, age::INTEGER AS age,
           sum(population // (coalesce(age_jusqua, age_de) - age_de + 1))::INTEGER AS population
    FROM (SELECT *, unnest(range(age_de, coalesce(age_jusqua, age_de) + 1)) AS age FROM {bands_table})
    GROUP BY ALL
),
survival AS (
    SELECT code_departement, annee, age, nombre_deces, population,
           CASE WHEN population = 0 THEN 0 ELSE (population - nombre_deces) / population END AS pi
    FROM counts JOIN single_ages USING (code_departement, annee, age)
)"""


def expectancy_from_survival_sql(
    survival_table: str = "survival", first_age: int = 1
) -> str:
    """Build a query for `esperance` per department and year from survival probabilities."""
    return f"""
SELECT code_departement, annee, sum(alive ORDER BY age)::FLOAT AS esperance
FROM (
    SELECT code_departement, annee, age,
           (age >= {first_age})::INTEGER
           * product(CASE WHEN age >= {first_age} THEN coalesce(pi, 1) ELSE 1 END)
               OVER (PARTITION BY code_departement, annee ORDER BY age) AS alive
    FROM (SELECT code_departement, annee, unnest(range(max(age) + 1)) AS age
          FROM {survival_table} GROUP BY code_departement, annee)
    LEFT JOIN {survival_table} USING (code_departement, annee, age)
)
GROUP BY ALL"""


def life_expectancy_sql(
    deaths_table: str = "deaths",
    bands_table: str = "population_bands",
    code_length: str = "2",
) -> str:
    """Build the complete life expectancy query from the given tables."""
    return f"WITH {survival_ctes(deaths_table, bands_table, code_length)} {expectancy_from_survival_sql()}"


SURVIVAL_CTES = survival_ctes()

NATIONAL_CTES = f"""{SURVIVAL_CTES},
cells AS (
    SELECT code_departement, annee, age, population, coalesce(nombre_deces, 0) AS nombre_deces
    FROM single_ages LEFT JOIN counts USING (code_departement, annee, age)
    WHERE length(code_departement) = 2
),
national_sums AS (
    SELECT annee, age, sum(nombre_deces)::BIGINT AS nombre_deces,
           sum(population)::BIGINT AS population
    FROM cells GROUP BY ALL
),
nationwide AS (
    SELECT *, CASE WHEN population <= nombre_deces THEN 0
                   ELSE (population - nombre_deces) / population END AS pi
    FROM national_sums
)"""
