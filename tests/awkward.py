"""A small register full of edge cases. All data, including corrupt records, is synthetic.

Values are sampled from short lists so that duplicates, ties and key collisions are frequent.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.samples import (
    NOON,
    make_death_row,
    line,
    format_death_line,
    make_page_body,
    make_square_outline,
    write_register,
)

NAMES = [
    *(
        "DUVAL*ANNE/",
        "duval*anne/",
        "DUVAL*ANNA/",
        "DUVALL*ANE/",
        "DUVAL*ANNE /",
        "ÉMERY*ZOÉ/",
    ),
    *(
        "émery*zoé/",
        "EMERY*ZOE/",
        "𠮷DA*LÉO/",
        "ODA*LÉO/",
        'O"NEIL\\*JO\x1a/',
        " ROY *LUC MARC/",
    ),
    *("NO STAR", "*SOLO/", "A", "AB", "B", "X" * 80, "", None),
]
BIRTH_DATES = [
    *(
        "1950-01-15",
        "1950-01-16",
        "1949-08-31",
        "1948-02-29",
        "2000-03-15",
        "2000-10-15",
    ),
    *(
        "2015-06-30",
        "2016-01-31",
        "2017-07-15",
        "2018-12-31",
        "2019-11-02",
        "2020-01-15",
    ),
    *("1582-10-10", "1066-10-14", "2090-01-01", None),
]
DEATH_DATES = [
    *(
        "2020-07-15",
        "2020-02-29",
        "2020-12-31",
        "2021-01-03",
        "2019-02-28",
        "2019-12-26",
    ),
    *("2018-07-15", "2015-12-31", "2000-05-05", "1972-01-01", "2120-07-15", None),
]
PLACE_CODES = [
    *(
        "01001",
        "01001",
        "01001",
        "01002",
        "02001",
        "02001",
        "03001",
        "2A004",
        "2a004",
        "97105",
    ),
    *("98701", "99134", "\t1001", "1", "00000", "", None),
]
CERTIFICATE_NUMBERS = ["1", "2", "3", "01", "0", "", None]
BAD_DATES = [
    "19450000",
    "19450012",
    "19450100",
    "19450230",
    "00001231",
    "1945",
    "1945 101",
    "",
]
FILE_NAMES = [
    *(
        "deces-2018.txt",
        "deces-2019.txt",
        "deces-2021.txt",
        "deces-2020-m03.txt",
        "notice.txt",
    ),
    *(
        "deces-2020.TXT",
        "deces-2020.txt.tmp",
        "deces-é 1+1=2.txt",
        "deces-[a]*:100%41.txt",
    ),
    *("_deces-hidden.txt", ".txt", "part-1.txt"),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>pause</html>",
        '{"message": "busy"}',
        '{"data": null}',
        '{"data": {}}',
    ),
    *(
        '{"data": [], "page": 1, "',
        '{"data": []} trailing',
        '[{"data": []}]',
        "{'data': []}",
    ),
]
EDGE_CASE_RESOURCES = [
    {},
    {"title": None, "format": "txt", "url": "u"},
    {"title": "deces-2021.txt", "format": "TXT", "url": "upper"},
    {"title": "deces-2021.txt", "format": "txt"},
    {"title": "deces-2018.txt", "format": "txt", "url": "https://files.invalid/anew"},
    {"title": "deces-2019.txt", "url": "https://files.invalid/formatless"},
]
CELLS = [
    "7",
    "12",
    "40",
    "0",
    "2",
    " 9 ",
    " 15\t",
    "12.6",
    "1 234",
    "..",
    "-3",
    "",
    None,
]
HEADERS = {
    "2018": [
        "0 à 2 ans",
        " 3 à 4 ans (p)",
        "70 ans et plus",
        "Total",
        "0 à 4 ans",
        "Total",
    ],
    "2019": [
        "0 à 4 ans",
        "0 à 2 ans",
        "9 à 5 ans",
        "65-69 ans",
        "0 à 3 ans",
        "69 ans et plus",
    ],
    "2020": [
        "0 à 0 ans",
        "1 à 5 ans",
        "69 à 72 ans",
        " Total ",
        "0 à 1 ans et 2 à 3 ans",
        None,
    ],
    "2021": ["Total", "0 à 4 ans"],
    "À savoir": ["0 à 4 ans"],
    "20190": ["0 à 4 ans"],
}
AGE_BANDS = [(0, 0), (1, 3), (4, None), (18, 22), (68, 70), (71, None)]
DEPARTMENT_CODES = [
    "01",
    "01",
    " 02 ",
    "3",
    "2A",
    "2B ",
    "971",
    "987",
    "Total",
    "",
    None,
]


def write_edge_case_register(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    return write_register(
        folder,
        deaths=[_random_death_record(rng) for _ in range(1500)]
        + [make_death_row()] * 40
        + [(None,) * 9] * 2,
        death_lines=_lines(rng),
        catalog_pages=_random_catalog_pages(rng),
        landed_files=[
            (name, NOON) for name in ("deces-2018.txt", "DECES-2019.TXT", "empty.txt")
        ],
        population_sheets=_random_sheet_rows(rng),
        population_bands=_bands(rng),
        departement_outlines=[
            make_square_outline("01", 0),
            make_square_outline("02", 1),
            make_square_outline("04", 2),
            make_square_outline("2A", 9),
        ],
    )


def _random_death_record(rng: random.Random) -> tuple:
    column_choices = (
        NAMES,
        BIRTH_DATES,
        DEATH_DATES,
        PLACE_CODES,
        CERTIFICATE_NUMBERS,
        [1, 1, 2, 2, 0, None],
        PLACE_CODES,
        ["É", "", None],
    )
    return make_death_row(*map(rng.choice, column_choices))


def _lines(rng: random.Random) -> list[tuple]:
    lines = [format_death_line(_random_death_record(rng)) for _ in range(500)]
    lines += [line(born=text) for text in BAD_DATES] + [
        line(died=text) for text in BAD_DATES
    ]
    lines += ["", "   ", "\t", "junk", line()[:100], line()[:166], line() + "é" * 3000]
    lines += [" " + line(), line(sexe="X"), line(sexe="٢"), line(born="١٩٤٠٠٣٠٥")]
    lines += rng.choices(lines, k=150)
    line_ids = rng.sample(range(-50, 10_000), len(lines))
    timestamps = [datetime(year, 8, 19, 23, 59) for year in (2019, 2021, 2021, 2024)]
    return [
        (i, rng.choice(FILE_NAMES), rng.choice(timestamps), v)
        for i, v in zip(line_ids, lines)
    ]


def _random_catalog_pages(rng: random.Random) -> list[tuple]:
    resources = [
        *FILE_NAMES,
        *EDGE_CASE_RESOURCES,
        "deces-2020-T4.txt",
        "deces-void.txt",
        "../deces-up.txt",
    ]
    bodies = [make_page_body(*rng.sample(resources, 4)) for _ in range(40)]
    bodies += MALFORMED_BODIES + [make_page_body()] * 4
    pages = [
        (
            rng.randrange(6),
            rng.randint(1, 6),
            NOON + timedelta(hours=rng.randint(-2, 30)),
            body,
        )
        for body in bodies
    ]
    return pages + pages[:5]


def _random_sheet_rows(rng: random.Random) -> list[tuple]:
    rows = [("2017", 5, ["01", "No header", "5"])]
    for sheet, headers in HEADERS.items():
        labels = [None, None, "Ensemble", " Hommes", None, None, "Femmes", "Hommes"]
        rows += [(sheet, 0, ["01"]), (sheet, 3, labels[: rng.choice([4, 8, 8])])]
        rows += [(sheet, 4, [None, None, *headers]), (sheet, 5, [])]
        for row_no, code in enumerate(DEPARTMENT_CODES, start=6):
            cells = rng.choices(CELLS, k=rng.choice([1, 6, 6, 6, 8]))
            rows.append((sheet, row_no, [code, "Name", *cells]))
    return rows


def _bands(rng: random.Random) -> list[tuple]:
    return [
        (year, code, min_age, max_age, rng.choice([0, 2, 7, 40, 300, 2**31 - 1]))
        for year in (2015, 2018, 2019, 2020, 2021)
        for code in rng.sample(["01", "02", "03", "04", "971"], 4)
        for min_age, max_age in rng.sample(AGE_BANDS, 5)
    ]
