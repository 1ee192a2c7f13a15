"""Tests for duplicates, near-duplicates and correction chains, checked against brute force."""

import random

import pytest

from lifeledger import schemas
from lifeledger.operators.components import connected_components
from lifeledger.operators.merging import deduplicate
from lifeledger.operators.person_clusters import cluster_lines
from lifeledger.sources.tables import Register
from tests.samples import (
    make_death_row,
    make_table_df,
    line,
    make_line_rows,
    collect_sorted_rows,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def mistyped(name: str, rng: random.Random) -> str:
    pos = rng.randrange(len(name) + 1)
    return (
        name[:pos] + rng.choice(["", "A", "B", "𠮷"]) + name[pos + rng.randint(0, 1) :]
    )


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    chain_edges = zip(nodes[:120], nodes[1:121])
    star_edges = [(nodes[121], node) for node in nodes[122:200]]
    edges = [
        *chain_edges,
        *star_edges,
        *(rng.sample(nodes[200:], 2) for _ in range(120)),
        (nodes[0], nodes[0]),
    ]

    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    edge_rows = [(src, dst, i) for i, (src, dst) in enumerate(edges)]
    edges_df = spark.createDataFrame(edge_rows, "one long, other long, locality int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_sorted_rows(connected_components(edges_df, edges_per_task=100))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_correction_chain_is_clustered_transitively(spark):
    chain = [
        line(f"NAME{step // 2}*A/", number=str((step + 1) // 2 + 1))
        for step in range(40)
    ]
    unmatched_lines = [
        "",
        "",
        line("OTHER*B/", number="0"),
        line("THIRD*C/", number="0"),
    ]
    lines_df = make_table_df(
        spark,
        "death_lines",
        make_line_rows({"deces-2020.txt": [*unmatched_lines, *reversed(chain)]}),
    )
    singletons = [(line_id, line_id, 1) for line_id in range(1, 5)]
    assert collect_sorted_rows(cluster_lines(lines_df)) == singletons + [
        (line_id, 5, 40) for line_id in range(5, 45)
    ]


def test_deduplicate_keeps_most_complete_record(spark):
    records = [
        make_death_row(town=""),
        make_death_row("duval*anne/"),
        make_death_row(number=None),
        make_death_row(born=None),
    ]
    deduplicated = collect_sorted_rows(
        deduplicate(make_table_df(spark, "deaths", records))
    )
    assert deduplicated == [(*records[3], 1), (*records[1], 3)]


def test_deduplicate_is_idempotent(spark, awkward_register):
    deaths_df = Register(spark, str(awkward_register)).deaths
    first_pass_df = deduplicate(deaths_df)
    assert sum(row.copies for row in first_pass_df.collect()) == deaths_df.count()
    second_pass_df = deduplicate(
        first_pass_df.select(*schemas.DEATHS.names).repartition(5)
    )
    assert collect_sorted_rows(second_pass_df) == [
        (*row[:-1], 1) for row in collect_sorted_rows(first_pass_df)
    ]
