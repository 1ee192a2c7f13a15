import math
import random
import re
from collections import Counter, defaultdict

import pytest

from lifeledger.llm import queries
from lifeledger.llm.line_dedup import (
    TemplateRules,
    drop_template_lines,
    strip_template_lines,
)
from tests.llm import corpus

NUMBER, WILDCARD = "number", "wildcard"


def split_lines(text: str | None) -> list[bytes]:
    return re.findall(b"[^\n]*\n|[^\n]+", (text or "").encode())


def brute_force_line_dedup(rows: list[tuple], rules: TemplateRules) -> Counter:
    def get_token_keys(line: bytes) -> list[tuple]:
        tokens = [
            NUMBER if re.search(b"[0-9]", token) else token for token in line.split()
        ]
        return [
            (len(tokens), *tokens[: rules.depth], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    docs_by_key = defaultdict(set)
    for row in rows:
        for key in (
            key for line in split_lines(row[1]) for key in get_token_keys(line)
        ):
            docs_by_key[key].add(row)

    def extract_template(line: bytes) -> tuple:
        doc_counts = [len(docs_by_key[key]) for key in get_token_keys(line)]
        support = [count * (count >= rules.min_documents) for count in doc_counts]
        top_support = sorted(support, reverse=True)[
            : max(4, math.ceil(rules.fixed_share * len(doc_counts)))
        ]
        tokens = [
            key[-1] if 2 * s >= top_support[-1] else WILDCARD
            for key, s in zip(get_token_keys(line), support)
        ]
        is_mostly_variable = 2 * sum(isinstance(token, str) for token in tokens) > len(
            tokens
        )
        return tuple(line.split() if is_mostly_variable else tokens)

    for row in rows:
        for line in filter(bytes.split, split_lines(row[1])):
            docs_by_key[extract_template(line)].add(row)
            docs_by_key[tuple(line.split())].add(row)

    def is_duplicate(pattern: tuple, doc_id: int | None) -> bool:
        matching_docs = docs_by_key[pattern]
        fixed_lengths = [len(token) for token in pattern if isinstance(token, bytes)]
        is_long = sum(fixed_lengths) >= (
            16 if len(fixed_lengths) >= 3 and WILDCARD not in pattern else 32
        )
        min_documents = 2 if is_long else rules.min_documents
        first_doc_id = min(
            (row[0] for row in matching_docs if row[0] is not None), default="nobody"
        )
        return len(matching_docs) >= min_documents and not (
            rules.keep_first and doc_id == first_doc_id
        )

    def should_drop(line: bytes, doc_id: int | None) -> bool:
        return is_duplicate(extract_template(line), doc_id) or is_duplicate(
            tuple(line.split()), doc_id
        )

    results = Counter()
    for doc_id, text in rows:
        lines = split_lines(text)
        retained_lines = [line for line in lines if not should_drop(line, doc_id)]
        n_lines = sum(bool(line.split()) for line in lines)
        results[
            doc_id,
            text and b"".join(retained_lines).decode(),
            n_lines,
            len(lines) - len(retained_lines),
        ] += 1
    return results


def outcome(df) -> Counter:
    return corpus.count_rows(df, "doc_id", "text", "n_lines", "n_dropped")


def test_drops_templates_with_variable_fields_and_keeps_content(spark):
    rng, rows, expected = random.Random(4), [], {}
    for doc_id in range(40):
        username, word = corpus.words(rng, 2)
        content = [
            f"It was {corpus.random_text(rng, 8)}\n",
            f"{doc_id} {doc_id * 7} {doc_id * 13} total\n",
            "\n",
            f"He said {word}\n",
        ]
        boilerplate = [
            f"Page {doc_id} of 40\n",
            f"Posted by {username} in the general forum\r\n",
            f"2020-01-{doc_id} Session opened for user {username} by the gateway\n",
            "All rights reserved.",
        ]
        rows.append((doc_id, "".join(map("".join, zip(content, boilerplate)))))
        expected[doc_id] = "".join(content)
    expected[0] = rows[0][1]
    result_df = drop_template_lines(corpus.documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_min_document_frequency_is_two_for_long_lines_and_ten_for_short_lines(spark):
    # The notices are synthetic.
    rng, rows, expected = random.Random(6), [], {}
    for num_docs in range(2, 11):
        name = "abcdefghijk"[num_docs]
        passage = corpus.random_text(rng, 60)
        short_line = f"Yes, {name} did.\n"
        for occurrence in range(num_docs):
            doc_id = len(rows)
            unique_line = f"{corpus.random_text(rng, 30)}\n"
            long_lines = [
                passage,
                f"{name} rights reserved.",
                f"{name} edition printed on 2020-01-{doc_id} for the archive",
                f"{name} 2020-01-01T00:00:00 to 2020-12-31T23:59:59",
                f"{name}の無断転載を固く禁じます。",
            ]
            rows.append((doc_id, unique_line + short_line + "\n".join(long_lines)))
            expected[doc_id] = (
                unique_line + short_line * (num_docs < 10)
                if occurrence
                else rows[-1][1]
            )
    result_df = drop_template_lines(corpus.documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    rows = [
        (1, "twice\n" * 9),
        (2, "twice"),
        (2, "twice"),
        *((n, "thrice") for n in (3, 4, 5)),
    ]
    result_df = drop_template_lines(
        corpus.documents(spark, rows), TemplateRules(3, keep_first=False)
    )
    assert {row.doc_id for row in result_df.filter("n_dropped > 0").collect()} == {
        3,
        4,
        5,
    }


@pytest.mark.parametrize(
    "rules, shard_bytes",
    [(TemplateRules(2), 1 << 22), (TemplateRules(4, 1, 0.5, keep_first=False), 30_000)],
)
def test_matches_brute_force_on_edge_cases(spark, rules, shard_bytes):
    rng = random.Random(5)
    tokens = ["a", "bé", "c", "d", "e", "7", "x9"]
    weights = [40, 9, 3, 1, 1, 4, 2]

    def random_line() -> str:
        return " ".join(rng.choices(tokens, weights, k=rng.randint(0, 8)))

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(5))) for doc_id in range(200)
    ]
    rows += [(500, corpus.random_text(rng, 100_000) + "\na a"), *corpus.EDGE_CASE_ROWS]
    result_df = drop_template_lines(
        corpus.documents(spark, rows), rules, shard_bytes=shard_bytes
    )
    assert outcome(result_df) == brute_force_line_dedup(rows, rules)


def test_drops_boilerplate_only_documents_and_preserves_columns(spark):
    rows = [(1, "menu"), (2, "menu\n"), (3, "menu\nstory"), (4, None), (5, "")]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result_df = strip_template_lines(df, TemplateRules(2))
    assert result_df.columns == df.columns and corpus.preserves_clashing_columns(
        result_df
    )
    texts_by_id = dict(result_df.select("doc_id", "text").collect())
    assert texts_by_id == {1: "menu", 3: "story", 4: None, 5: ""}


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(corpus.documents(spark, [])).collect() == []


def test_report_matches_brute_force_and_shuffles_texts_once(
    spark, corpus_dir, corpus_texts
):
    report_df = queries.boilerplate_lines(spark, corpus_dir)
    assert outcome(report_df) == brute_force_line_dedup(
        list(corpus_texts.items()), TemplateRules()
    )
    assert corpus.get_executed_plan(report_df).count("FileScan") == 1
