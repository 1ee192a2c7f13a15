"""Detect and redact credentials with regexes and randomness tests, using Column expressions.

Three patterns match known credential formats. Any other long token in a known encoding is treated
as a secret unless the tests in `randomness` show that it is structured. Significance is decided by
a Benjamini-Hochberg procedure over the whole corpus, in which a discovery is a structured token. It
runs per length bucket, since the tests have far more power on long tokens than on short ones.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.llm.expressions import let, regex_matches
from lifeledger.llm.randomness import log_p_random

# Known credential formats: a value assigned to a sensitive name, an access key ID and a long hex
# string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_LONG_TOKEN_PATTERN = r"[\w+/-]{20,}"
# Unlike a word or a number, a key has a letter next to a digit, or uppercase after lowercase.
_MIXED_CHARS_PATTERN = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
# P-values are rounded up to a log-scale grid to bound the size of their histogram.
_LEVEL_STEP, _LAST_LEVEL = math.log(2) / 4, 255


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    *,
    whole_assignments: bool = False
) -> DataFrame:
    """Add a `secrets` column of spans: `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, then in `KINDS` order. Spans of different kinds may overlap, but a
    `random` span is dropped if a pattern match covers it. An assignment's span covers its value, or
    the full match including the name if `whole_assignments` is set. At most about
    `false_discovery_rate` of the tokens classified as structured are actually random.

    Null and empty texts have no spans. Only `text` is read, and rows are not deduplicated.
    """
    cutoffs = compute_evidence_cutoffs(documents, false_discovery_rate)
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = let(
        text,
        lambda bound_text: _find_secret_spans(bound_text, cutoffs, whole_assignments),
    )
    return documents.withColumn("secrets", spans)


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous region covered by `spans` with one `mask`. Null text stays null."""
    # With starts and ends sorted independently, there is a gap wherever an end precedes the next
    # start.
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    all_gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda a, b: F.struct(a.alias("at"), (b - a).alias("size")),
    )
    gaps = F.filter(
        all_gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_gaps(utf32: Column) -> Column:
        # UTF-32 is fixed-width, so it can be sliced without scanning from the start. Prepend a byte
        # order mark because the decoder strips one.
        bom = F.lit("\ufeff".encode("utf-32-be"))
        return F.transform(
            gaps,
            lambda gap: F.decode(
                F.concat(bom, F.substr(utf32, 4 * gap["at"] + 1, 4 * gap["size"])),
                "UTF-32",
            ),
        )

    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    return F.when(
        F.size(spans) > 0, F.array_join(let(utf32, extract_gaps), mask)
    ).otherwise(text)


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Mask every span of the `text` column that `find_secrets` would report."""
    cutoffs = compute_evidence_cutoffs(documents, false_discovery_rate)
    spans = _find_secret_spans(F.coalesce(F.col("text"), F.lit("")), cutoffs)
    return documents.withColumn(
        "text", let(spans, lambda bound_spans: redact_spans(F.col("text"), bound_spans))
    )


def compute_evidence_cutoffs(
    documents: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return, per length bucket, the minimum evidence level for a token to count as structured."""
    tokens = documents.select(
        F.explode_outer(
            F.regexp_extract_all("text", F.lit(_LONG_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    token = F.col("token")
    histogram = (
        tokens.filter(token.rlike(_MIXED_CHARS_PATTERN))
        .select(
            _length_bucket(token).alias("length_class"),
            _evidence_level(token).alias("level"),
        )
        .groupBy("length_class", "level")
        .agg(F.count("level").alias("tokens"))
    )
    bucket_window = Window.partitionBy("length_class")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("tokens").over(bucket_window.orderBy(F.desc("level"))),
            "tested": F.sum("tokens").over(bucket_window),
        }
    )
    p_value = F.exp(-_LEVEL_STEP * F.col("level"))
    significant = ranked.filter(
        p_value * F.col("tested") <= false_discovery_rate * F.col("rank")
    )
    return dict(significant.groupBy("length_class").agg(F.min("level")).collect())


def _length_bucket(token: Column) -> Column:
    """Bucket a token by length, with two buckets per doubling and at most 62 in total."""
    return F.floor(2 * F.log2(F.octet_length(token))).cast("int")


def _evidence_level(token: Column) -> Column:
    """Return the token's p-value as a number of grid steps below 1, or null if no encoding fits."""
    return let(
        F.floor(-log_p_random(token) / _LEVEL_STEP),
        lambda steps: F.when(steps > _LAST_LEVEL, _LAST_LEVEL)
        .otherwise(steps)
        .cast("int"),
    )


def _find_secret_spans(
    text: Column, cutoffs: dict[int, int], whole_assignments: bool = False
) -> Column:
    def find_all_spans(tokens: Column) -> Column:
        # Cheap prefilters let most texts skip the remaining regexes. Access keys and hex strings
        # can only occur inside long tokens.
        text_if_operator = F.when(
            text.contains("=") | text.contains(":"), text
        ).otherwise("")
        text_if_token = F.when(F.size(tokens) > 0, text).otherwise("")
        pattern_spans = F.concat(
            _matches_to_spans(
                _find_assignments(text_if_operator, whole_assignments), "assign"
            ),
            _matches_to_spans(
                regex_matches(text_if_token, ACCESS_KEY_PATTERN), "access"
            ),
            _matches_to_spans(regex_matches(text_if_token, HEX_STRING_PATTERN), "hex"),
        )
        random_tokens = F.filter(
            tokens, lambda token: _is_random_token(token["match"], cutoffs)
        )
        return F.sort_array(
            F.concat(pattern_spans, _matches_to_spans(random_tokens, "random"))
        )

    ordered = let(
        let(regex_matches(text, _LONG_TOKEN_PATTERN), find_all_spans),
        _drop_covered_spans,
    )
    kind_names = F.array(*map(F.lit, KINDS))
    return F.transform(
        ordered,
        lambda span: F.struct(
            F.get(kind_names, span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _find_assignments(text: Column, whole_match: bool) -> Column:
    """Find assignments with a long enough value, returning only the value unless `whole_match`."""

    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match["match"], ASSIGNMENT_PATTERN, 2)

    matches = regex_matches(text, ASSIGNMENT_PATTERN)
    valid_matches = F.filter(
        matches,
        lambda match: F.length(extract_value(match)) >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    if whole_match:
        return valid_matches
    return F.transform(
        valid_matches, lambda match: match.withField("match", extract_value(match))
    )


def _is_random_token(token: Column, cutoffs: dict[int, int]) -> Column:
    cutoff = F.lit(_LAST_LEVEL + 1)
    for bucket, level in cutoffs.items():
        cutoff = F.when(_length_bucket(token) == bucket, level).otherwise(cutoff)
    return token.rlike(_MIXED_CHARS_PATTERN) & (_evidence_level(token) < cutoff)


def _matches_to_spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match["end"] - F.length(match["match"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            match["end"].alias("end"),
        ),
    )


def _drop_covered_spans(ordered: Column) -> Column:
    """Drop each `random` span that is contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        ends_after_previous = (index == 0) | (
            F.get(ordered, index - 1)["end"] < span["end"]
        )
        return (span["kind"] != KINDS.index("random")) | ends_after_previous

    return F.filter(ordered, should_keep)
