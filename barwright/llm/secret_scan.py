"""Regex-based secret scanning that uses a trigram index to prefilter candidate documents.

Uses only built-in Spark SQL functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from barwright.llm.documents import (
    DOCUMENT_KEY,
    split_by_id_filter,
    repartition_if_small,
    text_sha256,
    sanitized_text,
)
from barwright.llm.trigrams import (
    build_postings,
    find_matching_documents,
    build_trigram_query,
)
from barwright.runtime.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one `kind` of secret.

    A match of `pattern` counts only if capture group `group` has at least `min_length` characters.
    The pattern must behave the same in Java and Python, and must never match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credential types.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `secrets` (`start`, exclusive `end`, `kind`), sorted by start and rule.

    Offsets are in code points. Each rule's matches are leftmost and non-overlapping, but matches
    from different rules may overlap. Pass precomputed `postings` from `trigrams.build_postings` to
    scan a corpus repeatedly; otherwise an index is built for the trigrams these rules need. Rules
    with no required trigrams fall back to a full scan.

    Null or empty text has no secrets. Null ids are treated like any other id. Rows with the same
    id and text are deduplicated. Empty input returns an empty result.
    """
    kinds = [rule.kind for rule in rules]
    if not kinds or len(set(kinds)) < len(kinds):
        raise ValueError("Give at least one rule, and each a kind of its own.")
    docs = docs.select("doc_id", "text")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {kind: query for kind, query in queries.items() if query.trigrams}
    if postings is None:
        postings = build_postings(
            docs, set().union(*(q.trigrams for q in indexed_queries.values()))
        )
    candidates = materialize(find_matching_documents(postings, indexed_queries))
    candidate_docs = split_by_id_filter(docs, candidates)[0].join(
        candidates.withColumnRenamed("doc_id", "candidate"),
        expr("doc_id <=> candidate"),
    )
    indexed_matches = _find_rule_matches(
        candidate_docs, rules, lambda kind: array_contains("satisfied", kind)
    )
    full_scan_matches = _find_rule_matches(
        repartition_if_small(docs), rules, lambda kind: lit(kind not in indexed_queries)
    )
    return _resolve_positions(indexed_matches.union(full_scan_matches), kinds)


def _find_rule_matches(
    docs: DataFrame, rules: Sequence[SecretRule], should_apply: Callable[[str], Column]
) -> DataFrame:
    """Return a row of `steps` per document and matching `rule`, or one with nulls if none match."""
    rule_matches = [
        when(
            should_apply(rule.kind) & col("text").rlike(rule.pattern),
            struct(lit(rule_index).alias("rule"), _match_offsets(rule).alias("steps")),
        )
        for rule_index, rule in enumerate(rules)
    ]
    return (
        docs.withColumns({"text_sha256": text_sha256(), "text": sanitized_text()})
        .select(*DOCUMENT_KEY, array(*rule_matches).alias("found"))
        .select(*DOCUMENT_KEY, inline_outer(array_compact("found")))
    )


def _match_offsets(rule: SecretRule) -> Column:
    """Return each match's `length` and its `gap` from the previous match.

    Offsets are relative because Spark's regex extraction does not report match positions.
    """
    matches, groups = (
        regexp_extract_all("text", lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        matches.alias("match"),
        groups.alias("group"),
    )
    return transform(
        parts,
        lambda part: struct(
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["group"]) >= rule.min_length).alias("is_secret"),
        ),
    )


def _resolve_positions(matches: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Convert relative offsets to absolute spans and collect them per document in one shuffle."""
    offsets = (
        matches.repartition(*DOCUMENT_KEY)
        .dropDuplicates([*DOCUMENT_KEY, "rule"])
        .select(
            *DOCUMENT_KEY, "rule", posexplode_outer("steps").alias("number", "step")
        )
    )
    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "rule").orderBy("number")
    offsets = offsets.withColumn(
        "end", F.sum(col("step.gap") + col("step.length")).over(cumulative_window)
    )
    span = struct((col("end") - col("step.length")).alias("start"), "rule", "end")
    spans = sort_array(collect_list(when(col("step.is_secret"), span)))
    secrets = transform(
        spans,
        lambda span: span.withField("kind", lit(kinds)[span["rule"]]).dropFields(
            "rule"
        ),
    )
    return offsets.groupBy(*DOCUMENT_KEY).agg(secrets.alias("secrets"))
