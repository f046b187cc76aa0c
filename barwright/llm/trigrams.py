"""Build a trigram inverted index and translate regexes into Boolean queries on it (Cox, 2012).

Trigrams are three bytes of lower-cased text, so one index serves patterns regardless of case.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    expr,
    lower,
    octet_length,
    substring,
    when,
)

from barwright.llm.documents import repartition_if_small, sanitized_text
from barwright.runtime.literals import sql_string_literal

# Subpatterns that match more strings than this are not expanded into an exact set.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """Trigrams and subqueries combined with AND or OR. An empty AND matches any text."""

    operator: str = "AND"
    terms: frozenset["str | TrigramQuery"] = frozenset()

    @property
    def trigrams(self) -> set[str]:
        nested = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return set().union(*nested)

    def condition(self, array_col: str) -> str:
        """Return a SQL predicate that evaluates the query against the trigrams in `array_col`."""
        predicates = sorted(
            (
                f"array_contains({array_col}, {sql_string_literal(term)})"
                if isinstance(term, str)
                else term.condition(array_col)
            )
            for term in self.terms
        )
        return "(" + (f" {self.operator} ".join(predicates) or "true") + ")"


MATCH_ALL = TrigramQuery()


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that all matching texts satisfy, or `MATCH_ALL` if no trigram is required."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct (`trigram`, `doc_id`) pairs, optionally restricted to `trigrams`."""
    postings = (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", lower(sanitized_text()).cast("binary").alias("data"))
        .withColumn(
            "start", explode(expr("sequence(1, greatest(length(data) - 2, 1))"))
        )
        .select(
            substring("data", col("start"), 3).cast("string").alias("trigram"), "doc_id"
        )
    )
    predicate = (
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(*trigrams)
    )
    return postings.filter(predicate).distinct()


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each `doc_id` that matches any query, with the matching query names in `satisfied`.

    All posting list intersections and unions run in one aggregation by document, so a trigram
    that appears in nearly every document does not become a hot key.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    postings_by_doc = postings.filter(col("trigram").isin(query_trigrams)).groupBy(
        "doc_id"
    )
    names = [
        when(expr(query.condition("held")), name) for name, query in queries.items()
    ]
    matched_queries = array_compact(array(*names).cast("array<string>"))
    return (
        postings_by_doc.agg(collect_set("trigram").alias("held"))
        .select("doc_id", matched_queries.alias("satisfied"))
        .filter("size(satisfied) > 0")
    )


# Analysis result for a subpattern: either the exact set of strings it matches or a trigram query.
_MatchInfo = set[str] | TrigramQuery


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    exact_strings, conjuncts = {""}, []
    for match_info in (_analyze_node(*node) for node in nodes):
        if not isinstance(match_info, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    if not conjuncts:
        return exact_strings
    return TrigramQuery(
        "AND", frozenset(map(_as_query, [*conjuncts, exact_strings])) - {MATCH_ALL}
    )


def _analyze_node(opcode: object, argument: object) -> _MatchInfo:
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _merge_alternatives([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, body):
            return _merge_alternatives([{""}, _analyze_sequence(body)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, body):
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery("AND", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery("OR", terms)
