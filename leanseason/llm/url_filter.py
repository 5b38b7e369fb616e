"""Allow or block pages by URL, using a single Bloom filter cascade instead of a join.

Each URL expands into every lookup key that could match it: a host suffix plus a path prefix, for either verdict,
and each word in the host. The keys of all pages form the cascade's universe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from leanseason.llm.bloom_cascade import build_cascade
from leanseason.llm.columns import (
    ascii_lower,
    constant_array,
    let,
    or_empty,
    url_host,
    url_path,
    with_struct_fields,
)

VERDICTS = ("allow", "block")

# Hostname keywords that indicate advertising, adult, gambling, pharma and spam sites.
BLOCKED_WORDS = (
    *("ads", "adserver", "adult", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "poker"),
    *("pills", "viagra", "malware", "phishing", "spam"),
)

# Each URL is looked up once per distinct combination of host depth and path length in the rules.
MAX_RULE_SHAPES = 10_000


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return ``pages`` with the ``host`` and ``path`` of each ``url``, the matching ``rule`` and a ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL path; a null path matches any path. The longest rule takes
    precedence, with ties broken by longer host, then block over allow. If no rule matches, a URL is blocked when an
    alphabetic segment of its host is in ``blocked_words``, and allowed otherwise.

    A null URL or one without ``://`` has an empty host and path and is allowed. Duplicate rules have no extra effect,
    and rules that can never match or have an invalid verdict are ignored. Empty input returns no rows.
    """
    rules = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        or_empty("path").alias("path"),
    )
    is_well_formed = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    rules = rules.filter(col("verdict").isin(*VERDICTS) & is_well_formed)
    shapes = _rule_shapes(rules)
    blocked_word_keys = transform(
        constant_array(blocked_words, "string"),
        lambda word: _word_key(ascii_lower(word)),
    )
    member_keys = rules.select(
        _rule_key(col("verdict"), concat("host", "path")).alias("key")
    )
    member_keys = member_keys.union(
        pages.sparkSession.range(1).select(explode(blocked_word_keys))
    )

    parsed_url = struct(url_host("url").alias("host"), url_path("url").alias("path"))
    lookup_keys = let(
        parsed_url,
        lambda url: concat(_candidate_rules(url, shapes).key, _word_keys(url.host)),
    )
    cascade = build_cascade(
        member_keys, pages.select(explode(lookup_keys).alias("key"))
    )

    def with_verdict(url: Column, match: Column) -> Column:
        keyword_verdict = when(
            exists(_word_keys(url.host), cascade.contains), "block"
        ).otherwise("allow")
        return url.withField("rule", match.rule).withField(
            "verdict", coalesce(match.verdict, keyword_verdict)
        )

    def find_best_rule(url: Column) -> Column:
        return array_max(
            F.filter(
                _candidate_rules(url, shapes), lambda rule: cascade.contains(rule.key)
            )
        )

    return with_struct_fields(
        pages,
        let(
            parsed_url,
            lambda url: let(
                find_best_rule(url), lambda match: with_verdict(url, match)
            ),
        ),
    )


def _rule_shapes(rules: DataFrame) -> Column:
    """Return the rules' distinct (verdict, host label count, path length) combinations as an array literal."""
    label_count = size(split("host", r"\.")).alias("labels")
    path_length = length("path").alias("length")
    shapes = (
        rules.select("verdict", label_count, path_length)
        .distinct()
        .take(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length."
        )
    shape_type = "struct<verdict: string, labels: int, length: int>"
    return constant_array([shape.asDict() for shape in sorted(shapes)], shape_type)


def _candidate_rules(url: Column, shapes: Column) -> Column:
    """Build the rule of each shape that would match the URL, as structs that sort by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", url.host, lit("."), -shape.labels)
        rule = concat(host, left(url.path, shape.length))
        sort_keys = (
            length(rule).alias("length"),
            length(host).alias("host_length"),
            shape.verdict.alias("verdict"),
        )
        return struct(
            *sort_keys, rule.alias("rule"), _rule_key(shape.verdict, rule).alias("key")
        )

    return transform(
        F.filter(shapes, lambda shape: shape.length <= length(url.path)),
        build_candidate,
    )


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _word_keys(host: Column) -> Column:
    return transform(regexp_extract_all(host, lit("[a-z]+"), 0), _word_key)


def _word_key(word: Column) -> Column:
    return concat(lit("word "), word)
