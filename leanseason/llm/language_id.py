"""Identify the language of web pages from their text, markup and URL using Bayes' rule.

The posterior P(language | page) is proportional to:

    P(text | language) * P(declared language | language) * P(language | host)

Only the text model needs labels. The reliability of declared languages is estimated from how often they agree with the
text. The host prior is hierarchical: the votes of the host's other pages are smoothed towards those of the domain's
other hosts, then the suffix's other domains, and finally the suffix's default language. Each host or domain gets one
vote regardless of its page count, and every prior is leave-one-out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from leanseason.llm.buffers import cache_per_worker, slice_batches
from leanseason.llm.columns import (
    constant_array,
    let,
    or_empty,
    url_host,
    with_struct_fields,
)
from leanseason.llm.language_model import LanguageModel
from leanseason.operators.execution import checkpointed
from leanseason.operators.groups import BROADCAST_GROUPS, join_groups

# The country-code TLDs for which each language is the default.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("ci", "fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior probability that a suffix or a declaration determines the language, before observing the corpus.
SUFFIX_TRUST = 0.6
DECLARATION_TRUST = 0.9

# Weight of the prior, as a pseudo-count of votes.
PRIOR_VOTES = 4.0

# Matches the rest of a non-self-closing start tag after the element name.
_REST_OF_TAG = r"(?:\s|[\s/][^<>]*[^/<>])?>"
# Unclosed comments, scripts and styles extend to the end of the page, as they do in a browser.
CODE = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        *(rf"<{tag}{_REST_OF_TAG}.*?(?:</{tag}\s*>|\z)" for tag in ("script", "style")),
    ]
)
# Boilerplate elements are often in a different language from the content. Only those with a matching end tag are removed.
SURROUNDINGS = re.compile(
    rf"(?i)<(template|nav|aside|footer){_REST_OF_TAG}(?:[^<]++|<(?!/?\1[\s/>]))*+</\1\s*>"
)
DECLARATIONS = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*+=[\s"']*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=[\s"']*+([a-z]{2,3})(?![a-z])""",
)
# Second-level suffixes such as co.uk, under which a registrable domain has three labels.
SECOND_LEVEL = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    suffixes: Mapping[str, Sequence[str]] = SUFFIXES,
) -> DataFrame:
    """Predict the ``language`` and its ``probability`` for each row of ``page_id``, ``url`` and ``html``.

    The result also includes the evidence: ``host``, ``declared_language``, ``text_language`` and ``host_language``.
    Null or empty fields provide no evidence, nor does a declared language unknown to the model. A language is null if
    all are equally likely or the model has none; other ties are broken alphabetically. Texts are never truncated.
    Repeated rows count as separate pages. Empty input returns no rows.
    """
    languages = model.languages or (None,)
    evidence = checkpointed(_extract_language_evidence(pages, model))
    declared_position = array_position(
        constant_array(languages, "string"), col("declared_language")
    )
    evidence = evidence.withColumn("declared", coalesce(declared_position, lit(0)))
    declaration_scores = constant_array(
        _declaration_likelihoods(evidence, len(languages)).tolist(), "array<double>"
    )
    page_scores = _add_arrays(col("by_text"), declaration_scores[col("declared")])
    evidence = with_struct_fields(
        evidence,
        struct(page_scores.alias("by_page"), _softmax(page_scores).alias("vote")),
    )
    with_priors = _with_host_priors(evidence, languages, suffixes)
    posterior = _softmax(
        _add_arrays(col("by_page"), transform("prior", lambda prob: log(prob)))
    )

    def most_likely_language(scores_col: str) -> Column:
        language = constant_array(languages, "string")[
            array_position(scores_col, array_max(scores_col)) - 1
        ]
        return (
            language
            if len(languages) == 1
            else when(array_max(scores_col) - array_min(scores_col) > 1e-9, language)
        )

    return with_struct_fields(with_priors, struct(posterior.alias("posterior"))).select(
        "page_id",
        most_likely_language("posterior").alias("language"),
        when(lit(bool(model.languages)), F.round(array_max("posterior"), 6)).alias(
            "probability"
        ),
        "host",
        "declared_language",
        most_likely_language("by_text").alias("text_language"),
        most_likely_language("prior").alias("host_language"),
    )


def extract_visible_text(markup: pa.Array) -> pa.Array:
    """Extract text from HTML, removing comments and code (``CODE``), boilerplate (``SURROUNDINGS``) and tags."""
    without_code = pc.replace_substring_regex(markup, f"(?is){CODE}", " ")
    content = pa.array(
        [SURROUNDINGS.sub(" ", page) for page in without_code.to_pylist()], pa.string()
    )
    texts = pc.replace_substring_regex(content, r"(?i)<[a-z/!?][^<>]*>", " ")
    return pa.array([html.unescape(text) for text in texts.to_pylist()], pa.string())


def _extract_language_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's ``host``, ``declared_language`` and text log-likelihoods (``by_text``)."""
    get_model = cache_per_worker(pages.sparkSession, lambda: model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            scores = np.zeros((len(batch), 1))
            if get_model().languages:
                scores = get_model().log_likelihoods(
                    extract_visible_text(batch["html"])
                )
            text_scores = pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, scores.shape[1], np.int32), scores.ravel()
            )
            yield batch.drop_columns("html").append_column("by_text", text_scores)

    host = regexp_replace(url_host("url"), r"\A.*@|\.?(:\d*+)?\z", "")
    declarations = (
        nullif(regexp_extract("html", pattern, 1), lit("")) for pattern in DECLARATIONS
    )
    parsed_pages = pages.select(
        col("page_id").cast("long"),
        nullif(host, lit("")).alias("host"),
        lower(coalesce(*declarations)).alias("declared_language"),
        or_empty("html").alias("html"),
    )
    return parsed_pages.mapInArrow(
        score_batches,
        "page_id long, host string, declared_language string, by_text array<double>",
    )


def _declaration_likelihoods(evidence: DataFrame, count: int) -> np.ndarray:
    """Estimate log P(declared | language): a row of zeros for no declaration, then one row per declared language."""
    votes = with_struct_fields(
        evidence.filter("declared > 0"), struct(_softmax(col("by_text")).alias("vote"))
    )
    informative_votes = votes.filter(array_max("by_text") > array_min("by_text"))
    confusion_matrix = PRIOR_VOTES * (
        DECLARATION_TRUST * np.eye(count) + (1 - DECLARATION_TRUST) / count
    )
    for declared, total in (
        _aggregate_votes(informative_votes, "declared", count)
        .select("declared", "total")
        .collect()
    ):
        confusion_matrix[declared - 1] += total
    return np.vstack(
        [np.zeros(count), np.log(confusion_matrix / confusion_matrix.sum(axis=0))]
    )


def _with_host_priors(
    pages: DataFrame, languages: Sequence[str], suffixes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each page's ``prior`` by aggregating votes up the host hierarchy and propagating priors back down."""
    count = len(languages)
    host = col("host")
    suffix_matches = [
        col("suffix").isin(*suffixes.get(language, ())) for language in languages
    ]
    num_labels = when(host.rlike(SECOND_LEVEL), 3).otherwise(2)
    domain = call_function("substring_index", host, lit("."), -num_labels)
    hosts = checkpointed(
        _aggregate_votes(pages.filter(host.isNotNull()), "host", count).withColumn(
            "domain", domain
        )
    )
    # Checkpoint because a salted join hashes these floating-point sums, whose low bits could change on a task retry.
    domains = checkpointed(
        _aggregate_votes(hosts, "domain", count).withColumn(
            "suffix", substring_index("domain", ".", -1)
        )
    )
    logits = (
        log(is_match.cast("int") * SUFFIX_TRUST + (1 - SUFFIX_TRUST) / count)
        for is_match in suffix_matches
    )
    parents = _aggregate_votes(domains, "suffix", count).withColumn(
        "prior", _softmax(array(*logits))
    )

    for children, key in (
        (domains, "suffix"),
        (hosts, "domain"),
        (pages.filter(host.isNotNull()), "host"),
    ):
        belief = zip_with(
            "total",
            "prior",
            lambda total, prior: struct(total.alias("total"), prior.alias("prior")),
        )
        beliefs = parents.select(
            key, belief.alias("belief"), col("voters").alias("siblings")
        )
        joined = join_groups(
            children, beliefs, [key], broadcast_groups=BROADCAST_GROUPS // count
        )
        parents = joined.withColumn(
            "prior", zip_with("belief", "vote", _leave_one_out_prior)
        ).drop("belief", "siblings")
    return parents.unionByName(
        pages.filter(host.isNull()).withColumn(
            "prior", array_repeat(lit(1 / count), count)
        )
    )


def _leave_one_out_prior(belief: Column, vote: Column) -> Column:
    sibling_votes = greatest(belief.total - vote, lit(0.0))
    return (sibling_votes + PRIOR_VOTES * belief.prior) / (
        col("siblings") - 1 + PRIOR_VOTES
    )


def _aggregate_votes(votes: DataFrame, key: str, count: int) -> DataFrame:
    """Aggregate votes per key into their count (``voters``), sum (``total``) and mean (the key's own ``vote``)."""
    total = array(*(F.sum(col("vote")[i]) for i in range(count)))
    aggregated = votes.groupBy(key).agg(
        F.count("*").alias("voters"), total.alias("total")
    )
    return aggregated.withColumn(
        "vote", transform("total", lambda vote_sum: vote_sum / col("voters"))
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _softmax(logits: Column) -> Column:
    """Convert an array of ``logits`` to probabilities with a numerically stable softmax."""

    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda x: exp(x - max_value)),
        )

    def normalise(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalise)
