"""Tests for language identification. The pages, URLs and both languages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import regexp_extract, regexp_replace

from leanseason.llm.language_id import identify_languages, extract_visible_text
from leanseason.llm.language_model import fit_language_model
from leanseason.llm.settings import read_corpus_table
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

RNG = random.Random(1)
SYLLABLES = {
    "de": ("sch", "ung", "keit", "über", "ein", "ta"),
    "fr": ("eau", "oi", "ré", "que", "è", "ta"),
}


def text(language: str, num_words: int = 60) -> str:
    return generate_text(RNG, num_words, SYLLABLES[language])


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    examples = [(lang, text(lang.lower())) for lang in ("de", "fr", "FR") * 40]
    examples += [(None, "x"), ("de", None), ("de", "")]
    return fit_language_model(
        table(spark, examples, lang=pa.string(), text=pa.string()),
        examples_per_language=30,
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    background = [(100, "http://big.shop.example/", text("de")) for _ in range(200)]
    background += [(101, f"http://{name}.shop.example/", text("fr")) for name in "abcd"]
    background += [(102, f"http://{name}.test/", text("de")) for name in "abcd"]
    cases = [
        (
            "fr",
            "http://big.shop.example/",
            f'<html lang="de"><nav>{text("de", 500)}</nav><p>{text("fr")}',
        ),
        ("fr", None, "<HTML class=x LANG='fr-CA'>2024"),
        ("de", None, '<meta content="DE" http-equiv="Content-Language">'),
        ("de", "http://user@BIG.shop.example:8080/", "2024"),
        ("fr", "http://new.shop.example/", '<html lang="zz">'),
        ("de", "http://new.test/", None),
        ("fr", "http://only.example.fr/", ""),
        ("de", None, f"{text('fr', 2000)} {text('de', 30_000)}"),
        (None, None, None),
    ]
    edge_cases = [
        (None, "no address", markup)
        for markup in (*EDGE_CASE_TEXTS, "<script>" * 5000, "<html " * 5000)
    ]
    rows = (
        [(n, url, markup) for n, (_, url, markup) in enumerate(cases)]
        + background
        + edge_cases
    )
    predictions = collect_rows(
        identify_languages(pages(spark, rows), model),
        "page_id",
        "language",
        "probability",
    )
    by_id = {
        page_id: (language, probability)
        for page_id, language, probability in predictions
    }
    assert len(predictions) == len(rows) and all(
        0.5 <= probability <= 1 for _, _, probability in predictions
    )
    assert [by_id[n][0] for n in range(len(cases))] == [case[0] for case in cases]
    # The only page under a domain suffix gets that suffix's prior, which excludes the page's own vote.
    assert by_id[6][1] == pytest.approx(0.6 + 0.4 / 2) and by_id[8][1] == 0.5


def test_batch_scores_match_individual_scores(model):
    texts = ["ab", text("fr"), "", "123 !", "é"]
    batch_scores = model.log_likelihoods(pa.array(texts))
    assert np.array_equal(
        batch_scores,
        np.vstack([model.log_likelihoods(pa.array([sample])) for sample in texts]),
    )
    assert model.languages == ("de", "fr") and not batch_scores[2:4].any()


def test_extract_visible_text_strips_markup_and_boilerplate():
    markup = '<script>a="</p>"</script><!-- <b>no</b> --><p>caf&eacute; 1 < 2<FOOTER>no</footer >yes<style>no'
    assert extract_visible_text(pa.array([markup]))[0].as_py().split() == [
        "café",
        "1",
        "<",
        "2",
        "yes",
    ]


def test_custom_self_closing_and_unclosed_elements_do_not_hide_content(spark, model):
    prefixes = [
        "<nav-bar>x</nav-bar>",
        "<svg><style/></svg>",
        "<div><nav>x</div>",
        "<style-box>",
        '<script src="a" />',
    ]
    rows = [
        (
            1,
            None,
            f'<html lang="de">{prefix}<p>{text("fr")}</p><nav>{text("de", 500)}</nav>',
        )
        for prefix in prefixes
    ]
    assert (
        collect_rows(
            identify_languages(pages(spark, rows), model), "language", "probability"
        )
        == [("fr", 1.0)] * 5
    )


def test_posterior_matches_reference_implementation(spark, model):
    hosts = [
        f"{RNG.choice('abc')}.{RNG.choice('xyz')}.{RNG.choice(['fr', 'test'])}"
        for _ in range(80)
    ]
    declared = RNG.choices([0, 1, None], k=80)
    texts = [text(RNG.choice(["de", "fr"]), n % 2) for n in range(80)]
    text_likelihoods = np.exp(model.log_likelihoods(pa.array(texts)))
    confusion_matrix = 4 * (0.9 * np.eye(2) + 0.05)
    for language, likelihoods, page_text in zip(declared, text_likelihoods, texts):
        if language is not None and page_text:
            confusion_matrix[language] += likelihoods / likelihoods.sum()
    page_likelihoods = text_likelihoods * [
        (
            (1, 1)
            if lang is None
            else confusion_matrix[lang] / confusion_matrix.sum(axis=0)
        )
        for lang in declared
    ]
    paths = [
        (*reversed(host.split(".")), page_id) for page_id, host in enumerate(hosts)
    ]

    def get_children(node):
        return {path[: len(node) + 1] for path in paths if path[: len(node)] == node}

    def compute_vote(node):
        return (
            page_likelihoods[node[3]] / page_likelihoods[node[3]].sum()
            if node[3:]
            else np.mean([*map(compute_vote, get_children(node))], axis=0)
        )

    def compute_prior(node):
        if len(node) == 1:
            return np.array([0.2, 0.8] if node == ("fr",) else [0.5, 0.5])
        siblings = get_children(node[:-1]) - {node}
        return (sum(map(compute_vote, siblings)) + 4 * compute_prior(node[:-1])) / (
            len(siblings) + 4
        )

    tags = {0: '<html lang="de">', 1: '<html lang="fr">', None: ""}
    rows = [(n, f"http://{hosts[n]}/", tags[declared[n]] + texts[n]) for n in range(80)]
    actual = dict(
        collect_rows(
            identify_languages(pages(spark, rows), model), "page_id", "probability"
        )
    )
    joint = page_likelihoods * [compute_prior(path) for path in paths]
    assert actual == pytest.approx(
        dict(enumerate(joint.max(axis=1) / joint.sum(axis=1))), abs=1e-6
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_rows(identify_languages(pages(spark, []), model)) == []
    empty_model = fit_language_model(
        table(spark, [], lang=pa.string(), text=pa.string())
    )
    result_df = identify_languages(
        pages(spark, [(1, "http://example.de/", "text")]), empty_model
    )
    assert collect_rows(result_df, "page_id", "language", "probability") == [
        (1, None, None)
    ]


def test_predicts_declared_language_after_lang_attribute_is_removed(spark, data_root):
    fitted_model = fit_language_model(
        read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
    )
    sample_df = read_corpus_table(spark, str(data_root / "sf0.1"), "pages")
    ground_truth = dict(
        collect_rows(
            sample_df.select("page_id", regexp_extract("html", 'lang="(..)"', 1))
        )
    )
    stripped_df = sample_df.withColumn("html", regexp_replace("html", ' lang=".."', ""))
    predictions = collect_rows(
        identify_languages(stripped_df, fitted_model), "page_id", "language"
    )
    assert (
        np.mean(
            [language == ground_truth[page_id] for page_id, language in predictions]
        )
        >= 0.98
    )
