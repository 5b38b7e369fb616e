"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, explode, lit, sha2, size

from leanseason.llm import (
    divergence,
    filter_audit,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    packing,
    token_files,
)
from leanseason.llm.columns import constant_array, or_empty
from leanseason.llm.language_id import identify_languages
from leanseason.llm.language_model import fit_language_model
from leanseason.llm.quality_classifier import fit_line_classifier, score_documents
from leanseason.llm.settings import (
    COMMON_LINE_MIN_DOCUMENTS,
    COUNTING_VOCABULARY,
    END_ID,
    FILE_VOCABULARY,
    GOOD_SCORE_THRESHOLD,
    PACKING_VOCABULARY,
    SOURCE_WEIGHTS,
    URL_RULES,
    WINDOW,
    audited_filters,
    is_held_out,
    read_corpus_table,
    trusted_documents,
)
from leanseason.llm.shingles import Similarity
from leanseason.llm.token_counts import count_tokens
from leanseason.llm.tokenizing import Vocabulary, tokenizer_file
from leanseason.llm.url_filter import classify_urls
from leanseason.session import new_workspace_path


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(documents, Similarity(shingle_words, percent))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the matching rule, and whether the page is allowed or blocked."""
    entries = spark.range(1).select(
        explode(constant_array(URL_RULES, "array<string>")).alias("entry")
    )
    rules = entries.selectExpr(
        "entry[0] AS verdict", "entry[1] AS host", "entry[2] AS path"
    )
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its markup, its URL and a text model fitted on the documents."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def deduplicated_lines(
    spark: SparkSession, data_dir: str, least_documents: int = COMMON_LINE_MIN_DOCUMENTS
) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), least_documents
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = output or new_workspace_path(spark, "tokens")
    vocabulary = Vocabulary.load(tokenizer_file(FILE_VOCABULARY, tokenizer_dir), END_ID)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, output_dir
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = WINDOW,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a training sequence."""
    vocabulary = Vocabulary.load(
        tokenizer_file(PACKING_VOCABULARY, tokenizer_dir), END_ID
    )
    chunks = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, window
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Find the top k other embeddings by inner product for each one whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter(col("vec_id") % query_step == 0)
    if exact:
        return neighbours.search(
            index, queries, k, probes=len(index.lists.centres), significance=0
        )
    return neighbours.search(
        index, queries, k, neighbours.choose_probes(index, queries, k)
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    sampled = mixing.sample_copy_counts(sizes, targets, seed)
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def source_divergence(
    spark: SparkSession, data_dir: str, least_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return each source's divergence from every other source and its most distinctive terms, per language."""
    matrix = divergence.count_terms(
        read_corpus_table(spark, data_dir, "documents"), least_documents
    )
    parts = {
        "pair": divergence.source_divergences(matrix),
        "term": divergence.top_distinctive_terms(matrix, top_terms),
    }
    pairs, terms = (
        df.select("lang", "source", lit(part), *df.columns[2:])
        for part, df in parts.items()
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents kept and removed, and labels lost, at each step of every order of five filters, per language."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classes = labels.selectExpr("doc_id", "quality = 1 AS good", "toxic = 1 AS toxic")
    return filter_audit.filter_order_effects(
        filter_audit.count_failure_patterns(
            documents, audited_filters(), "lang", classes
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's fraction of good text with a line classifier trained without the held-out labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_classifier(
        documents,
        labels.filter(~is_held_out()).selectExpr("doc_id", "quality AS label"),
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )
