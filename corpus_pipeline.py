"""Build packed training sequences from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve their
input columns, including extra ones. Texts are never truncated, and null texts count as zero words. Rows with null or
duplicate ids are processed like any other document, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from leanseason.llm import jaccard, line_dedup, mixing, packing, quality, settings
from leanseason.llm.shingles import Similarity
from leanseason.llm.tokenizing import Vocabulary, tokenizer_file
from leanseason.session import build_session
from leanseason.storage.store import open_store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or too dissimilar to the trusted documents."""
    model = quality.fit_quality_model(docs, settings.trusted_documents(spark, sf_dir))
    return (
        quality.judge_quality(_text_and_row_struct(docs), model)
        .filter("kept")
        .select("row.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` if present. No documents are dropped."""
    cleaned_df = line_dedup.drop_common_lines(
        _text_and_row_struct(docs), settings.COMMON_LINE_MIN_DOCUMENTS
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 80% on five-word shingles), keeping the smallest id per cluster."""
    return jaccard.drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original document id."""
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, settings.SOURCE_WEIGHTS)
    )
    return mixing.repeat_documents(docs, mixing.sample_copy_counts(sizes, targets))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    vocabulary = Vocabulary.load(
        tokenizer_file(settings.PACKING_VOCABULARY), settings.END_ID
    )
    return packing.pack_documents(docs, vocabulary, settings.WINDOW)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each stage's output to ``work`` and reading it back.

    ``work`` defaults to a new shared subdirectory. Reuse an interrupted run's directory to skip its completed stages.
    """
    docs = settings.read_corpus_table(spark, sf_dir, "documents")
    store = open_store(spark, work)
    for name, stage in STAGES:
        with store.transaction() as txn:
            if txn.mark(name) is None:
                txn.set_mark(name, f"{name}-{uuid.uuid4().hex}")
                stage(spark, docs, sf_dir).write.parquet(
                    f"{store.folder.uri}/{txn.mark(name)}"
                )
        docs = spark.read.parquet(f"{store.folder.uri}/{txn.mark(name)}")
    return docs


def _text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a data folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="a folder for the stages' results, in which a stopped run can be resumed",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.work).write.parquet(arguments.output)
