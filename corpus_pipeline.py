"""Build a training mix from raw documents: filter by toxicity and quality, deduplicate, decontaminate, mix sources.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns a subset of its input rows, unchanged and with all
columns, regardless of their names. All stages process the full text, treat null text as empty, tolerate nulls
in other columns, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import jobs
from orderpulse.llm.decontamination import decontaminate
from orderpulse.llm.jaccard.join import drop_near_duplicates
from orderpulse.llm.rows import (
    broadcast_if_small,
    read_corpus_table,
    materialize_table,
    exclude_by_doc_id,
)
from orderpulse.operators.skew import attach
from orderpulse.session import build_session
from orderpulse.sources.scratch import scratch_scope
from orderpulse.sources.tables import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score at or above the threshold.

    The score depends only on the text, so duplicates are kept or dropped together.
    """
    model = jobs.fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < jobs.TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, keeping those exactly at it.

    Rows with the same id, including null, are dropped together.
    """
    return exclude_by_doc_id(
        docs,
        jobs.classify_document_quality(
            docs, read_corpus_table(spark, sf_dir, "labels")
        ).filter(~F.col("kept")),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of identical rows.

    The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Rows with the same id, including null, are dropped together.

    The substitution limit is inclusive, regardless of which or how many benchmark items a passage matches.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document, numbered by ``epoch`` starting at 1.

    Documents with no words are never sampled, and a null source is treated as a separate source. An existing
    ``epoch`` column is overwritten. Duplicate rows, which an earlier stage removes, count once towards the targets
    and are each sampled the same number of times.
    """
    join_keys = ["doc_id", "source", "size"]
    sampled = materialize_table(
        jobs.mix_documents(docs).filter("copies > 0").select(*join_keys, "copies"),
        "taken",
    )
    rows = docs.select(
        "doc_id",
        "source",
        jobs.word_count("text").alias("size"),
        F.struct("*").alias("row"),
    )
    rows = attach(rows, broadcast_if_small(sampled), join_keys, "inner")
    rows = rows.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
    return rows.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet under the stage name and read back."""
    output = OutputFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = output.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-dir", required=True, help="the folder for the stages' tables"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir).show()
