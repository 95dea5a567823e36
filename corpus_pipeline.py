"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared
directory and read back, so losing an executor never recomputes an earlier stage. All stages except the last
preserve their input columns, regardless of name. Every stage handles nulls, empty and very long texts,
duplicate rows and empty tables; see each operator's docstring for details.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from filedocket.llm.bpe import encode_documents
from filedocket.llm.documents import read, releasing_shuffles
from filedocket.llm.jaccard_join import drop_near_duplicates
from filedocket.llm.line_dedup import drop_repeated_lines
from filedocket.llm.mixing import mix_sources
from filedocket.llm.queries import train_toxicity_model, vocabulary
from filedocket.llm.texts import set_default_arrow_batch_size
from filedocket.llm.toxicity import drop_toxic
from filedocket.session import build_session, resolve_output_dir, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop toxic documents. Null and empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans and drop any documents left empty as a result."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words are never clustered."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that each source meets its target. Upsampled rows keep their id."""
    set_default_arrow_batch_size(spark)
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as ``token_ids`` and add the SHA-256 of the decoded text."""
    set_default_arrow_batch_size(spark)
    encoded_df = encode_documents(docs, vocabulary(), decode=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up intermediate tables after each stage."""
    docs = read(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            path = resolve_output_dir(spark, None, name)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
