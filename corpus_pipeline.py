"""Pipeline that turns raw documents into packed training sequences.

It filters out toxic documents, removes near duplicates, redacts secrets, resamples the sources to
their target weights, and packs the result into sequences of 1024 tokens. Each stage's output is
materialized in the shared directory and read back as the next stage's input.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from reelmart.llm import credentials, jobs, mixing, packing, simhash, toxicity
from reelmart.llm.documents import read_table
from reelmart.llm.tokenizing import tokenize_into_pieces
from reelmart.session import build_session, materialize, ensure_min_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop the documents it flags as toxic."""
    model = toxicity.fit_toxicity_model(docs, jobs.toxicity_labels(spark, sf_dir))
    return toxicity.drop_toxic(ensure_min_partitions(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts, then recompute ``n_chars``."""
    return credentials.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch. Copies of an upsampled document keep the original id."""
    return mixing.resample_documents(
        docs, mixing.compute_sampling_rates(docs), numbered=False
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece to a sequence, with its token ids and checksum."""
    return packing.pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences of token ids")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.input)).write.parquet(
        arguments.output
    )
