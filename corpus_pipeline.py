"""Five-stage pipeline that converts raw documents into token files for training.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents`, `labels` and `benchmark`. Each stage is checkpointed as Parquet under
OUTPUT and read back by the next, so an interrupted run resumes after its last completed stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from casemart.llm.decontamination import decontaminate
from casemart.llm.frames import workspace
from casemart.llm.jaccard import drop_near_duplicates
from casemart.llm.mixing import mix_sources
from casemart.llm.quality import keep_good
from casemart.llm.queries import (
    SOURCE_WEIGHTS,
    encode_and_index,
    fit_quality_classifier,
    read,
)
from casemart.session import build_session
from casemart.sources.storage import exists, new_work_folder
from casemart.sources.tables import table_path, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled subset."""
    return keep_good(docs, fit_quality_classifier(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return an index of document positions, with one entry per occurrence."""
    return encode_and_index(docs, folder)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the token file index.

    Without `output_dir`, all output goes to a new directory in shared storage. With it, the `folder`
    column holds the location of the token files, since each attempt writes to a unique directory.
    """
    checkpoint_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        if not exists(spark, f"{table_path(checkpoint_dir, stage_name)}/_SUCCESS"):
            with workspace(spark):
                if stage_fn is write_tokens and output_dir:
                    token_dir = f"{output_dir}/token-files-{uuid.uuid4().hex[:8]}"
                    result_df = write_tokens(spark, docs, sf_dir, token_dir).withColumn(
                        "folder", lit(token_dir)
                    )
                else:
                    result_df = stage_fn(spark, docs, sf_dir)
                write_table(result_df, checkpoint_dir, stage_name)
        docs = read(spark, checkpoint_dir, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    index = run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
    index.groupBy("folder").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show(truncate=False)
