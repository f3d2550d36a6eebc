"""Cleans a corpus and encodes it for training.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from careledger.llm import jobs
from careledger.session import checkpoint_dir

STAGES = [
    ("toxicity", jobs.keep_clean),
    ("line_dedup", jobs.drop_repeated_lines),
    ("near_duplicates", jobs.keep_one_of_each),
    ("decontamination", jobs.drop_benchmark_passages),
    ("encoding", jobs.encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, sf_dir).write.parquet(f"{root}/{name}")
        documents = spark.read.parquet(f"{root}/{name}")
    return documents
