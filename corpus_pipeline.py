"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored as Parquet
and read back as the next stage's ``docs``. All but the last keep the columns of ``documents``:

1. ``quality``: drop documents that a classifier, trained on ``labels``, rejects;
2. ``exact_copies``: keep one document of each text;
3. ``near_duplicates``: keep one document of each group of close fingerprints;
4. ``benchmark``: drop documents that contain an item of ``benchmark``;
5. ``packing``: tokenise the rest and place it in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.llm import jobs
from txn_analytics.llm.benchmark_leaks import drop_leaks
from txn_analytics.llm.exact_copies import drop_copies
from txn_analytics.llm.quality_model import quality_scores, train_on_sample
from txn_analytics.llm.sequence_packing import pack_documents
from txn_analytics.llm.simhash_groups import drop_near_duplicates
from txn_analytics.llm.storage import stored
from txn_analytics.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = train_on_sample(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_scores(model)("text") >= jobs.LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_FINGERPRINT_BITS)


def keep_free_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_OF_TEXT_ID, jobs.MAX_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", keep_distinct),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", keep_free_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
