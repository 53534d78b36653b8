"""Named jobs over a directory of stored tables, ``(spark, data_dir) -> DataFrame``.

They read ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``benchmark (item_id, text)`` and ``pages (page_id, url, html)``. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.benchmark_leaks import find_leaks
from txn_analytics.llm.exact_copies import mark_copies
from txn_analytics.llm.page_text import main_texts
from txn_analytics.llm.piece_counts import piece_counts
from txn_analytics.llm.quality_model import quality_scores, train_on_sample
from txn_analytics.llm.repeated_passages import repeat_digests
from txn_analytics.llm.secret_spans import find_secrets, of_kind, span_list
from txn_analytics.llm.sequence_packing import pack_documents
from txn_analytics.llm.shingle_groups import similar_document_groups
from txn_analytics.llm.simhash_groups import near_duplicate_groups
from txn_analytics.llm.token_alignment import align_tokens
from txn_analytics.llm.url_templates import Rule, judge_urls
from txn_analytics.sources.tables import read_table

URL_RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)
MAX_TOKENS = 4096
END_OF_TEXT_ID = 2
LEAST_QUALITY = 0.3
SHINGLE_WORDS = 3
MAX_FINGERPRINT_BITS = 3
REPEAT_WINDOW_WORDS = 35
PAIR_WORDS = 2
LEAST_SIMILAR_PERCENT = 80


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A fifth of the ids is held out from training, so that
    scores can be checked against labels the model has not seen."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_on_sample(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_scores(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens."""
    counts = piece_counts(tokenizer_file("piece_bpe_32k.model"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", counts("text").alias("counts"))
        .select("doc_id", "counts.*", (F.col("counts.n_tokens") > MAX_TOKENS).alias("over_limit"))
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the number of edits between them."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_FINGERPRINT_BITS)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the others."""
    return repeat_digests(read_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by known form, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *[F.size(of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT_ID, MAX_TOKENS)


# The result of ``exact_copies``, as DuckDB states it.
EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other and which one of them stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of documents that share most of their word pairs."""
    return similar_document_groups(read_table(spark, data_dir, "documents"), PAIR_WORDS, LEAST_SIMILAR_PERCENT)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary lie over every document."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digests=True)
