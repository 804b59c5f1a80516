"""Production corpus settings, shared by the named queries and the pipeline.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tertulia.llm.mixing import MixtureConfig, round_robin_weights
from tertulia.llm.packing import pack_pieces
from tertulia.llm.quality_classifier import QualityModel, fit_quality_model
from tertulia.llm.url_filter import UrlRule

QUALITY_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def train_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    labels = read_table(spark, corpus_dir, "labels").where(~held_out())
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), labels)


def default_mixture() -> MixtureConfig:
    """Return a mixture with cyclic source weights 5, 2, 1, a 150% word budget and at most 2 epochs."""
    return MixtureConfig(round_robin_weights(5, 2, 1), total_ratio=1.5, max_repeats=2)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequence pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(docs, path, END_OF_DOCUMENT_ID, window=SEQUENCE_TOKENS)
