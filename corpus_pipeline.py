"""Build packed training sequences from raw documents: filter, dedup, near-dedup, mix and pack.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the corpus folder. All but the last
return unmodified input rows, including any extra columns. Every stage processes the full text,
treats null text as empty, and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tertulia.llm import recipe
from tertulia.llm.exact_dedup import drop_exact_duplicates
from tertulia.llm.mixing import mix_sources
from tertulia.llm.packing import assemble_sequences
from tertulia.llm.quality_classifier import drop_low_quality
from tertulia.llm.simhash import drop_near_duplicates
from tertulia.runtime import scratch_folder, written
from tertulia.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Only text is used, so duplicates score the same."""
    return drop_low_quality(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times, preserving its id. Null counts as a separate source."""
    return mix_sources(docs, recipe.default_mixture())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into segments of sequences that each reflect the mix."""
    return recipe.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared scratch folder."""
    df = recipe.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        df = written(stage(spark, df, sf_dir), f"{scratch_dir}/{name}")
    return df


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    segments = run(build_session(), args.corpus)
    sequences = assemble_sequences(
        segments, recipe.END_OF_DOCUMENT_ID, recipe.SEQUENCE_TOKENS
    )
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
