"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is materialized.

Every stage takes ``(spark, docs, sf_dir)`` but only uses ``docs``. All stages except the last return rows of ``docs``
with their columns unchanged. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import exact_dedup, language, mixing, near_dedup, packing
from shoptrail.llm.minhash import MinHash
from shoptrail.llm.queries import VOCABULARY, read_corpus
from shoptrail.llm.tokenizing import tokenize, tokenizer_file
from shoptrail.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop texts that are null, have no letters or match no known language."""
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including fully duplicated rows, keeping one row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity on five-word shingles and keep the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(
        docs, MinHash(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus, allocating its word count across sources with weights cycling through 1, 2, 3.

    Each row appears zero to three times, and repeated rows keep the same id.
    """
    return mixing.plan_mix(docs, mixing.cycling_weights(docs), max_epochs=3).rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2048-token sequence."""
    return packing.pack_best_fit(
        packing.split_into_pieces(tokenize(docs, tokenizer_file(VOCABULARY), end_id=0))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized result."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
