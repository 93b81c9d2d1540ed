"""Full-table corpus queries with production settings. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    token_files,
    url_filter,
)
from shoptrail.llm.columns import text_or_empty
from shoptrail.llm.fingerprints import fingerprint_documents
from shoptrail.llm.minhash import MinHash
from shoptrail.llm.sampling import in_fold
from shoptrail.llm.tokenizing import tokenize, tokenizer_file
from shoptrail.llm.url_filter import ALLOW, BLOCK, Rule
from shoptrail.sources.readers import get_table_path
from shoptrail.sources.workspace import new_workspace_path

VOCABULARY = "word_bpe_49k.json"
N_SHARDS = 64
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from a directory of Parquet tables."""
    return spark.read.parquet(get_table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document in a corpus-sized mix with source weights 1, 2, 3 and at most 3 epochs."""
    docs = read_corpus(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cycling_weights(docs), max_epochs=3).report()


def stored_token_ids(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files with end-of-document id 1, and read back each document's offset and checksum.

    ``files_dir`` must not already exist. It defaults to a new directory in the shared workspace.
    """
    path = files_dir or new_workspace_path(spark, "token-files")
    token_files.write_token_files(
        tokenize(read_corpus(spark, data_dir), tokenizer_file(VOCABULARY), end_id=1),
        path,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir), keep="largest"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, n_folds=4)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2048-token sequences, using end-of-document id 0."""
    pieces = packing.split_into_pieces(
        tokenize(read_corpus(spark, data_dir), tokenizer_file(VOCABULARY), end_id=0)
    )
    return packing.pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_shards(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 64 shards, and read back each document's shard, size and checksum.

    ``files_dir`` must not already exist. It defaults to a new directory in the shared workspace.
    """
    table = sharding.ShardTable.build(range(N_SHARDS))
    stored = sharding.write_shards(
        read_corpus(spark, data_dir),
        table,
        files_dir or new_workspace_path(spark, "shards"),
    )
    text_bytes = text_or_empty().cast("binary")
    return stored.select(
        "doc_id",
        "shard",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        F.crc32(text_bytes).alias("text_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity on three-word shingles, marking each cluster's smallest id to keep."""
    return near_dedup.find_near_duplicates(
        read_corpus(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
                     rules(site, prefix) ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a tree model trained to detect spam URLs."""
    pages = read_corpus(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages,
        URL_RULES,
        url_filter.fit_url_model(url_filter.label_by_host_words(pages)),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by sampling one eighth of its five-word shingle hashes."""
    return fingerprint_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training. Scores >= 0.3 are classed as good."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, n_folds=5)
    model = quality.fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


QUERIES = {
    query.__name__: query
    for query in (
        *(
            document_languages,
            quality_scores,
            url_verdicts,
            exact_duplicates,
            near_duplicates,
            document_fingerprints,
        ),
        *(source_mix, packed_pieces, stored_token_ids, document_shards),
    )
}
# Queries that write files as a side effect and accept ``files_dir``.
FILE_WRITERS = (stored_token_ids.__name__, document_shards.__name__)
