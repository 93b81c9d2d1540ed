"""Document fingerprints that scale with document length (FracMinHash, Irber et al., 2022).

A fingerprint contains every shingle hash in the lowest ``fraction`` of the hash range. All documents sample the same
shingles, so containment can be estimated between texts of very different lengths, and a collection's fingerprint is
the union of its documents' fingerprints. Fingerprints are only comparable if computed with the same settings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import let
from shoptrail.llm.columns import words
from shoptrail.operators.skew import lookup_join

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> Column:
    """Return a sorted array of a text's distinct shingle hashes up to the threshold, ignoring case and spacing.

    A text shorter than a shingle counts as one shingle. If every hash exceeds the threshold, the smallest is kept so
    that short texts remain distinguishable. The fingerprint is empty only if the text is null or has no words.
    """
    max_hash = _hash_threshold(fraction)

    def hash_shingles(word_hashes: Column) -> Column:
        n_shingles = F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))
        first_words = F.slice(word_hashes, 1, n_shingles)
        return F.transform(
            first_words,
            lambda _, i: F.xxhash64(F.slice(word_hashes, i + 1, shingle_words)),
        )

    def sample_hashes(hashes: Column) -> Column:
        threshold = F.greatest(F.lit(max_hash), F.array_min(hashes))
        return let(
            threshold, lambda bound: F.filter(hashes, lambda value: value <= bound)
        )

    word_hashes = F.transform(
        words(F.lower(F.coalesce(text, F.lit("")))), lambda word: F.xxhash64(word)
    )
    return F.sort_array(
        F.array_distinct(let(let(word_hashes, hash_shingles), sample_hashes))
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Preserves all rows and requires no shuffle."""
    return docs.withColumn(
        "fingerprint", fingerprint(F.col("text"), shingle_words, fraction)
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles that occur in ``reference``. Returns 1.0 if ``query`` is empty."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(1.0),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1.0 if both fingerprints are empty."""
    return let(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: F.coalesce(
            F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
        ),
    )


def to_hex(hashes: Column) -> Column:
    """Encode a fingerprint as a hexadecimal string with 16 digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_fingerprints(
    fingerprinted_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union the fingerprints in each group. Returns one row per group and ``hash``, since group size is unbounded."""
    return fingerprinted_df.select(
        *by, F.explode("fingerprint").alias("hash")
    ).distinct()


def containment_in_corpus(
    fingerprinted_df: DataFrame, corpus_hashes: DataFrame
) -> DataFrame:
    """Estimate each ``doc_id``'s ``containment``: the fraction of its hashes in another corpus's merged fingerprint.

    Rows that share an id count as one document, and documents without words are excluded.
    """
    doc_hashes = fingerprinted_df.select(
        "doc_id", F.explode("fingerprint").alias("hash")
    )
    corpus_lookup = (
        corpus_hashes.select("hash").distinct().withColumn("found", F.lit(True))
    )
    joined_df = lookup_join(doc_hashes, corpus_lookup, ["hash"], "left")
    return joined_df.groupBy("doc_id").agg(
        (F.count("found") / F.count("*")).alias("containment")
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**64) - 2**63 - 1
