"""Many-to-one joins that handle skewed join keys on the larger side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are hot, and are split into salt buckets of about this size.
ROWS_PER_PIECE = 10_000
# This many buckets cover every partition of the largest shuffle, so beyond it the bucket size grows instead.
MAX_SALT_BUCKETS = 200_000
# Caps the broadcast list of salted keys. Any remaining key has under 0.01% of the rows and is left to
# adaptive query execution.
MAX_SALTED_KEYS = 10_000
# Expected number of sampled rows for a key at the hot-key threshold. Determines the sampling rate.
_HOT_KEY_SAMPLE_HITS = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table that has few rows per key ('inner', 'left' or 'left_semi').

    Spark broadcasts a small lookup. A small fact table cannot overload a task, so its join keys are broadcast to
    pre-filter the lookup before the shuffle. If both sides are large, hot keys are salted.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        joined = facts.join(lookup, keys, how)
    elif fits_broadcast(facts):
        joined = facts.join(
            lookup.join(F.broadcast(facts.select(keys).distinct()), keys, "left_semi"),
            keys,
            how,
        )
    else:
        joined = salted_join(facts, lookup, keys, how)
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, splitting each hot key into salt buckets in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the whole row, so it is deterministic
    across task retries. Exact duplicates get the same salt, so aggregate them first.
    """
    keys = list(keys)
    row_hash = F.xxhash64(*facts.columns)
    stride = max(rows_per_piece // _HOT_KEY_SAMPLE_HITS, 1)
    hot_keys = F.broadcast(
        facts.filter(F.pmod(row_hash, F.lit(stride)) == 0)
        .groupBy(F.xxhash64(*keys).alias("_hot_key"))
        .agg(
            F.least(
                F.ceil(F.count("*") * stride / rows_per_piece), F.lit(MAX_SALT_BUCKETS)
            ).alias("_pieces")
        )
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        # Join on the key hash so that null keys, which a left join must keep, can also be salted.
        hashed = df.withColumn("_hot_key", F.xxhash64(*keys))
        return (
            hashed.join(hot_keys, "_hot_key", "left")
            .fillna({"_pieces": 1})
            .drop("_hot_key")
        )

    salted_facts = with_bucket_count(facts).withColumn(
        "_salt", F.pmod(row_hash, F.col("_pieces"))
    )
    replicated_lookup = with_bucket_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    return (
        salted_facts.drop("_pieces")
        .join(replicated_lookup.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )
