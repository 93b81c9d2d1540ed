"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees on lexical features.

Spark ML fits the trees on a bounded sample of labelled URLs. They are then compiled to one SQL expression, so
classifying a table is a single projection that runs entirely in the JVM without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import collection_literal
from shoptrail.llm.columns import ascii_lower, text_or_empty
from shoptrail.llm.sampling import bounded_sample
from shoptrail.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, pharmacy, adult, piracy, lending and advertising sites.
SPAM_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots", "lottery"),
    *("pills", "viagra", "cialis", "porn", "xxx", "adult", "escort"),
    *("warez", "torrent", "keygen", "payday", "ads", "adserver", "popunder"),
)

# Number of most frequent suffixes to keep statistics for. All others are treated as unseen.
MAX_SUFFIXES = 256
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        domain = ascii_lower(F.lit(self.host))
        return (
            (host == domain) | host.endswith(F.concat(F.lit("."), domain))
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class SuffixStatistics:
    """The overall block rate of the labelled URLs, plus the block rate and relative frequency of each common suffix."""

    overall_rate: float = 0.0
    rates: dict[str, float] = field(default_factory=dict)
    shares: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. The block probability is a SQL expression over the ``lexical_features`` columns."""

    suffixes: SuffixStatistics
    probability_sql: str


def url_parts(url: Column) -> dict[str, Column]:
    """Parse a URL into ``host`` (ASCII lower-cased), ``path``, ``query`` and ``suffix`` (the host's last label).

    All four are empty if the URL has no ``://``. The result also includes the original ``url``.
    """
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    suffix = F.substring_index(F.substring_index(host, ".", -1), ":", 1)
    return {"url": url, "host": host, "path": path, "query": query, "suffix": suffix}


def lexical_features(suffixes: SuffixStatistics) -> dict[str, Column]:
    """Build the model's numeric features from the ``url_parts`` columns. Features are never null."""

    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def match_ratio(part: str, pattern: str) -> Column:
        return count_matches(part, pattern) / F.greatest(F.length(part), F.lit(1))

    def lookup_by_suffix(mapping: dict[str, float], default: float) -> Column:
        return F.coalesce(
            F.try_element_at(
                collection_literal(mapping, "map<string,double>"), "suffix"
            ),
            F.lit(default),
        )

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length("query"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "url_digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "host_hyphens": count_matches("host", "-"),
        "escapes": count_matches("url", "[%@~]"),
        "url_entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count_matches("query", "[^&;]+"),
        "numeric_parameters": count_matches("query", "=[0-9]+(?![^&;])"),
        "suffix_length": F.length("suffix"),
        "suffix_block_rate": lookup_by_suffix(suffixes.rates, suffixes.overall_rate),
        "suffix_share": lookup_by_suffix(suffixes.shares, 0.0),
    }


def label_by_host_words(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if any host token is in ``spam_words``."""
    host_tokens = F.split(url_parts(text_or_empty("url"))["host"], "[^a-z]+")
    blocklist = collection_literal(list(spam_words), "array<string>")
    return pages.select(
        "url", F.arrays_overlap(host_tokens, blocklist).alias("blocked")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> UrlModel:
    """Fit gradient-boosted trees on at most ``max_rows`` rows of ``url`` and the boolean label ``blocked``.

    Rows with a null in either column are dropped. With only one class, the model always predicts that class. With no
    training rows, it allows every URL.
    """
    valid_df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample_df = checkpoint(
        bounded_sample(valid_df, "url", max_rows, seed).withColumns(
            url_parts(F.col("url"))
        )
    )
    suffixes = _suffix_statistics(sample_df)
    if suffixes.overall_rate in (0, 1):
        return UrlModel(suffixes, f"{suffixes.overall_rate}D")

    features = lexical_features(suffixes)
    feature_names = list(features)
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        sample_df.withColumns(features)
    )
    gbt = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=seed)
    model = gbt.fit(checkpoint(vectors.select("features", "label")))
    margin_sql = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return UrlModel(suffixes, f"1 / (1 + exp(-2 * ({margin_sql})))")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    threshold: float = 0.5,
    key: str = "page_id",
) -> DataFrame:
    """Classify each row's URL, returning ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, ``rule`` is null and
    the URL is blocked if its model score is at least ``threshold``. A null URL is scored as an empty string.
    """
    parsed_df = pages.select(F.col(key).alias("key"), "url").withColumns(
        url_parts(text_or_empty("url"))
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    scored_df = parsed_df.withColumns(lexical_features(model.suffixes)).withColumns(
        {
            "match": F.coalesce(*matches, F.lit(None).cast("array<string>")),
            "block_score": F.expr(model.probability_sql),
        }
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    rule = F.col("match")[0]
    verdict = F.coalesce(F.col("match")[1], model_verdict)
    return scored_df.select(
        F.col("key").alias(key),
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_score",
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""
    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )


def _suffix_statistics(sample_df: DataFrame) -> SuffixStatistics:
    n_rows, prior = sample_df.agg(F.count("*"), F.avg("label")).first()
    counts_df = sample_df.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label"))
    top_suffixes = (
        counts_df.orderBy(F.desc("n"), "suffix").limit(MAX_SUFFIXES).collect()
    )
    return SuffixStatistics(
        prior or 0.0,
        {
            suffix: (blocked + SUFFIX_SMOOTHING * prior) / (n + SUFFIX_SMOOTHING)
            for suffix, n, blocked in top_suffixes
        },
        {suffix: n / n_rows for suffix, n, _ in top_suffixes},
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree of a Spark ML debug string to SQL. Each line starts with If, Else or Predict."""
    line = next(lines).strip()
    split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return f"{float(line.removeprefix('Predict:'))}D"
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
