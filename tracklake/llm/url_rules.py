"""URL filtering with a curated list and association rules mined from labels by FP-growth.

This module uses only DataFrame expressions and MLlib, so no Python runs on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.operators.joins import find_hot_keys, lookup, tiled_join
from tracklake.operators.ranking import first_per_group
from tracklake.scratch import checkpoint
from tracklake.session import get_shuffle_partitions

VERDICTS = ("allow", "block")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _extract_url_part(url: Column | str, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_idx)


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Split a URL into distinct lower-case word and number tokens, prefixed as in ``host:shop``."""

    def tokenize_part(prefix: str, group_idx: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_idx)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(prefix), word)
        )

    return F.concat(
        tokenize_part("host:", 1), tokenize_part("path:", 2), tokenize_part("query:", 3)
    )


def match_listed_rule(
    host: Column, path: Column, listed_rules: Sequence[ListedRule]
) -> Column:
    """Return the longest matching rule as a struct of ``rule`` and ``verdict``, or null.

    Block rules take precedence over allow rules of the same length.
    """
    by_priority = sorted(
        listed_rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in by_priority
    )
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def _match_rules(
    df: DataFrame, rules: DataFrame, join_fn: Callable = lookup
) -> DataFrame:
    """Join each row to every rule whose ``combination`` is a subset of the row's ``tokens``.

    The rules form an inverted index, keyed by each rule's rarest ``token``.
    """
    probes = df.withColumn("token", F.explode("tokens"))
    return join_fn(probes, rules, ["token"]).filter(
        "size(array_except(combination, tokens)) = 0"
    )


def _find_frequent_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Return the tokens that occur in at least ``min_count`` examples."""
    return (
        examples.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") >= min_count)
    )


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Build one basket per example, with its ``label`` and sorted frequent ``tokens``."""
    tokens = examples.select("url", "label", F.explode_outer("tokens").alias("token"))
    token_if_frequent = F.when(F.col("frequency").isNotNull(), F.col("token"))
    return (
        lookup(tokens, frequent_tokens, ["token"], "left")
        .groupBy("url", "label")
        .agg(F.sort_array(F.collect_list(token_if_frequent)).alias("tokens"))
        .drop("url")
    )


def _with_rule_counts(rules: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Add each rule's ``hits`` and ``errors``, and the size of the ``longest`` basket it matches.

    ``basket_counts`` contains the distinct baskets, each with its ``count``.
    """
    is_correct = F.col("label") == F.col("verdict")
    return (
        _match_rules(basket_counts, checkpoint(rules), tiled_join)
        .groupBy(rules.columns)
        .agg(
            F.sum(is_correct.cast("int") * F.col("count")).alias("hits"),
            F.sum((~is_correct).cast("int") * F.col("count")).alias("errors"),
            F.max(F.size("tokens")).alias("longest"),
        )
    )


def _extend_rules(rules: DataFrame) -> DataFrame:
    """Generate Apriori candidates that are one token longer than ``rules``.

    Removing any one token from a candidate must give a rule in ``rules``. ``errors_before`` is the
    minimum error count among those shorter rules.
    """
    split_rules = rules.selectExpr(
        "verdict",
        "array_remove(combination, array_max(combination)) AS stem",
        "array_max(combination) AS own",
    )
    subsets = (
        tiled_join(
            split_rules,
            split_rules.withColumnRenamed("own", "added"),
            ["verdict", "stem"],
        )
        .filter("own < added")
        .selectExpr("verdict", "concat(stem, array(own, added)) AS longer")
        .selectExpr(
            "*",
            "explode(transform(longer, t -> array_remove(longer, t))) AS combination",
        )
    )
    return (
        lookup(subsets, rules, ["combination", "verdict"])
        .groupBy("longer", "verdict")
        .agg(
            F.count("*").alias("n_parts"),
            F.min(F.struct("frequency", "token")).alias("rarest"),
            F.min("errors").alias("errors_before"),
        )
        .filter("n_parts = size(longer)")
        .selectExpr("longer AS combination", "verdict", "rarest.*", "errors_before")
    )


def _mine_long_basket_rules(
    basket_counts: DataFrame,
    frequent_tokens: DataFrame,
    min_count: float,
    basket_size: int,
) -> Iterator[DataFrame]:
    """Yield rules and their counts, level by level, for baskets longer than ``basket_size``.

    A token that removes no errors from a rule removes none from its extensions either. Those rules
    are at least as confident without the token, so pruning them preserves the most general rules.
    """
    if basket_counts.filter(F.size("tokens") > basket_size).isEmpty():
        return
    candidates = frequent_tokens.select(
        F.array("token").alias("combination"),
        F.explode(F.lit(list(VERDICTS))).alias("verdict"),
        "frequency",
        "token",
    )
    is_eligible = (F.col("hits") >= min_count) & (F.col("longest") > basket_size)
    rules = checkpoint(_with_rule_counts(candidates, basket_counts).filter(is_eligible))
    while not rules.isEmpty():
        yield rules
        extended_rules = _with_rule_counts(
            _extend_rules(rules.filter("errors > 0")), basket_counts
        )
        rules = checkpoint(
            extended_rules.filter(is_eligible).filter("errors < errors_before")
        )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that extend another rule with the same verdict without improving confidence."""
    join_keys = ["combination", "verdict"]
    candidates = rules.selectExpr(
        "combination AS tokens", "verdict AS label", "confidence AS own"
    )
    redundant = _match_rules(candidates, rules, tiled_join).filter(
        "label = verdict AND size(combination) < size(tokens) AND confidence >= own"
    )
    return rules.join(
        redundant.select("tokens", "label").toDF(*join_keys), join_keys, "left_anti"
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_examples: int = 5,
    basket_size: int = 12,
) -> DataFrame:
    """Mine token combinations that predict the ``verdict`` of each ``url`` in ``labelled_urls``.

    Each rule has a ``combination``, a ``verdict``, the ``token`` it is indexed by, its ``support``
    (the fraction of all examples it matches correctly, which must number at least
    ``min_examples``) and its ``confidence`` (the fraction of its matches that are correct).

    Every rule that meets the thresholds is returned, unless a subset of its tokens is at least as
    confident. FP-growth enumerates every subset of a frequent itemset, so it only handles URLs with
    up to ``basket_size`` frequent tokens; longer ones are mined level by level. All rules are
    evaluated on all examples, so ``basket_size`` affects the cost but never the result.

    Rows are deduplicated, and those with a null URL or an unknown verdict are ignored. The result
    is empty if there are no examples.
    """
    examples = checkpoint(
        labelled_urls.filter(
            F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS)
        )
        .select("url", F.col("verdict").alias("label"))
        .distinct()
        .withColumn("tokens", tokenize_url("url"))
    )
    total = max(examples.count(), min_examples, 1)
    min_count = max(min_support * total, min_examples - 0.5)
    frequent_tokens = checkpoint(_find_frequent_tokens(examples, min_count))
    baskets = checkpoint(_build_baskets(examples, frequent_tokens))
    basket_counts = checkpoint(baskets.groupBy("tokens", "label").count())
    # Keep long baskets as label-only rows, since FP-growth computes support from the row count.
    short_basket = F.when(F.size("tokens") <= basket_size, F.col("tokens")).otherwise(
        F.array()
    )
    fp_growth = FPGrowth(
        minSupport=min_count / total,
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(labelled_urls.sparkSession),
    )
    rule_tokens = (
        fp_growth.fit(
            baskets.select(F.array_append(short_basket, F.col("label")).alias("items"))
        )
        .associationRules.selectExpr(
            "sort_array(antecedent) AS combination",
            "consequent[0] AS verdict",
            "explode(antecedent) AS token",
        )
        .filter(F.col("verdict").isin(*VERDICTS))
    )
    indexed_rules = (
        lookup(rule_tokens, frequent_tokens, ["token"])
        .groupBy("combination", "verdict")
        .agg(F.min_by("token", F.struct("frequency", "token")).alias("token"))
    )
    long_basket_rules = _mine_long_basket_rules(
        basket_counts, frequent_tokens, min_count, basket_size
    )
    support = (F.col("hits") / total).alias("support")
    confidence = F.expr("hits / (hits + errors)").alias("confidence")
    scored_rules = (
        rules.select("combination", "verdict", "token", support, confidence)
        for rules in (
            _with_rule_counts(indexed_rules, basket_counts),
            *long_basket_rules,
        )
    )
    confident_rules = reduce(DataFrame.union, scored_rules).filter(
        F.col("confidence") >= min_confidence
    )
    return checkpoint(_prune_redundant_rules(checkpoint(confident_rules.distinct())))


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify each page's ``url`` using ``listed_rules``, falling back to ``mined_rules``.

    Adds ``host``, ``path``, ``rule`` (the longest matching listed rule), ``verdict``, and the
    ``combination`` and ``confidence`` of the best matching mined rule. Mined rules are ranked by
    confidence, then support, then block before allow. Pages that match no rule are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and no tokens. Duplicate rows
    are preserved and get the same verdict. ``listed_rules`` is inlined into the query plan, so it
    is intended for at most a few hundred hand-written exceptions.
    """
    parsed = stash_columns(
        pages, url="url", host=extract_host("url"), path=extract_path("url")
    )
    urls = parsed.select("url").distinct().withColumn("tokens", tokenize_url("url"))
    order_by = [
        F.desc("confidence"),
        F.desc("support"),
        F.desc("verdict"),
        "combination",
    ]
    best_matches = first_per_group(_match_rules(urls, mined_rules), ["url"], order_by)
    classified = lookup(
        parsed, best_matches, ["url"], "left", find_hot_keys(parsed, ["url"])
    )
    classified = classified.withColumn(
        "listed", match_listed_rule(F.col("host"), F.col("path"), listed_rules)
    )
    verdict = F.coalesce("listed.verdict", "verdict", F.lit("allow")).alias("verdict")
    output_cols = ("host", "path", "listed.rule", verdict, "combination", "confidence")
    return restore_columns(pages, classified, *output_cols)
