"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised.  The exponent is found by
bisection: the most even mixture in which no source is repeated more than a
limit, or the least even one that reaches a target entropy.  The token budget
defaults to the smallest that holds every document once, so mixing repeats
small sources and loses nothing; a smaller budget cuts large ones.

Each source is read in passes.  A pass is a permutation of the source's blocks
of documents; whole passes are taken while the source's budget lasts, the last
one up to the budget.  ``mix_position`` orders the result so that any stretch
of it holds the sources at their weights.

Defined cases: a null source is a source of its own.  Documents without words,
and so sources without any, cost no budget and appear in the first pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.llm.common import free_name, persisted, read_table, text_or_empty

MAX_REPEATS = 2.0
BISECTION_POINTS = 16
BISECTION_PASSES = 5


def word_count(text_col: str) -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def _mixtures(sources: DataFrame, total: int, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent, (normaliser, entropy in nats, budget per token of the corpus that holds every document once)."""
    log_share = F.log(F.col("tokens") / F.lit(float(total)))
    sums = [f(F.exp(log_share * e), log_share) for e in exponents for f in (lambda w, _: F.sum(w), lambda w, s: F.sum(w * s))]
    *found, largest = sources.filter("tokens > 0").agg(*[c.alias(f"s{i}") for i, c in enumerate(sums)], F.max(log_share)).first()
    out = []
    for e, norm, tilted in zip(exponents, found[::2], found[1::2], strict=True):
        out.append((norm, math.log(norm) - e * tilted / norm, norm * math.exp(largest * (1 - e))))
    return out


def _bisect(holds: Callable[[list[float]], list[bool]]) -> float:
    """The smallest exponent in [0, 1] from which a condition holds; each pass halves the range four times."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        points = [low + (high - low) * i / BISECTION_POINTS for i in range(BISECTION_POINTS + 1)]
        first = next((i for i, ok in enumerate(holds(points)) if ok), BISECTION_POINTS)
        if first == 0:
            return points[0]
        low, high = points[first - 1], points[first]
    return high


def source_weights(sources: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """``sources`` (source_key, tokens) with weight and repeats, the number of passes its budget pays for."""
    total, smallest = sources.filter("tokens > 0").agg(F.sum("tokens"), F.min("tokens")).first()
    if not total:
        return sources.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))

    def most_repeats(exponents: list[float]) -> list[bool]:
        found = _mixtures(sources, total, exponents)
        return [
            (smallest / total) ** (e - 1) / norm * (budget / total if budget else once) <= max_repeats * (1 + 1e-9)
            for e, (norm, _, once) in zip(exponents, found, strict=True)
        ]

    def too_uneven(exponents: list[float]) -> list[bool]:
        return [entropy <= min_entropy for _, entropy, _ in _mixtures(sources, total, exponents)]

    exponent = _bisect(most_repeats if min_entropy is None else too_uneven)
    norm, _, once = _mixtures(sources, total, [exponent])[0]
    share = F.col("tokens") / F.lit(float(total))
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)) / F.lit(norm)).otherwise(0.0)
    scale = budget / total if budget else once
    # Rounded, so that a source whose budget is exactly its size gets one whole pass.
    repeats = F.when(F.col("tokens") > 0, F.round(F.col("weight") / share * F.lit(scale), 9)).otherwise(1.0)
    return sources.withColumn("weight", weight).withColumn("repeats", repeats)


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", size: Column | None = None,
                text_col: str = "text", max_repeats: float = MAX_REPEATS, min_entropy: float | None = None,
                budget: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` repeated or cut to the mixture, with the columns tokens, weight, pass_no and mix_position.

    ``size`` gives a document's tokens; words by default.  The four columns
    replace input columns of the same name.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key, block, before = (free_name(docs, c) for c in ("source_key", "block", "before"))
    repeats, source_tokens, within = (free_name(docs, c) for c in ("repeats", "source_tokens", "within"))
    dealt = (
        docs.withColumn("tokens", size if size is not None else word_count(text_col))
        .withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")))
        .withColumn(block, F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)))
    )
    sizes = persisted(dealt.groupBy(F.col(key).alias("source_key"), F.col(block).alias("block")).agg(F.sum("tokens").alias("block_tokens")))
    sources = persisted(sizes.groupBy("source_key").agg(F.sum("block_tokens").alias("tokens")))
    weights = source_weights(sources, max_repeats, min_entropy, budget).withColumnRenamed("tokens", "source_tokens")

    passes = F.sequence(F.lit(0), F.greatest(F.ceil("repeats") - 1, F.lit(0)).cast("int"))
    order = Window.partitionBy("source_key", "pass_no").orderBy(F.xxhash64("block", "pass_no", F.lit(seed)), "block")
    plan = (
        sizes.join(weights, "source_key")
        .withColumn("pass_no", F.explode(passes))
        .withColumn("before", F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(F.col("source_key").alias(key), F.col("block").alias(block), "weight", F.col("repeats").alias(repeats),
                F.col("source_tokens").alias(source_tokens), "pass_no", F.col("before").alias(before))
    )
    in_block = Window.partitionBy(key, block).orderBy(F.xxhash64(F.col(id_col), F.lit(seed + 1)), id_col)
    start = F.col("pass_no") * F.col(source_tokens) + F.col(before) + F.col(within)
    end = F.col(repeats) * F.col(source_tokens)
    own = [c for c in docs.columns if c.lower() not in ("tokens", "weight", "pass_no", "mix_position")]
    return (
        dealt.select(*own, "tokens", key, block)
        .withColumn(within, F.coalesce(F.sum("tokens").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(plan, [key, block])
        .filter((start < end) | ((F.col("tokens") == 0) & (F.col("pass_no") == 0)))
        .withColumn("mix_position", F.coalesce(F.try_divide(start.cast("double"), end), F.lit(0.0)))
        .select(*own, "tokens", "weight", "pass_no", "mix_position")
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed across its sources: each document's passes and its place in the mixture."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs).select("doc_id", "source", "tokens", "weight", "pass_no", "mix_position")
