"""How corpus filters overlap: what each one removes under every order of applying them.

Spark judges each document once and counts the documents of each part by the
set of filters they fail.  Those few counts become a decision diagram: one
level for each filter, each node weighted by its documents.  Swapping two
neighbouring levels gives the diagram of another order, and a chain of single
swaps visits all orders.  In each, the path on which every filter is passed
tells what a step removes and what it keeps.

The filters, in a null text counted as empty:

* A: fewer than 200 words
* B: under half of the words are different ones
* C: over 3 % of the characters are capitals A to Z
* D: has one of the characters ``#$%&*|``
* E: a document with a smaller id has the same text

Defined cases: a null part is the empty string; a document without a label is
neither good nor toxic, one with several has what any of them says; of rows
that repeat an id and its text, one passes E; a row without an id passes E only
where no row with the text has one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import read_table, ship_package, text_or_empty

FILTERS = "ABCDE"
COUNTS = ["docs", "good", "toxic"]
_COPY = 1 << FILTERS.index("E")


def text_failures(text: F.Column) -> F.Column:
    """The filters A to D that a text fails, one bit each."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"))
    failed = F.transform(
        F.array(measured),
        lambda m: F.when(m["words"] < 200, 1).otherwise(0) + F.when(100 * m["different"] < 50 * m["words"], 2).otherwise(0),
    )[0]
    return failed + F.when(100 * capitals.cast("long") > 3 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each part by the set of filters they fail.

    Equal texts fail the same filters A to D, so copies are summed before they
    meet, and the one that passes E is moved to its own set afterwards.
    """
    text = text_or_empty(text_col)
    judged = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"), F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic")
    )
    marked = judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]).withColumn("docs", F.lit(1).cast("long"))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    first = F.min(F.struct(F.col("id").isNull(), "id", "part", *COUNTS))
    copies = marked.groupBy("digest", "failed", "part").agg(first.alias("first"), *sums)
    texts = copies.groupBy("digest", "failed").agg(F.min("first").alias("first"), F.collect_list(F.struct("part", *COUNTS)).alias("parts"))
    kept = F.col("first")
    as_copies = F.transform("parts", lambda p: F.struct(p["part"].alias("part"), (F.col("failed") + _COPY).alias("failed"), *(p[c].alias(c) for c in COUNTS)))
    moved = [
        F.struct(kept["part"].alias("part"), (F.col("failed") + bit).alias("failed"), *((sign * kept[c]).alias(c) for c in COUNTS))
        for bit, sign in ((_COPY, -1), (0, 1))
    ]
    return texts.select(F.inline(F.concat(as_copies, F.array(*moved)))).groupBy("part", "failed").agg(*sums)


class Diagram:
    """Documents by failed filters as a decision diagram; equal parts of it are one node.

    A node is (weights, passed, failed), a leaf only (weights,).
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: str = FILTERS):
        self.order = filters
        self.node = cache(lambda passed, failed: (tuple(map(sum, zip(passed[0], failed[0]))), passed, failed))
        nothing = (0,) * len(next(iter(counts.values())))

        def build(level: int, mask: int) -> tuple:
            if level == len(filters):
                return (counts.get(mask, nothing),)
            return self.node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""

        def swapped(node, depth):
            _, passed, failed = node
            if depth:
                return self.node(swapped(passed, depth - 1), swapped(failed, depth - 1))
            return self.node(self.node(passed[1], failed[1]), self.node(passed[2], failed[2]))

        self.root = swapped(self.root, level)
        order = list(self.order)
        order[level : level + 2] = order[level + 1], order[level]
        self.order = "".join(order)

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """Filter, weights removed and weights kept, along the path that passes every filter."""
        node = self.root
        for name in self.order:
            _, passed, failed = node
            yield name, failed[0], passed[0]
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that all orders of ``n`` filters come up once."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        # The last filter walks through the others; at either end they take one step of their own.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down
        down = not down


def audit(counts: dict[int, tuple[int, int, int]]) -> pd.DataFrame:
    """Every step of every order for one part's counts of (documents, good ones, toxic ones) by failed filters."""
    diagram, rows = Diagram(counts), []
    for swap in (None, *neighbour_swaps(len(FILTERS))):
        if swap is not None:
            diagram.swap(swap)
        for step, (name, removed, kept) in enumerate(diagram.steps(), 1):
            rows.append((diagram.order, step, name, kept[0], *removed))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    removed = steps.groupby("filter")["removed"]
    # A filter applied first removes all that fail it, one applied last only what no other removes.
    failing = steps[steps.step == 1].groupby("filter")["removed"].first()
    only = steps[steps.step == len(FILTERS)].groupby("filter")["removed"].first()
    return steps.assign(
        redundant=steps["filter"].map(failing) - steps.removed, unique_fails=steps["filter"].map(only), shapley=removed.transform("sum")
    )


AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step in it."""
    ship_package(docs.sparkSession)
    columns = [c.split()[0] for c in AUDIT.split(", ")]

    def report(part: pd.DataFrame) -> pd.DataFrame:  # at most 32 rows
        counts = {row.failed: (row.docs, row.good, row.toxic) for row in part.itertuples()}
        return audit(counts).assign(part=part.part.iloc[0])[columns]

    return failure_counts(docs, labels, part_col).groupBy("part").applyInPandas(report, AUDIT)


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the five filters remove from each language of the corpus, in all 120 orders."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return audit_filters(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))
