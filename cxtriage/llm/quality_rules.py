"""Quality rules learnt as a decision list.

Texts are measured by a few statistics.  Sequential covering learns rules from
labelled documents: a rule grows by the threshold condition that gains most
on one part of the labels, is pruned on the other part, and is kept while it
is precise; the documents it covers are set aside and the next rule is learnt.
The list becomes one ordered Spark conditional expression.

Every step of the learning is an aggregate over all labelled documents, and
only counts by condition reach the driver.

Defined cases: a null text has no words and fails the base rule.  Without
labels, or without bad documents, the list is empty and the base rule decides
alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import SPACE, persisted, read_table, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# What the conditions compare, as SQL over the counts.
STATISTICS = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "exclamations_per_word": "try_divide(n_exclamations, n_words)",
    "capitals_per_character": "try_divide(n_capitals, word_chars)",
    "characters_per_word": "try_divide(word_chars, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "cast(n_dup_lines as double)",
}
THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
# The smoothed share of bad documents a rule must reach on the labels it was not grown on.
MIN_PRECISION = 0.85

Condition = tuple[str, str, float]


def _count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules are made of; they replace columns of the same name."""
    text = text_or_empty(text_col)
    solid = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))
    counted = docs.withColumns({
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_exclamations": _count_characters(text, "!"),
        "n_capitals": _count_characters(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "word_hashes": F.transform(words, lambda w: F.xxhash64(w)),
    })
    # Each array is a column of its own, so that no lambda computes it again.
    size = F.size("word_hashes")
    windowed = counted.withColumn("windows", F.when(size >= 3, F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.xxhash64(F.get("word_hashes", i), F.get("word_hashes", i + 1), F.get("word_hashes", i + 2)),
    )))
    in_order = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    marked = windowed.withColumn("in_order", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order))
    # Neighbours in window order with the same window: all words of both are repeated.
    equal = F.filter(
        F.zip_with("in_order", F.slice("in_order", F.lit(2), F.size("in_order")), lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"]))),
        lambda pair: pair.isNotNull(),
    )
    repeated = F.array_distinct(F.flatten(F.transform(F.flatten(equal), lambda at: F.array(at, at + 1, at + 2))))
    return marked.withColumns({
        "n_words": size.cast("long"),
        "n_repeat_words": F.coalesce(F.when(F.col("in_order").isNotNull(), F.size(repeated)), F.lit(0)).cast("long"),
    }).drop("word_hashes", "windows", "in_order")


def fails_base_rule() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def holds(rule: Sequence[Condition]) -> Column:
    """Whether all conditions of a rule hold; a missing statistic fails them."""
    out = F.lit(True)
    for name, sign, threshold in rule:
        value = F.expr(STATISTICS[name])
        out = out & F.coalesce(value >= threshold if sign == ">=" else value < threshold, F.lit(False))
    return out


def _grow(rest: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """A rule that gains as much information on bad documents as each further condition can."""
    rule: list[Condition] = []
    slots = F.array(*[
        F.struct(F.lit(name).alias("name"), sum((F.coalesce(F.expr(STATISTICS[name]) >= t, F.lit(False)).cast("int") for t in cuts), F.lit(0)).alias("slot"))
        for name, cuts in thresholds.items()
    ])
    while len(rule) < MAX_CONDITIONS:
        counts = rest.filter(holds(rule)).select("bad", F.explode(slots).alias("s")).groupBy("s.name", "s.slot").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        ).collect()
        best, best_gain = None, 0.0
        for name, cuts in thresholds.items():
            own = [r for r in counts if r["name"] == name]
            bad, good = sum(r["bad"] for r in own), sum(r["good"] for r in own)
            for i, cut in enumerate(cuts, 1):
                above = [sum(r[k] for r in own if r["slot"] >= i) for k in ("bad", "good")]
                for sign, (b, g) in ((">=", above), ("<", (bad - above[0], good - above[1]))):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = (name, sign, cut), gain
        if best is None:
            break
        rule.append(best)
    return rule


def learn_rules(labelled: DataFrame, id_col: str = "doc_id") -> list[list[Condition]]:
    """The decision list for what the base rule lets pass; ``labelled`` has the counts of ``measure_texts`` and a boolean ``bad``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals", "n_dup_lines", "n_repeat_words"]
    rows = persisted(labelled.filter(~fails_base_rule()).select("bad", *counts, (F.pmod(F.xxhash64(id_col), F.lit(3)) > 0).alias("growing")))
    places = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    # Cut points come from both classes, as the bad documents may be few.
    found = rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(s), places, 1000).alias(n) for n, s in STATISTICS.items()]).collect()
    thresholds = {n: sorted({t for r in found for t in r[n] or ()}) for n in STATISTICS}
    rules: list[list[Condition]] = []
    rest = rows
    while len(rules) < MAX_RULES:
        rule = _grow(rest.filter("growing"), thresholds)
        if not rule:
            break
        tried = rest.filter("not growing").agg(*[
            F.count_if(holds(rule[:n]) & condition).alias(f"{kind}{n}")
            for n in range(1, len(rule) + 1) for kind, condition in (("bad", F.col("bad")), ("good", ~F.col("bad")))
        ]).first()
        precision = [(tried[f"bad{n}"] + 1) / (tried[f"bad{n}"] + tried[f"good{n}"] + 2) for n in range(1, len(rule) + 1)]
        if max(precision) < MIN_PRECISION:
            break
        rule = rule[: precision.index(max(precision)) + 1]
        rules.append(rule)
        rest = rest.filter(~holds(rule))
    return rules


def rejecting_rule(rules: Sequence[Sequence[Condition]]) -> Column:
    """The text of the first rule that holds, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(holds(rule), " and ".join(f"{name} {sign} {threshold:.6g}" for name, sign, threshold in rule)).otherwise(out)
    return out


def apply_rules(measured: DataFrame, rules: Sequence[Sequence[Condition]]) -> DataFrame:
    """``measured`` with base_failed, rejected_by and kept."""
    return measured.withColumns({"base_failed": fails_base_rule(), "rejected_by": rejecting_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every document and whether the rules learnt from the labels keep it."""
    measured = persisted(measure_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text"))
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).filter("quality is not null")
    labelled = measured.join(labels, "doc_id").withColumn("bad", F.col("quality") == 0)
    return apply_rules(measured, learn_rules(labelled)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )
