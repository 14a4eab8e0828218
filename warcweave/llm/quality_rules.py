"""Document quality by a learned decision list over text statistics.

Sequential covering learns one rule at a time from labelled documents: it adds the threshold that best
separates the bad documents still covered, then drops conditions that don't hold up on documents set
aside, and goes on with what no rule covers yet. Every step is one aggregate of counts by feature and
threshold, so all labelled rows take part. The rules are ordered, readable Spark conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm.scratch import written

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[ \t-\r]+"

#: Ratios that the rules may test, from the statistics of :func:`text_statistics`.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations_a_word": "n_exclamations / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with counts over its whole text.

    Words are runs without ASCII white space. ``n_symbols`` counts ``# * $ % & | < >``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the words in runs of three
    that the text has at least twice. A null text counts as empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    df = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(_SPACE))
    df = df.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES)))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""))
    runs = F.greatest(F.size("words") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("words", F.lit(k), runs).alias(f"w{k}") for k in (1, 2, 3)))
    df = df.withColumn("runs", F.transform(triples, lambda x: F.xxhash64(x["w1"], x["w2"], x["w3"])))

    # equal runs of words become neighbours when sorted
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.arrays_zip(F.col("runs").alias("run"), F.sequence(F.lit(0), F.size("runs") - 1).alias("place")))
    df = df.withColumn("placed", F.when(repeats, placed))
    neighbours = F.arrays_zip(F.slice("placed", F.lit(1), F.size("placed") - 1).alias("a"), F.slice("placed", F.lit(2), F.size("placed") - 1).alias("b"))
    equal = F.filter(neighbours, lambda x: x["a"]["run"] == x["b"]["run"])
    places = F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["a"]["place"], x["b"]["place"]))))
    in_runs = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))

    def without(pattern: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": without("[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("placed").isNull(), 0).otherwise(F.size(in_runs)),
        "n_lines": F.size("lines"),
        "n_capitals": without("[A-ZÀ-ÖØ-Þ]+"),
        "n_exclamations": without("!+"),
    }
    return df.select("row", *(value.cast("long").alias(name) for name, value in counts.items()))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def rejected(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that a document meets, else 0; over :func:`text_statistics`."""
    out = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(x.holds() for x in rule), number).otherwise(out)
    return out


def _all(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def learned_rules(
    examples: DataFrame, quantiles: int = 32, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.95, least_covered: int = 5
) -> list[Rule]:
    """Rules that reject bad documents, from statistics with an integer column ``good`` (1 or 0) and a ``doc_id``.

    Two thirds of the examples, by id, grow the rules and one third prunes them. A rule is only kept if
    ``least_precision`` of the documents it rejects are bad, among ``least_covered`` or more. Rows with
    a null ``good`` are ignored; without bad examples there are no rules.
    """
    names = list(FEATURES)
    examples = examples.where("good is not null")
    tails = [2.0**-k / quantiles for k in range(1, 8)]
    steps = sorted({*(i / quantiles for i in range(quantiles + 1)), *tails, *(1 - x for x in tails)})
    found = examples.groupBy((F.col("good") == 0).alias("bad")).agg(*(F.percentile_approx(F.expr(FEATURES[x]), steps, 10_000).alias(x) for x in names)).collect()
    if not any(x.bad for x in found):
        return []
    good, bad = ([next((x[name] for x in found if x.bad == side), []) for name in names] for side in (False, True))
    thresholds = [_thresholds(*x) for x in zip(good, bad, strict=True)]
    codes = F.array(*(_code(F.expr(FEATURES[name]), t) for name, t in zip(names, thresholds, strict=True)))
    table = written(examples.select((F.col("good") == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"), codes.alias("codes")), "examples")

    def holds(condition: Condition) -> Column:
        # a value above the k-th threshold has a code over k
        i = names.index(condition.feature)
        code, k = F.col("codes")[i], thresholds[i].index(condition.threshold)
        return code > k if condition.above else code <= k

    rules: list[Rule] = []
    open_rows = table
    while len(rules) < most_rules:
        rule = _pruned(_grown(open_rows.where("grows"), names, thresholds, holds, most_conditions), open_rows.where("not grows"), holds)
        if not rule:
            break
        bad, n = open_rows.where(_all(map(holds, rule))).agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
        if n < least_covered or bad < least_precision * n:
            break
        rules.append(rule)
        open_rows = open_rows.where(~_all(map(holds, rule)))
    return rules


def _thresholds(good: list[float], bad: list[float]) -> list[float]:
    """Places to part values at, from the ascending quantiles of good and of bad examples.

    These are the middles between neighbours, and the edges of the good examples' quantiles. The edges
    part off all bad values beyond the good ones, however few they are and however far the last one lies.
    """
    values = sorted({*good, *bad})
    half = len(good) // 2
    return sorted({*((a + b) / 2 for a, b in zip(values, values[1:], strict=False)), *(math.nextafter(x, -math.inf) for x in good[:half]), *good[half:]})


def _code(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds the value is above."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda x: x < value))


def _grown(rows: DataFrame, names: list[str], thresholds: list[list[float]], holds, most_conditions: int) -> Rule:
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        counts = rows.select("bad", F.posexplode("codes").alias("feature", "code")).groupBy("feature", "code").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        best = _best_condition(counts, names, thresholds)
        if not best:
            break
        rule.append(best[0])
        if best[1]:
            break
        rows = rows.where(holds(best[0]))
    return tuple(rule)


def _best_condition(counts: list, names: list[str], thresholds: list[list[float]]) -> tuple[Condition, bool] | None:
    """The condition with the highest information gain on bad documents, and whether it leaves no good ones.

    Of thresholds that do equally well, it takes the one farthest from the documents that it keeps.
    """
    best, best_gain = None, 1e-9
    for i, name in enumerate(names):
        cells = {row.code: (row.bad, row.n) for row in counts if row.feature == i}
        bad, n = (sum(x[k] for x in cells.values()) for k in (0, 1))
        if not bad:
            continue
        low_bad = low_n = 0
        for k, threshold in enumerate(thresholds[i]):
            low_bad, low_n = low_bad + cells.get(k, (0, 0))[0], low_n + cells.get(k, (0, 0))[1]
            for above, p, m in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                gain = p * (math.log2(p / m) - math.log2(bad / n)) if p else 0
                if gain > best_gain or above and best and gain == best_gain and best[0].feature == name and best[0].above:
                    best, best_gain = (Condition(name, above, threshold), p == m), gain
    return best


def _pruned(rule: Rule, rows: DataFrame, holds) -> Rule:
    """The shortest beginning of the rule that does best on other documents; nothing if none does well."""
    if not rule:
        return rule
    parts = [rule[: k + 1] for k in range(len(rule))]
    sums = rows.agg(*(F.coalesce(F.sum(F.when(_all(map(holds, part)), value)), F.lit(0)) for part in parts for value in (F.col("bad"), F.lit(1)))).first()
    worth = [(2 * bad - n) / n if n else -1 for bad, n in zip(sums[::2], sums[1::2], strict=True)]
    best = max(worth)
    return parts[worth.index(best)] if best > 0 else ()


def labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the documents that have a label in ``labels(doc_id, quality)``."""
    rows = statistics.select(F.col("row.doc_id").alias("doc_id"), *(c for c in statistics.columns if c != "row"))
    return rows.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document; ``rule`` is the number of the rule that rejects it, else 0."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    statistics = text_statistics(docs)
    narrow = written(statistics.withColumn("row", F.struct("row.doc_id")), "statistics")
    rule = rejected(learned_rules(labelled(narrow.where(~base_failed()), spark.read.parquet(f"{sf_dir}/labels.parquet"))))
    judged = narrow.withColumn("rule", rule).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
