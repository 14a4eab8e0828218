"""Personal data in whole texts: exact patterns, and a classifier for secrets trained without labels.

Addresses, cards and phone numbers have patterns of their own. For other private strings, such as
access tokens, no pattern is sure: labelers that look at the shape, at word lists and at the context
vote on every candidate. Expectation-maximisation estimates from the counts of vote patterns how
reliable each labeler is, and its verdicts train a naive Bayes classifier on features of the spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm.scratch import written

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Quantifiers are possessive and matches begin where a run begins or the last match ended. That finds
# the same matches as the plain patterns, in time that grows with the text's length only.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PRIVATE_WORDS = "token|secret|password|passwd|pwd|passphrase|apikey|(?:api|access|secret|private)[ _-]key|credentials?|iban|ssn|passport|account"

#: Strings that may be private. The first that fits at a place counts.
_CANDIDATE = "|".join(
    (
        # the whole value after a private word, whatever it looks like: in quotes, in groups of digits, or up to a blank
        rf"""(?<=[=:]\s{{0,2}}["']?)(?<=(?i:{PRIVATE_WORDS})["']?\s{{0,2}}[=:]\s{{0,2}}["']?)"""
        r"""(?:(?<=")[^"\n]{3,200}+(?=")|(?<=')[^'\n]{3,200}+(?=')|[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3}+)?(?![A-Za-z0-9])"""
        r"""|[0-9]{2,}+(?:[ -][0-9]{2,}+)++|[^\s"'<>,;]{2,}[^\s"'<>,;.)\]}])""",
        # account numbers in groups of four
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3}+)?(?![A-Za-z0-9])",
        # keys in Base64
        r"(?<![A-Za-z0-9+/_.:-])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_-])",
        # eight or more characters with a digit, as keys, account numbers and serial numbers have
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
    )
)
_CONTEXT = 32
_SPAN = "struct<start:int,kind:int,end:int,from_byte:int,to_byte:int>"
#: Place of the feature that decides alone.
_SURE = 5

#: Texts without a match of these short patterns have no valid span of the kind, and most texts have none.
_SIGNS = {"email": "@", "ip": r"\.[0-9]+\.[0-9]+\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}

PUBLIC_WORDS = "version|license|licence|isbn|issn|doi|page|chapter|figure|section|since|until|copyright|commit"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _before(values: Column, fold: Callable[[Column], Column]) -> Column:
    """For each value the fold of all values in front of it.

    Folds of blocks of 64 values are made first, so the time hardly grows faster than the array.
    """

    def fill(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(v), 6)), lambda b: fold(F.slice(v, b * 64 + 1, F.lit(64))))
        earlier = _with(blocks, lambda b: F.transform(b, lambda _, i: fold(F.slice(b, F.lit(1), i))))
        return _with(earlier, lambda e: F.transform(v, lambda _, i: fold(F.array(e[F.shiftright(i, 6)], fold(F.slice(v, i - i % 64 + 1, i % 64))))))

    return _with(values, fill)


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, from_byte, to_byte, found, before)`` of every match; ``before`` is the end of the text since the last one.

    ``start`` and ``end`` count code points. The places in bytes let a span be cut out without a search for it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = _with(found, lambda f: F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(f)).alias("before"), f.alias("found")))

    def placed(parts: Column) -> Column:
        def sizes_before(size: Callable[[Column], Column]) -> Column:
            return _before(F.transform(parts, lambda x: (size(x["before"]) + size(x["found"])).cast("long")), _sum)

        def span(x: Column, at: Column, byte: Column) -> Column:
            start, first = at + F.length(x["before"]), byte + F.octet_length(x["before"])
            places = (start, start + F.length(x["found"]), first, first + F.octet_length(x["found"]))
            named = [place.cast("int").alias(name) for place, name in zip(places, ("start", "end", "from_byte", "to_byte"), strict=True)]
            return F.struct(*named, x["found"].alias("found"), F.right(x["before"], F.lit(_CONTEXT)).alias("before"))

        return _with(sizes_before(F.length), lambda c: _with(sizes_before(F.octet_length), lambda o: F.transform(parts, lambda x, i: span(x, c[i], o[i]))))

    return _with(parts, placed)


def _clear_of(candidates: Column, base: Column) -> Column:
    """Candidates that no base span touches, and sure ones that hold whole base spans behind their start."""
    tagged = F.concat(F.transform(base, lambda x: F.struct(x["start"], x["end"], F.lit(-1).alias("candidate"))), F.transform(candidates, lambda x, i: F.struct(x["start"], x["end"], i.alias("candidate"))))

    def free(all_spans: Column) -> Column:
        ends = _before(F.transform(all_spans, lambda x: F.when(x["candidate"] < 0, x["end"])), F.array_max)
        starts = F.reverse(_before(F.reverse(F.transform(all_spans, lambda x: F.when(x["candidate"] < 0, x["start"]))), F.array_min))
        kept = _with(ends, lambda e: _with(starts, lambda s: F.filter(F.transform(all_spans, lambda x, i: F.when((F.coalesce(e[i], F.lit(0)) <= x["start"]) & (F.coalesce(s[i], x["end"]) >= x["end"]), x["candidate"])), lambda i: i >= 0)))
        return F.transform(kept, lambda i: candidates[i])

    def inside(x: Column) -> Column:
        return ~F.exists(base, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]) & ~((x["start"] < y["start"]) & (y["end"] <= x["end"])))

    sure = F.filter(candidates, lambda x: _sure(x["found"]))
    return F.array_union(_with(F.sort_array(tagged), free), F.filter(sure, inside))


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _named_private(x: Column) -> Column:
    return F.lower(x["before"]).rlike(f"(?:{PRIVATE_WORDS})[^a-z0-9]*$")


def _sure(found: Column) -> Column:
    """Whether the string alone tells: an account number with right check digits, or a long key in Base64."""
    bare = F.regexp_replace(found, " ", "")
    moved = F.filter(F.split(F.concat(F.substring(bare, 5, 30), F.left(bare, F.lit(4))), ""), lambda c: c != "")
    rest = F.aggregate(moved, F.lit(0), lambda done, c: ((done * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97).cast("int"))
    account = F.when(bare.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), rest == 1).otherwise(F.lit(False))
    return account | found.rlike("^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])[A-Za-z0-9+/]{40}$")


def _votes(x: Column) -> Column:
    """A character per labeler: ``+`` private, ``-`` not, ``0`` no opinion."""
    found, before = x["found"], F.lower(x["before"])
    bare = F.regexp_replace(found, " ", "")
    named = _named_private(x)

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, "+").when(no, "-").otherwise("0")

    never = F.lit(False)
    return F.concat(
        # shapes; what a private word names may have any
        vote(bare.rlike("^(?:[0-9a-fA-F]{32,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"), ~named & found.rlike("^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}|[A-Za-z-]+[0-9]{1,2})$")),
        vote(found.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]"), ~named & found.rlike("^[A-Za-z]+[0-9]+$|^[0-9]+[A-Za-z]+$")),
        vote(F.length(found) >= 20, ~named & (F.length(found) < 12)),
        # word lists
        vote(named, before.rlike(f"(?:{PUBLIC_WORDS})[^a-z0-9]*$")),
        # context
        vote(before.rlike("[=:] ?[\"']?$"), before.rlike("[/#]$")),
        vote(before.rlike("[\"']$"), never),
    )


def _features(x: Column) -> Column:
    """Small codes of a span's length, digits, distinct characters, the character and the word before it, and whether it is sure."""
    found = x["found"]
    length = F.length(found)
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    distinct = F.size(F.array_distinct(F.split(F.lower(found), "")))
    last = F.right(x["before"], F.lit(1))
    named = _named_private(x).cast("int")  # what a private word names may look like a common word, so it has codes of its own
    return F.array(
        F.least(length / 8, F.lit(6)).cast("int") + 10 * named,
        (4 * digits / length).cast("int") + 10 * named,
        F.least(distinct / 4, F.lit(5)).cast("int") + 10 * named,
        F.when(last.isin('"', "'"), 0).when(last.isin("=", ":"), 1).when(last == " ", 2).otherwise(3),
        named,
        _sure(found).cast("int"),
    )


def found_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with ``base`` spans and ``candidates``.

    Spans have ``start``, ``kind``, an index in ``KINDS``, ``end`` and their places in bytes. A candidate has the votes and features of a string that no base
    span touches, or of an account number or key around one. A null text counts as empty.
    """
    df = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    no_spans = F.array().cast(f"array<{_SPAN}>")
    for number, (kind, pattern) in enumerate(_PATTERNS.items()):
        spans = F.transform(_kept(kind, _matches(F.col("text"), pattern)), _as_span(number))
        df = df.withColumn(kind, F.when(F.col("text").rlike(_SIGNS[kind]), spans).otherwise(no_spans))
    df = df.withColumn("base", F.sort_array(F.concat(*_PATTERNS)))
    strings = F.when(F.col("text").rlike(_CANDIDATE), _matches(F.col("text"), _CANDIDATE))
    candidates = F.when(F.size("base") == 0, F.col("strings")).otherwise(_with(F.col("strings"), lambda x: _with(F.col("base"), lambda y: _clear_of(x, y))))
    df = df.withColumn("strings", strings).withColumn("strings", F.coalesce(candidates, F.array()))
    places = ("start", "end", "from_byte", "to_byte")
    described = F.transform("strings", lambda x: F.struct(*(x[name] for name in places), _votes(x).alias("votes"), _features(x).alias("features")))
    return df.select("row", "text", "base", described.cast("array<struct<start:int,end:int,from_byte:int,to_byte:int,votes:string,features:array<int>>>").alias("candidates"))


def _kept(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda x: _valid(kind, x["found"]))


def _as_span(number: int):
    return lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), *(x[name].alias(name) for name in ("end", "from_byte", "to_byte")))


@dataclass
class SpanClassifier:
    """Log odds that a span is private, as a sum over its features; ``reliability`` is each labeler's."""

    prior: float
    odds: list[dict[int, float]]
    reliability: list[float]

    def private(self, features: Column) -> Column:
        total = F.lit(self.prior)
        for i, odds in enumerate(self.odds):
            part = F.lit(0.0)
            for code, value in odds.items():
                part = F.when(features[i] == code, value).otherwise(part)
            total = total + part
        return total > 0


def trained_classifier(found: DataFrame, rounds: int = 50) -> SpanClassifier | None:
    """Learn from the votes on all candidates of :func:`found_spans`; None if there are no candidates.

    Only counts by votes and features reach the driver; both have a fixed number of values.
    """
    each = found.select(F.explode("candidates").alias("x")).groupBy("x.votes", "x.features").count()
    counts = [(row.votes, tuple(row.features), row["count"]) for row in each.collect()]
    if not counts:
        return None
    patterns: dict[str, int] = defaultdict(int)
    for votes, _, n in counts:
        patterns[votes] += n
    private = _posteriors(patterns, rounds)
    labelers = range(len(next(iter(patterns))))
    agreed = [_agreement(patterns, private, i) for i in labelers]

    yes = sum(n * private[votes] for votes, _, n in counts) + 1
    no = sum(n * (1 - private[votes]) for votes, _, n in counts) + 1
    odds = []
    for i in range(len(counts[0][1])):
        sums: dict[int, list[float]] = defaultdict(lambda: [0.5, 0.5])
        for votes, features, n in counts:
            sums[features[i]][0] += n * private[votes]
            sums[features[i]][1] += n * (1 - private[votes])
        odds.append({code: math.log(a / yes) - math.log(b / no) for code, (a, b) in sums.items()})
    return SpanClassifier(math.log(yes / no), odds, agreed)


def _posteriors(patterns: dict[str, int], rounds: int) -> dict[str, float]:
    """Probability that a candidate with given votes is private, by expectation-maximisation.

    It starts from the share of ``+`` among a candidate's votes, and treats labelers as independent.
    """
    private = {v: (v.count("+") + 0.5) / (v.count("+") + v.count("-") + 1) for v in patterns}
    for _ in range(rounds):
        totals = [1.0, 1.0]
        seen = [[dict.fromkeys("+-0", 0.5) for _ in v] for v in [next(iter(patterns))] * 2]
        for votes, n in patterns.items():
            for side, weight in enumerate((private[votes], 1 - private[votes])):
                totals[side] += n * weight
                for i, vote in enumerate(votes):
                    seen[side][i][vote] += n * weight
        for votes in patterns:
            yes, no = (math.log(totals[s]) + sum(math.log(seen[s][i][v] / sum(seen[s][i].values())) for i, v in enumerate(votes)) for s in (0, 1))
            private[votes] = 1 / (1 + math.exp(min(700, no - yes)))
    return private


def _agreement(patterns: dict[str, int], private: dict[str, float], i: int) -> float:
    """Share of a labeler's votes that the estimate bears out."""
    right = sum(n * (private[v] if v[i] == "+" else 1 - private[v]) for v, n in patterns.items() if v[i] != "0")
    return (right + 0.5) / (sum(n for v, n in patterns.items() if v[i] != "0") + 1)


def all_spans(classifier: SpanClassifier | None) -> Column:
    """Base spans and the candidates that are sure or that the classifier takes for private, over :func:`found_spans`."""
    if classifier is None:
        return F.col("base")
    added = F.filter("candidates", lambda x: classifier.private(x["features"]) | (x["features"][_SURE] == 1))
    return F.sort_array(F.concat("base", F.transform(added, _as_span(KINDS.index("secret")))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")


def redacted(spans: Column, text: Column) -> Column:
    """The text with ``<KIND>`` in place of every span; overlapping spans become one."""
    kinds = F.array(*(F.lit(f"<{x.upper()}>") for x in KINDS))

    def part(x: Column, octets: Column, done: Column) -> Column:
        gap = F.substring(octets, done + 1, x["from_byte"] - done).cast("string")
        return F.when(x["from_byte"] < done, "").otherwise(F.concat(gap, kinds[x["kind"]]))

    def joined(spans: Column, octets: Column, ends: Column) -> Column:
        parts = F.transform(spans, lambda x, i: part(x, octets, F.coalesce(ends[i], F.lit(0))))
        rest = F.coalesce(F.array_max(F.transform(spans, lambda x: x["to_byte"])), F.lit(0))
        return F.concat(F.array_join(parts, ""), F.substring(octets, rest + 1, F.octet_length(octets)).cast("string"))

    return _with(spans, lambda s: _with(_before(F.transform(s, lambda x: x["to_byte"]), F.array_max), lambda e: _with(F.encode(text, "UTF-8"), lambda o: joined(s, o, e))))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = found_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    found = written(found.select("row.doc_id", "base", "candidates"), "spans")
    counts = [F.size(F.filter("base", _is_kind(number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(_PATTERNS)]
    spans = all_spans(trained_classifier(found))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(spans).alias("spans"), F.size(spans).cast("long").alias("n_spans"))


def _is_kind(number: int):
    return lambda x: x["kind"] == number
