"""Quality rules learned from labels: an ordered list of threshold conditions.

Measures of each text are plain Spark expressions. Sequential covering turns
labelled documents into rules: a rule grows by the threshold that gains most
on two thirds of the labels, is cut back to the length that holds up best on
the other third, and the documents it covers leave the table before the next
rule grows. Each step is one small aggregation. The outcome is a chain of
`when` conditions that anyone can read and that runs at scan speed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8

#: What rules may test, from the base measures.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def _let(value: Column, then) -> Column:
    """`then(value)`, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found more than once in the text."""
    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s: F.filter(s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (
            F.get(s, F.when(k > 0, k - 1))["h"] == x["h"]))
        starts = F.sort_array(F.transform(_let(order, same), lambda x: x["i"]))
        steps = _let(starts, lambda s: F.transform(
            s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def counted(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(WINDOW))))
        return F.when(F.size(w) > WINDOW, _let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return _let(words, counted)


def measure(docs: DataFrame, text: str = "text", *keep: str) -> DataFrame:
    """Add the measures of each whole text to the columns `keep`; a null text has no words."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(t, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    both = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r")))
    line = F.transform(F.array(lines), lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))
    base = docs.select(
        *keep, F.get(both, F.lit(0)).alias("_w"), F.get(line, F.lit(0)).alias("_l"), F.length(t).alias("_n"),
        _without(t, SPACE).alias("word_chars"), _without(t, SYMBOLS).alias("_s"),
        _without(t, CAPITALS).alias("_c"), _without(t, "!").alias("_e"))
    long = lambda name, c: c.cast("long").alias(name)
    base = base.select(
        *keep, long("n_words", F.col("_w.n")), long("word_chars", F.col("word_chars")),
        long("n_symbols", F.col("_n") - F.col("_s")), long("n_dup_lines", F.col("_l.d")),
        long("n_repeat_words", F.col("_w.r")), long("n_lines", F.col("_l.n")),
        long("n_capitals", F.col("_n") - F.col("_c")), long("n_exclamations", F.col("_n") - F.col("_e")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return base.select("*", failed.alias("base_failed"), *(F.expr(e).alias(m) for m, e in MEASURES.items()))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        c = F.col(self.measure)
        return c > self.threshold if self.above else c <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Bad documents kept, times the bits by which they became more certain."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame, bad: str = "bad", fold: str = "fold", most_rules: int = 8,
                most_conditions: int = 3, cuts: int = 40, least_precision: float = 0.9,
                least_covered: int = 5) -> list[Rule]:
    """Rules whose matches are mostly bad documents, best first; may be none.

    `labelled` has the measures, `bad` (boolean) and `fold` (0 and 1 grow
    rules, 2 prunes them). A rule stays if at least `least_precision` of what
    it newly covers in either part is bad, and `least_covered` documents in all.
    """
    names = list(MEASURES)
    shares = [k / cuts for k in range(cuts + 1)]
    found = labelled.agg(*(F.percentile_approx(m, shares, 10_000).alias(m) for m in names)).first()
    values = {m: sorted(set(found[m] or [])) for m in names}
    edges = {m: [(a + b) / 2 for a, b in zip(v, v[1:])] for m, v in values.items()}
    if not any(edges.values()):
        return []
    level = lambda m: sum((F.when(F.col(m) > e, 1).otherwise(0) for e in edges[m]), F.lit(0))
    marks = F.explode(F.array(*(F.struct(F.lit(m).alias("m"), level(m).alias("l")) for m in names)))
    rules: list[Rule] = []
    left = labelled
    while len(rules) < most_rules:
        rule: Rule = ()
        while len(rule) < most_conditions:
            rows = (left.where((F.col(fold) < 2) & _all(rule)).select(bad, marks.alias("x"))
                    .groupBy("x.m", "x.l").agg(F.count_if(bad).alias("b"), F.count("*").alias("n")).collect())
            options = []
            for m in names:
                by = {r["l"]: (r["b"], r["n"] - r["b"]) for r in rows if r["m"] == m}
                b_all, g_all = (sum(v[k] for v in by.values()) for k in (0, 1))
                for k, edge in enumerate(edges[m]):
                    b, g = (sum(v[j] for at, v in by.items() if at > k) for j in (0, 1))
                    options += [(_gain(b, g, b_all, g_all), g, Condition(m, True, edge)),
                                (_gain(b_all - b, g_all - g, b_all, g_all), g_all - g, Condition(m, False, edge))]
            gain, good_left, best = max(options, key=lambda x: (x[0], str(x[2])), default=(0, 0, None))
            if gain <= 0:
                break
            rule += (best,)
            if not good_left:
                break
        if not rule:
            break
        parts = [rule[:k] for k in range(1, len(rule) + 1)]
        held = left.where(F.col(fold) == 2)
        sums = held.agg(*(F.count_if(_all(p) & (F.col(bad) == want)) for p in parts for want in (True, False))).first()
        worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(sums[::2], sums[1::2])]
        rule = parts[worth.index(max(worth))]
        b, n = left.where(_all(rule)).agg(F.count_if(bad), F.count("*")).first()
        k = parts.index(rule)
        if n < least_covered or b < least_precision * n or sums[2 * k] < least_precision * (
                sums[2 * k] + sums[2 * k + 1]):
            break
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that fits rejects, none keeps."""
    chain = F.when(F.col("base_failed"), False)
    for rule in rules:
        chain = chain.when(_all(rule), False)
    return chain.otherwise(True)


def learn_from_labels(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, key: str = "doc_id",
                      text: str = "text", quality: str = "quality") -> list[Rule]:
    """Learn rules from documents with a label of 0 (bad) or 1 (good).

    Of the labels, the `most_labels` whose key has the smallest hash are used,
    which bounds the cost of learning; their documents are measured whole.
    Rows without key or label are left out, as are documents that the base
    conditions reject anyway.
    """
    h = F.xxhash64(F.col(key).cast("string"))
    sample = (labels.where(F.col(key).isNotNull() & F.col(quality).isin(0, 1)).select(
        F.col(key).alias("_id"), (F.col(quality) == 0).alias("bad")).groupBy("_id").agg(F.max("bad").alias("bad"))
        .orderBy(F.xxhash64(F.col("_id").cast("string"))).limit(most_labels))
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"), F.pmod(h, F.lit(3)).alias("fold"))
    chosen = texts.join(F.broadcast(sample), "_id").select("text", "bad", "fold")
    measured = measure(chosen, "text", "bad", "fold").where("not base_failed").drop("base_failed").cache()
    try:
        return learn_rules(measured)
    finally:
        measured.unpersist()


def judge(docs: DataFrame, rules: list[Rule], *keep: str, text: str = "text") -> DataFrame:
    """The columns `keep` of each document with its measures, `base_failed` and `kept`, one row per input row.

    A null text has no words and fails. Only `keep` and `text` are read, so
    other columns may have the names of measures, but those of `keep` may not.
    """
    return measure(docs, text, *keep).withColumn("kept", verdict(rules))
