"""Quality rules: fixed limits on repetition, and a decision list learned from labels.

Everything on the rows is built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.mixing import WORD
from cinestat.llm.phrases import row_key
from cinestat.session import stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What the rules test, as expressions over the columns of ``text_statistics``.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
    "repeated_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words_share": "n_distinct_words / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each whole text, one row per document; a null text counts as empty.

    ``n_repeat_words`` counts the words in windows of five words that the text
    holds twice or more.  Windows are compared by hash, sorted inside the row;
    a text of any length takes time in proportion to its length, and only
    texts that do repeat a window are sorted.
    """
    doc_id, text = docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(5)])
    count = lambda array: F.size(array).cast("long")
    twice = lambda entry, i: F.when(
        (F.get("sorted", i - 1)["hash"] == entry["hash"]) | (F.get("sorted", i + 1)["hash"] == entry["hash"]), entry["at"])
    reach = lambda state, at: F.struct(
        (at + 5).alias("end"), (state["total"] + F.least(F.lit(5), at + 5 - state["end"])).alias("total"))
    return (
        docs.select(doc_id.alias("doc_id"), row_key(doc_id, docs["text"].cast("string")).alias("row_key"), text.alias("text"))
        .select(
            "doc_id", "row_key", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
            _count_of(F.col("text"), "#*$%&|<>").alias("n_symbols"), _count_of(F.col("text"), _CAPITALS).alias("n_capitals"),
            _count_of(F.col("text"), "!?").alias("n_marks"), _count_of(F.col("text"), "0123456789").alias("n_digits"))
        .withColumns({
            "n_words": count("words"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_distinct_words": count(F.array_distinct("words")), "n_lines": count("lines"),
            "n_dup_lines": count("lines") - count(F.array_distinct("lines")),
            "windows": F.when(F.size("words") >= 5, F.transform(F.sequence(F.lit(0), F.size("words") - 5), window))
            .otherwise(F.array().cast("array<bigint>"))})
        .withColumn("sorted", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("repeats", F.sort_array(F.filter(F.transform("sorted", twice), lambda at: at.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            "repeats", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), reach, lambda s: s["total"]),
            F.lit(0)).cast("long"))
        .drop("words", "lines", "windows", "sorted", "repeats")
    )


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def sql(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit!r}D"


Rule = tuple[Condition, ...]


def _sql(rule: Rule) -> str:
    return "(" + " and ".join(c.sql() for c in rule) + ")"


def learn_decision_list(rows: DataFrame, measures: list[str], max_rules: int = 8, max_conditions: int = 3,
                        min_precision: float = 0.8, cuts: int = 50) -> list[Rule]:
    """Rules that pick rows with ``bad`` = 1, by sequential covering.

    Each rule grows on two thirds of the rows that no earlier rule covers: the
    condition with the largest information gain is added until no bad row is
    mixed with good ones.  The other third then prunes conditions from its
    end, and the search stops at a rule that is right less often than
    ``min_precision`` there.  Every step is one aggregation over all rows,
    which returns ``len(measures) * cuts`` counts.  ``rows`` has ``row_key``.
    """
    quantiles = rows.groupBy("bad").agg(*[
        F.percentile_approx(m, [i / cuts for i in range(cuts + 1)], 10_000).alias(m) for m in measures]).collect()
    limits = {m: sorted({x for r in quantiles for x in (r[m] or [])}) for m in measures}
    above = lambda m: F.size(F.filter(F.array(*[F.lit(float(x)) for x in limits[m]]), lambda x: x < F.col(m)))
    if not rows.head(1):
        return []
    binned = stored(rows.select("bad", *measures, (F.pmod(F.xxhash64("row_key"), F.lit(3)) > 0).alias("grow"),
                                F.array(*map(above, measures)).alias("bins")), "labelled-measures")
    rules: list[Rule] = []
    left = binned
    while len(rules) < max_rules:
        conditions: list[Condition] = []
        covered = left.filter("grow")
        while len(conditions) < max_conditions:
            counts = covered.select("bad", F.posexplode("bins")).groupBy("pos", "col").agg(
                F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("all")).collect()
            bad, total = (sum(r[k] for r in counts if r.pos == 0) for k in ("bad", "all"))
            if not bad or bad == total:
                break
            best, chosen, lowest = 0.0, None, 0.0
            for at, measure in enumerate(measures):
                below_bad = below = 0
                by_bin = {r.col: r for r in counts if r.pos == at}
                for i, limit in enumerate(limits[measure]):
                    if i in by_bin:
                        below_bad, below = below_bad + by_bin[i].bad, below + by_bin[i].all
                    for up, b, n in ((True, bad - below_bad, total - below), (False, below_bad, below)):
                        if b:
                            gain = b * (math.log2(b / n) - math.log2(bad / total))
                            if gain > best + 1e-9:
                                best, chosen, lowest = gain, Condition(measure, up, limit), limit
                            elif chosen and gain > best - 1e-9 and (chosen.measure, chosen.above) == (measure, up):
                                # limits that part the rows alike: stand in the middle of them
                                chosen = Condition(measure, up, (lowest + limit) / 2)
            if chosen is None:
                break
            conditions.append(chosen)
            covered = covered.filter(chosen.sql())
        if not conditions:
            break
        tries = [tuple(conditions[:n]) for n in range(1, len(conditions) + 1)]
        counts = left.filter("not grow").agg(*[
            F.count(F.when(F.expr(_sql(t)) & (F.col("bad") == b), 1)) for t in tries for b in (1, 0)]).first()
        worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(counts[::2], counts[1::2])]
        best_at = max(range(len(tries)), key=lambda i: (worth[i], -i))
        if (worth[best_at] + 1) / 2 < min_precision:
            break
        rules.append(tries[best_at])
        left = left.filter(f"not {_sql(rules[-1])}")
    return rules


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document and whether it passes the rules.

    A text fails the fixed rules with fewer than ten words or with over a
    fifth of them in repeated windows (``base_failed``).  The others are
    ``kept`` unless a learned rule rejects them; ``rule`` is the number of that
    rule (from 1).  ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad);
    null labels and ids teach nothing, and without labels no rule is learned.

    Returns the columns of ``text_statistics`` with these three.
    """
    found = stored(text_statistics(docs), "text-statistics").withColumns({m: F.expr(e) for m, e in MEASURES.items()})
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (1 - F.col("quality")).cast("int").alias("bad"))
    rules = learn_decision_list(found.join(marks.filter("bad is not null"), "doc_id"), list(MEASURES))
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(_sql(rule)), number).otherwise(verdict)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return found.withColumn("base_failed", failed).withColumn("rule", verdict).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*MEASURES)
