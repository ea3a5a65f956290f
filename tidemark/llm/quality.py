"""Quality rules learned from labelled documents.

Each document is measured by built-in functions.  From the measures of a bounded sample of labelled
documents, sequential covering learns an ordered list of threshold conjunctions: it grows a rule that
picks out bad documents, prunes it on rows it was not grown on, sets aside what it covers and starts
again.  The list becomes one ordered conditional expression that Spark applies to every document.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import any_names

SPACE = r"\x20\x09-\x0D"
WINDOW = 5
#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 20_000
MEASURES = ("n_words", "n_dup_lines", "n_repeat_words", "word_length", "symbol_share", "capital_share", "mark_share",
            "digit_share", "repeat_share", "dup_line_share", "distinct_share", "words_per_line")


def words(text: Column) -> Column:
    """The text's words: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def count_of(text: Column, letters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{letters}]"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures the rules use, in place of columns of their names.

    A null text is measured as an empty one: every count is 0 and every share 0.
    """
    kept = [c for c in docs.columns if c not in MEASURES and c not in ("word_chars", "n_symbols")]
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    start = docs.select(*kept, words(content).alias("_words"), lines.alias("_lines"), F.struct(
        count_of(content, "#*$%&|<>").alias("symbols"), count_of(content, "A-Z").alias("capitals"),
        count_of(content, r"!?;:\"'()\[\]{}").alias("marks"), count_of(content, "0-9").alias("digits")).alias("_m"))
    # Each step is a projection of its own: what a lambda refers to is then computed once a document.
    hashed = start.select(
        *kept, F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"), F.struct(
            "_m.*", F.length(F.array_join("_words", "")).alias("letters"), F.size("_lines").alias("lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("dup_lines")).alias("_m"))
    n = F.size("_h")
    runs = hashed.select(*kept, F.struct("_m.*", n.alias("words"), F.size(F.array_distinct("_h")).alias("distinct")).alias("_m"), F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(*[F.element_at("_h", i + k) for k in range(WINDOW)]))).alias("_w"))
    # Only texts that repeat a window sort them.
    repeats = F.size(F.array_distinct("_w")) < F.size("_w")
    ordered = runs.select(*kept, "_m", F.when(repeats, F.sort_array(F.transform(
        "_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_s"))
    twice = F.filter(F.transform("_s", lambda x, k: F.when(
        (F.get(F.col("_s"), k - 1)["h"] == x["h"]) | (F.get(F.col("_s"), k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())
    placed = ordered.select(*kept, "_m", F.sort_array(twice).alias("_p"))
    covered = F.aggregate(F.transform("_p", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_p"), k + 1) - p, F.lit(WINDOW)))),
                          F.lit(0), lambda a, b: a + b)
    counted = placed.select(
        *kept, "_m", F.col("_m.words").cast("long").alias("n_words"), F.col("_m.letters").cast("long").alias("word_chars"),
        F.col("_m.symbols").cast("long").alias("n_symbols"),
        F.col("_m.dup_lines").cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    shares = counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("_m.capitals", "word_chars").alias("capital_share"),
        share("_m.marks", "word_chars").alias("mark_share"), share("_m.digits", "word_chars").alias("digit_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "_m.lines").alias("dup_line_share"), share("_m.distinct", "n_words").alias("distinct_share"),
        share("n_words", "_m.lines").alias("words_per_line"))
    # A generator of one row: without it a filter on a measure would be moved below and measure everything again.
    return shares.select(*kept, F.inline(F.array(F.struct(*[c for c in shares.columns if c not in kept]))))


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        c = F.col(self.measure)
        return c > self.threshold if self.above else c <= self.threshold


class DecisionList(NamedTuple):
    """Rules in order; a document that any fits is bad."""

    rules: list[list[Condition]]

    def verdict(self) -> Column:
        """Number of the first rule that fits, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for i, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(all_of([c.column() for c in rule]), F.lit(i)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join(f"{i}. bad if " + " and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:.6g}" for c in rule)
                         for i, rule in enumerate(self.rules, 1)) or "(no rules)"


def all_of(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out &= c
    return out


def thresholds(values: np.ndarray) -> np.ndarray:
    """Candidates: quantiles, and equal steps between the extremes where values crowd in one place."""
    if not len(values):
        return values
    return np.unique(np.concatenate([np.quantile(values, np.linspace(0.005, 0.995, 80)),
                                     np.linspace(*np.quantile(values, [0.01, 0.99]), 80)]))


def learn(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.8, most: int = 12) -> DecisionList:
    """Cover the bad rows with rules of at least ``precision`` on rows held back for pruning."""
    names = [m for m in MEASURES if m in rows]
    n = len(bad)
    fold = np.arange(n) % 3 == 2  # a third of the rows prunes
    left = np.ones(n, bool)
    cuts = {m: thresholds(rows[m]) for m in names}
    found: list[list[Condition]] = []

    def good(mask: np.ndarray) -> tuple[int, int]:
        return int((mask & bad).sum()), int((mask & ~bad).sum())

    while len(found) < most and (left & bad).sum() >= 5:
        grow, rule = left & ~fold, []
        while len(rule) < 4:
            p0, n0 = good(grow)
            if not p0 or not n0:
                break
            best = (0.0, None)
            for m in names:
                order = np.argsort(rows[m][grow], kind="stable")
                values, marks = rows[m][grow][order], bad[grow][order]
                at = np.searchsorted(values, cuts[m], "right")
                below_p = np.concatenate([[0], np.cumsum(marks)])[at]
                for above in (False, True):
                    p = p0 - below_p if above else below_p
                    q = (n0 - (at - below_p)) if above else at - below_p
                    # What the condition gains in certainty, for each bad row that it keeps.
                    gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + q, 1)) - math.log2(p0 / (p0 + n0)))
                    # Of thresholds about as good, the middle one leaves room on both sides.
                    top = np.flatnonzero(gain >= gain.max() - 0.01 * abs(gain.max()))
                    i = int(top[len(top) // 2])
                    if gain[i] > best[0] + 1e-9:
                        best = (float(gain[i]), Condition(m, above, float(cuts[m][i])))
            if best[1] is None:
                break
            rule.append(best[1])
            grow = grow & best[1].holds(rows)
        if not rule:
            break

        def worth(conditions: list[Condition]) -> float:
            mask = left & fold
            for c in conditions:
                mask = mask & c.holds(rows)
            p, q = good(mask)
            return (p - q) / (p + q) if p + q else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        covered = left.copy()
        for c in rule:
            covered &= c.holds(rows)
        p, q = good(covered)
        if p < 5 or p < precision * (p + q) or worth(rule) < 2 * precision - 1 - 0.1:
            break
        found.append(rule)
        left &= ~covered
    return DecisionList(found)


def learn_from(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", text: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> DecisionList:
    """Learn a decision list from up to ``sample_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull()).select(id, label).dropDuplicates([id])
              .orderBy(F.xxhash64(F.col(id)), id).limit(sample_rows))
    marked = docs.select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id)
    rows = measure(marked, "text").select(*MEASURES, F.col(label)).orderBy(F.xxhash64(id), id).collect()
    columns = {m: np.array([r[m] for r in rows], float) for m in MEASURES}
    return learn(columns, np.array([r[label] == 0 for r in rows], bool))


@any_names
def judge(docs: DataFrame, rules: DecisionList, text: str = "text", min_words: int = 10, repeat_percent: int = 20) -> DataFrame:
    """Add the measures, ``base_failed``, ``rule`` and ``kept`` to every document.

    ``base_failed``: under ``min_words`` words, or over ``repeat_percent`` percent of them in repeated
    five-word windows.  ``rule`` is the number of the first learned rule that fits.  ``kept`` documents fail
    neither.  Null texts have no words and fail; repeated rows are judged each.
    """
    measured = measure(docs, text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return (measured.withColumns({"base_failed": failed, "rule": rules.verdict()})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
