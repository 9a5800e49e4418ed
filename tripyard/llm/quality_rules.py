"""Quality rules: an ordered list of threshold tests learned from labelled documents.

Sequential covering learns the list.  Each round grows one conjunction of
thresholds that isolates low-quality documents on a growing set, prunes it on
a held-back set, keeps it if it is precise there, and removes what it covers.
The rules become one ``CASE WHEN`` expression over a document's statistics,
so the verdict on every row is an ordinary Spark expression a person can read.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.texts import WHITE_SPACE, words_of

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_upper_words", "n_distinct_words", "n_stops")
STATS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATS])
SYMBOLS = "#*$%&|<>"
TRAINING_ROWS = 20_000


def repeated_words(words: list[str], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def text_stats(text: str | None) -> tuple[int, ...]:
    """The statistics of one text in the order of ``STATS``; a null text has none of anything."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(str.isupper, words)),
            len(set(words)), sum(map(text.count, ".!?")))


@F.pandas_udf(STATS_TYPE)
def stats_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=list(STATS), dtype="int64")


def features(stats: Column) -> dict[str, Column]:
    """Rates the rules may test; all are zero for a text without words."""
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "chars_per_word": stats["word_chars"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "upper_share": stats["n_upper_words"] / words,
        "distinct_share": stats["n_distinct_words"] / words,
        "dup_lines_per_word": stats["n_dup_lines"] / words,
        "stops_per_word": stats["n_stops"] / words,
    }


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: pd.DataFrame) -> np.ndarray:
        values = x[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, of: dict[str, Column]) -> Column:
        return of[self.feature] > self.threshold if self.above else of[self.feature] <= self.threshold


def _holds(rule: list[Test], x: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([t.holds(x) for t in rule]) if rule else np.ones(len(x), bool)


def _grow(x: pd.DataFrame, low: np.ndarray, max_tests: int) -> list[Test]:
    """Add the test with the highest information gain until only low-quality rows are left."""
    rule: list[Test] = []
    inside = np.ones(len(x), bool)
    while len(rule) < max_tests and (inside & ~low).any():
        p, n = (inside & low).sum(), (inside & ~low).sum()
        best, best_gain = None, 0.0
        for name in x.columns:
            for threshold in np.unique(np.quantile(x[name].to_numpy()[inside], np.linspace(0, 1, 65))):
                for above in (True, False):
                    test = Test(name, above, float(threshold))
                    now = inside & test.holds(x)
                    p1, n1 = (now & low).sum(), (now & ~low).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > best_gain:
                        best, best_gain = test, gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return rule


def _prune(rule: list[Test], x: pd.DataFrame, low: np.ndarray) -> list[Test]:
    """The shortest prefix of the rule with the best balance of right over wrong rejections."""
    def worth(r: list[Test]) -> float:
        hit = _holds(r, x)
        return ((hit & low).sum() - (hit & ~low).sum()) / max(hit.sum(), 1)
    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))


def learn_decision_list(x: pd.DataFrame, low: np.ndarray, min_precision: float = 0.95, max_rules: int = 12,
                        max_tests: int = 4, min_covered: int = 3, seed: int = 7) -> list[list[Test]]:
    """Sequential covering over labelled statistics; ``low`` marks low-quality rows.

    A rule is kept only if at least ``min_precision`` of what it rejects in the
    held-back third is of low quality, so clean documents stay.
    """
    held = np.random.default_rng(seed).random(len(x)) < 1 / 3
    grow_x, grow_low, held_x, held_low = x[~held], low[~held], x[held], low[held]
    rules: list[list[Test]] = []
    while len(rules) < max_rules and grow_low.sum() >= min_covered:
        rule = _grow(grow_x, grow_low, max_tests)
        if not rule:
            break
        rule = _prune(rule, held_x, held_low)
        hit, held_hit = _holds(rule, grow_x), _holds(rule, held_x)
        wrong = (hit & ~grow_low).sum() + (held_hit & ~held_low).sum()
        if (hit & grow_low).sum() < min_covered or wrong > (1 - min_precision) * (hit.sum() + held_hit.sum()):
            break
        rules.append(rule)
        grow_x, grow_low = grow_x[~hit], grow_low[~hit]
        held_x, held_low = held_x[~held_hit], held_low[~held_hit]
    return rules


def verdict(rules: list[list[Test]], stats: Column) -> Column:
    """The rules as one ordered conditional expression: true keeps the document."""
    if not rules:
        return F.lit(True)
    of = features(stats)
    case = None
    for rule in rules:
        test = rule[0].column(of)
        for t in rule[1:]:
            test &= t.column(of)
        case = F.when(test, F.lit(False)) if case is None else case.when(test, F.lit(False))
    return case.otherwise(F.lit(True))


def learn_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Test]]:
    """Learn the rules from at most ``training_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 low); rows with a null
    in either are not labelled.  Without labelled documents of both kinds the
    list is empty and keeps everything.
    """
    sample = (labels.select("doc_id", "quality").dropna()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(training_rows))
    stats = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("quality", stats_of("text").alias("stats")))
    rows = stats.select("quality", *(c.alias(name) for name, c in features(F.col("stats")).items())).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    low = rows.pop("quality").to_numpy() == 0
    return learn_decision_list(rows, low) if low.any() and not low.all() else []


def judge(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """``docs`` with two new columns: ``quality_stats`` and ``quality_kept``.

    A document fails outright when it has under 50 words or when more than half
    of its words lie in repeated three-word windows; otherwise the rules decide.
    A null or empty text has no words, so it fails.
    """
    judged = docs.withColumn("quality_stats", stats_of("text"))
    stats = judged["quality_stats"]
    return judged.withColumn("quality_kept", ~base_failed(stats) & verdict(rules, stats))


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])
