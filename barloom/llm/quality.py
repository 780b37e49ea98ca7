"""Score document quality with weak supervision, learning each rule's accuracy without labels.

The label model follows Dawid and Skene (1979). Rule votes are conditionally independent given the
true label, and each rule has its own probabilities of voting positive, abstaining and voting
negative. Only DataFrame and SQL functions are used, and scoring does not shuffle the text.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
)

from barloom.llm.rows import ROW_KEY, row_key_columns
from barloom.sources.scratch import cached, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by
    der die das und den von zu mit ist nicht ein eine sich auf im für
    de la le les et des un une du en est que pour dans qui au
    el los las y del se por con una para no es
""".split()

_SPACE = r"\x20\x09-\x0D"
_VOTES = (-1, 0, 1)


class LabelingRule(NamedTuple):
    """SQL predicates on the signals for a negative and a positive vote. Abstains if neither holds."""

    name: str
    objects: str
    approves: str = "false"


RULES = (
    LabelingRule("length", "n_words < 20"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "repeats", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    LabelingRule(
        "plain_words", "n_odd_words > 0.35 * n_words", "n_odd_words < 0.15 * n_words"
    ),
    LabelingRule("stop_words", "n_stop_words < 2", "n_stop_words >= 4"),
    LabelingRule(
        "variety", "n_distinct < pow(n_words, 0.7)", "n_distinct > pow(n_words, 0.8)"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior P(good) and each rule's class-conditional probabilities of voting -1, 0 and 1."""

    prior: float
    if_good: list[list[float]]
    if_bad: list[list[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's accuracy, excluding abstentions."""
        correct = self._share_voting(2, 0)
        incorrect = self._share_voting(0, 2)
        return [hits / (hits + misses) for hits, misses in zip(correct, incorrect)]

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its ``votes``."""
        terms = [f"{math.log(self.prior / (1 - self.prior))}D"]
        for rule_idx, probs in enumerate(zip(self.if_good, self.if_bad)):
            weights = ", ".join(f"{math.log(good / bad)}D" for good, bad in zip(*probs))
            terms.append(f"array({weights})[votes[{rule_idx}] + 1]")
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def distance(self, other: "LabelModel") -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        pairs = zip(self.if_good + self.if_bad, other.if_good + other.if_bad)
        deltas = (
            abs(a - b)
            for probs, other_probs in pairs
            for a, b in zip(probs, other_probs)
        )
        return max(abs(self.prior - other.prior), *deltas)

    def _share_voting(self, good_vote_idx: int, bad_vote_idx: int) -> list[float]:
        pairs = zip(self.if_good, self.if_bad)
        return [
            self.prior * good[good_vote_idx] + (1 - self.prior) * bad[bad_vote_idx]
            for good, bad in pairs
        ]


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the `compute_text_signals` columns with ``votes`` and the probability ``p_good``.

    ``base_failed`` flags documents with under 50 words or over half of their words repeated. Any
    other document is ``kept`` if ``p_good`` reaches ``threshold``, even if a rule votes against it.
    A null or empty text has no words and fails. Each row is counted and scored separately, even if
    its id is null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    votes_df = materialize(compute_text_signals(docs), "quality-signals").withColumn(
        "votes", votes(rules)
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    posterior = fit_label_model(votes_df, len(rules)).posterior()
    scored = votes_df.withColumns(
        {"p_good": posterior, "base_failed": expr(base_failed_sql)}
    )
    return scored.withColumn("kept", ~col("base_failed") & (col("p_good") >= threshold))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `score_quality` marks as ``kept``, preserving all columns.

    Rows with a duplicate or null id are distinguished by text. Kept rows are not deduplicated.
    """
    keyed = docs.select(struct(*row_key_columns()).alias("doc_id"), "text")
    rejected_keys = (
        score_quality(keyed, rules, threshold).filter("NOT kept").select("doc_id.*")
    )
    rows = docs.select(*row_key_columns(), struct("*").alias("row"))
    return rows.join(rejected_keys.distinct(), ROW_KEY, "left_anti").select("row.*")


def votes(rules: Sequence[LabelingRule]) -> Column:
    """Build an array column with each rule's vote: -1 (negative), 1 (positive) or 0 (abstain)."""
    cases = (
        f"CASE WHEN {rule.objects} THEN -1 WHEN {rule.approves} THEN 1 ELSE 0 END"
        for rule in rules
    )
    return array(*map(expr, cases))


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows by expectation-maximisation.

    Iterations run on the counts of distinct vote patterns, so their cost does not grow with the
    corpus. The model starts from a prior that rules are better than chance. That prior also adds
    pseudo-counts in every iteration, so that a clean corpus is not forced into two classes.
    """
    prior_model = LabelModel(
        0.8, [[0.02, 0.38, 0.6]] * n_rules, [[0.35, 0.35, 0.3]] * n_rules
    )
    model = prior_model
    pattern_counts = (
        votes_df.groupBy("votes").count().repartition(1 + 3**n_rules // 1_000_000)
    )
    with cached(pattern_counts):
        for _ in range(max_iterations):
            prev_model, model = model, _maximisation_step(
                _expectation_step(pattern_counts, model), prior_model
            )
            if model.distance(prev_model) < tolerance:
                return model
    warnings.warn(
        f"the label model still moved after {max_iterations} rounds", stacklevel=2
    )
    return model


def _expectation_step(
    pattern_counts: DataFrame, model: LabelModel
) -> dict[tuple[int, int], tuple[float, float]]:
    """Return the expected counts of good and bad documents for each (rule index, vote) pair."""
    totals = (
        pattern_counts.select(
            "count", model.posterior().alias("p"), posexplode("votes")
        )
        .groupBy("pos", "col")
        .agg(expr("sum(count * p)"), expr("sum(count * (1 - p))"))
    )
    return {
        (rule_idx, vote): (n_good, n_bad)
        for rule_idx, vote, n_good, n_bad in totals.collect()
    }


def _maximisation_step(
    expected_counts: dict, prior_model: LabelModel, prior_strength: float = 20.0
) -> LabelModel:
    prob_tables, class_totals = [], []
    for class_idx, prior_table in enumerate([prior_model.if_good, prior_model.if_bad]):
        counts = [
            [
                expected_counts.get((rule_idx, vote), (0, 0))[class_idx]
                + prior_strength * prob
                for vote, prob in zip(_VOTES, probs)
            ]
            for rule_idx, probs in enumerate(prior_table)
        ]
        class_totals.append(sum(counts[0]))
        prob_tables.append(
            [[count / class_totals[-1] for count in row] for row in counts]
        )
    return LabelModel(class_totals[0] / sum(class_totals), *prob_tables)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts that rules vote on. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars`` and ``n_distinct`` count words, their code points and unique words.
    ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals`` counts uppercase letters.
    ``n_odd_words`` counts words containing anything besides letters and common punctuation.
    ``n_stop_words`` counts distinct `STOP_WORDS`.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text_col = coalesce(col("text").cast("string"), lit(""))
    tokenized = docs.select(
        "doc_id",
        text_col.alias("text"),
        regexp_extract_all(text_col, lit(f"[^{_SPACE}]+"), 0).alias("words"),
        F.filter(split(text_col, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
    )
    plain_word_pattern = (
        rf"""["'(]?\p{{L}}[\p{{L}}\p{{M}}'’-]*+[")]?[.,;:!?]?[")]?(?![^{_SPACE}])"""
    )
    odd_word_pattern = f"[{_SPACE}](?!{plain_word_pattern})[^{_SPACE}]"
    stop_words = split(lit(" ".join(STOP_WORDS)), " ")
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))"
        ),
        "n_lines": size("lines"),
        "n_distinct": size(array_distinct("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_odd_words": regexp_count(concat(lit(" "), "text"), lit(odd_word_pattern)),
        "n_stop_words": size(array_intersect("words", stop_words)),
    }
    signals = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeated_trigrams(tokenized).select("doc_id", *signals)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start indices of trigrams that occur more than once in ``words``.

    Candidates are found cheaply by sorting integers with the hash in the high bits and the position
    in the low bits. Only the candidates are then sorted by text, to rule out hash collisions.
    """
    trigram_sql = "concat_ws(' ', words[at], words[at + 1], words[at + 2])"
    steps = {
        "hashed": """sort_array(transform(
            array_repeat(0, size(words) - 2),
            (zero, at) -> shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), 32) | at
        ))""",
        "suspects": """transform(
            filter(hashed, (key, i) -> shiftright(key ^ get(hashed, i - 1), 32) = 0
                                    OR shiftright(key ^ get(hashed, i + 1), 32) = 0),
            key -> int(key & 2147483647))""",
        "windows": f"""sort_array(transform(
            suspects, at -> named_struct('words', {trigram_sql}, 'at', at)))""",
        "repeats": """filter(windows, (one, i) -> one.words = get(windows, i - 1).words
                                             OR one.words = get(windows, i + 1).words).at""",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, expr(expression))
    return df
