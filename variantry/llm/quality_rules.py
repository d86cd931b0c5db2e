"""Quality filtering with weak supervision, running entirely in the JVM.

Each rule checks one text signal and votes good, votes bad or abstains. No single rule is trusted on its own:
expectation-maximization uses their agreement across the corpus to estimate each rule's accuracy on good and bad
texts (Dawid and Skene, 1979), and texts are filtered by their posterior probability of being good.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.llm.rows import let, row_key, text_or_empty
from variantry.scaling.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The most common function words in English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = """
    the of and to a in is that it for on with as was be
    der die und den von zu das mit sich des auf für ist im nicht
    de la le et les en un une du que est pour qui dans
    el y los se del las por con no una para
    o e do da em um os não il di che per non
""".split()

_PLAIN_WORD_PATTERN = r"^[\p{Ps}\p{Pi}\"'¿¡]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+[\p{Pe}\p{Pf}\"]?[.,;:!?]?[\p{Pe}\p{Pf}\"]?$"

# Every estimate starts at this prior and is smoothed toward it. The weight is a pseudo-count of documents.
_PRIOR_ACCURACY = 0.7
_PRIOR_WEIGHT = 2.0


class Rule(NamedTuple):
    """A pair of SQL conditions on :func:`compute_text_signals` output. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "plain_words", "n_plain_words >= 0.9 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "stop_words", "n_stop_words >= 0.1 * n_words", "n_stop_words < 0.04 * n_words"
    ),
    Rule("sentences", "n_sentences >= 0.02 * n_words", "n_sentences < 0.01 * n_words"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= 4 * sqrt(n_words)",
        "n_distinct_words < 2.5 * sqrt(n_words)",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good given its ``votes`` array (1 good, -1 bad, 0 abstain)."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for index, (sensitivity, specificity) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            # A rule that does no better than chance is ignored rather than inverted.
            if sensitivity + specificity > 1:
                positive_weight = math.log(sensitivity / (1 - specificity))
                negative_weight = math.log((1 - sensitivity) / specificity)
                log_odds += F.array(
                    F.lit(negative_weight), F.lit(0.0), F.lit(positive_weight)
                )[votes[index] + 1]
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score each document from the votes of ``rules``, weighted by a label model fitted on all of ``docs``.

    Returns the :func:`compute_text_signals` output for every input row, plus ``votes``, ``quality_probability``,
    ``base_failed`` (under 20 words, or over 30% of them in repeated windows) and ``kept`` (passes the base check
    and scores at least ``min_probability``). For null or blank text, every rule abstains and the base check fails.
    Duplicate rows are counted separately and get identical results.
    """
    votes = F.array(
        *(
            F.expr(
                f"CASE WHEN n_words = 0 THEN 0 WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
            )
            for rule in rules
        )
    )
    doc_votes = materialize(compute_text_signals(docs), "signals").withColumn(
        "votes", votes
    )
    probability = fit_label_model(doc_votes, len(rules)).posterior(F.col("votes"))
    scored = doc_votes.withColumns(
        {
            "quality_probability": probability,
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and counts over its full text. Words are split on ASCII whitespace."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        row_key(),
        "doc_id",
        text_or_empty().alias("text"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_plain_words": F.size(
            F.filter(words, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
        ),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_sentences": F.regexp_count(text, F.lit(r"[.!?](?<![.!?]{2})(?!\S)")),
    }
    return tokenized.select(
        "key",
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fit_label_model(
    doc_votes: DataFrame,
    n_rules: int,
    max_iterations: int = 50,
    tolerance: float = 1e-3,
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column, without ground-truth labels.

    The corpus is scanned once to count its vote patterns, of which there are at most ``3 ** n_rules``. Each EM
    iteration is a single aggregation over those counts that produces the updated model parameters.
    """
    pattern_counts = materialize(
        doc_votes.groupBy("votes").count().repartition(1).sortWithinPartitions("votes"),
        "patterns",
    )
    votes = F.col("votes")
    n_good = F.expr("count * p_good")
    n_bad = F.expr("count * (1 - p_good)")

    def estimate_rate(matches: Column, total: Column) -> Column:
        smoothed_matches = (
            F.zeroifnull(F.sum(matches)) + _PRIOR_WEIGHT * _PRIOR_ACCURACY
        )
        return smoothed_matches / (F.zeroifnull(F.sum(total)) + _PRIOR_WEIGHT)

    estimates = F.array(
        estimate_rate(n_good, F.col("count")),
        *(
            estimate_rate(
                F.when(votes[index] == correct_vote, n_texts),
                F.when(votes[index] != 0, n_texts),
            )
            for correct_vote, n_texts in ((1, n_good), (-1, n_bad))
            for index in range(n_rules)
        ),
    )
    # Initialize with a soft version of "all rules must pass": each negative vote halves the probability.
    p_good = F.pow(0.5, F.size(F.filter(votes, lambda vote: vote < 0)))
    params = [_PRIOR_ACCURACY] * (1 + 2 * n_rules)
    for _ in range(max(max_iterations, 1)):
        prev_params = params
        params = (
            pattern_counts.coalesce(1)
            .withColumn("p_good", p_good)
            .agg(estimates)
            .first()[0]
        )
        model = LabelModel(
            params[0], tuple(params[1 : 1 + n_rules]), tuple(params[1 + n_rules :])
        )
        if math.dist(prev_params, params) < tolerance:
            break
        p_good = model.posterior(votes)
    return model


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by a sliding window that occurs more than once in the text.

    Most texts have no repeats, which distinct window hashes confirm. Windows are sorted only for the other texts.
    """
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = F.sort_array(
        F.transform(
            starts,
            lambda start: F.struct(
                F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("text"),
                start.alias("start"),
            ),
        )
    )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        duplicates = F.filter(
            sorted_windows,
            lambda window, i: (
                (window["text"] == F.get(sorted_windows, i - 1)["text"])
                | (window["text"] == F.get(sorted_windows, i + 1)["text"])
            ),
        )
        return F.sort_array(duplicates["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    has_no_repeats = (n_windows < 2) | (
        F.size(F.array_distinct(F.when(n_windows >= 2, hashes))) == n_windows
    )
    return F.when(has_no_repeats, 0).otherwise(
        let(let(windows, find_repeat_starts), count_covered_words)
    )
