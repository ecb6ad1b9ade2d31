"""Quality rules for documents and for the hosts that they come from, in built-in expressions only.

Each text is measured once. Failures are counted per host, and each host's rate is shrunk towards a
beta prior fitted to all hosts, so that a few bad pages do not condemn a small site. A host whose
pages mostly fail loses the rest of them too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from quietbid.llm.columns import NON_SPACE, bind_once, make_struct, text_or_empty, words
from quietbid.llm.documents import materialize_for_join, with_row_key, make_row_key
from quietbid.scaling.joins import look_up
from quietbid.scaling.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# The prior counts as at least and at most this many documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The first two are the base rules. A host goes if its pass rate is under ``min_host_standing`` of the usual."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_repeated_line_percent: int = 60
    min_host_standing: float = 0.5


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class BetaPrior:
    """What a host's failure rate is expected to be, and how many documents that expectation is worth."""

    mean: float
    strength: float

    def shrink(self, failed: Column, documents: Column) -> Column:
        return (failed + self.mean * self.strength) / (documents + self.strength)


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its :func:`text_measures`, the rules' verdicts and ``kept``.

    ``host`` names the column that holds the domain; see :func:`domain_of`. A null or empty text has
    no words and fails. Texts of any length are measured whole. A row with a null host is judged on
    its own merits. Repeated rows each count and each get a row, and no rows give no rows.
    """
    return _annotate_quality(docs, host, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged."""
    rejected = (
        _annotate_quality(docs, host, rules)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return (
        with_row_key(docs, host)
        .join(materialize_for_join(rejected, "rejected"), "key", "left_anti")
        .select("doc.*")
    )


def extract_domain(url: Column) -> Column:
    """The host of a URL in lower case and without ``www.``; null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over a non-null text. Lines count only if they hold a word.

    ``n_dup_lines`` are lines equal to an earlier one. ``n_repeat_words`` are the words inside any
    three-word window that occurs more than once, its first occurrence included.
    """

    def count(parts: Column) -> Column:
        tokens, lines = parts["tokens"], parts["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, _SYMBOL_PATTERN, "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(tokens) > _WINDOW_WORDS, _count_repeated_words(tokens)
            ).otherwise(0),
            "n_lines": size(lines),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return bind_once(make_struct(tokens=words(text), lines=worded_lines), count)


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """From rows of ``host`` and ``failed``: each known host's shrunk ``host_failure_rate`` and ``host_rejected``."""
    counts = F.count("*").alias("documents"), count_if("failed").alias("failed")
    hosts = materialize(
        outcomes.filter("host IS NOT NULL").groupBy("host").agg(*counts), "hosts"
    )
    prior = fit_prior(hosts)
    rate = prior.shrink(col("failed"), col("documents"))
    rejected = 1 - rate < rules.min_host_standing * (1 - prior.mean)
    return hosts.select(
        "host", rate.alias("host_failure_rate"), rejected.alias("host_rejected")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Match the moments of ``failed / documents``. Each host counts once, so the largest does not set the prior."""
    rate = col("failed") / col("documents")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    # The share of the variance that sampling does not explain is 1 / (strength + 1).
    between_hosts = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / between_hosts - 1 if between_hosts > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _annotate_quality(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    measures = inline(array(compute_text_metrics(text_or_empty())))
    measured = docs.select(
        "doc_id", measures, col(host).alias("host"), make_row_key(host).alias("key")
    )

    def above(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | above(
        "n_repeat_words", rules.max_repeated_word_percent, "n_words"
    )
    failed = (
        base_failed
        | above("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | above("n_dup_lines", rules.max_repeated_line_percent, "n_lines")
    )
    outcomes = materialize(measured, "text-measures").withColumns(
        {"base_failed": base_failed, "failed": failed}
    )
    judged = look_up(
        outcomes, evaluate_hosts(outcomes, rules), "host", spread_by=["key"]
    )
    return judged.fillna({"host_rejected": False}).withColumn(
        "kept", ~col("failed") & ~col("host_rejected")
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Windows are first sorted as longs, a hash above a position. Only those whose hashes tie are compared as text."""

    def packed(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(get(tokens, start + i) for i in range(_WINDOW_WORDS))), 32
            )
            + start
        )

    def spelled(window: Column) -> Column:
        start = window.bitwiseAND(2**31 - 1).cast("int")
        return make_struct(
            text=array_join(F.slice(tokens, start + 1, _WINDOW_WORDS), " "), start=start
        )

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    windows = transform(sequence(lit(0), size(tokens) - _WINDOW_WORDS), packed)
    suspects = _find_prefix_collisions(windows, lambda window: shiftright(window, 32))
    repeated = _find_prefix_collisions(
        transform(suspects, spelled), lambda window: window["text"]
    )
    return bind_once(sort_array(repeated["start"]), covered)


def _find_prefix_collisions(
    values: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The elements that share their leading part with another."""

    def beside_their_like(ordered: Column) -> Column:
        def like(value: Column, index: Column) -> Column:
            return leading_part(value) == leading_part(get(ordered, index))

        return F.filter(
            ordered, lambda value, i: like(value, i - 1) | like(value, i + 1)
        )

    return bind_once(sort_array(values), beside_their_like)
