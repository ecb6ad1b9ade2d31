"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their stems, so inflections absent from the training data still match. Feature
selection runs in Spark: every term is tested for association with the label, first across all labelled
texts and then within the texts containing each selected term. The model is fitted on terms that pass
either test and learns their pairwise interactions, such as an insult occurring with the name of a group.
Scoring is one pass over the corpus with a model of a few hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from quietbid.llm.batches import (
    LOWERCASE_TERM_TABLE,
    TokenizedBatch,
    ddl_to_arrow_schema,
    distinct,
    concat_ranges,
    find_run_starts,
    make_text_udf,
    iter_text_batches,
)
from quietbid.llm.columns import text_or_empty
from quietbid.llm.factorization import (
    TrainingExamples,
    FactorizationMachine,
    SparseFeatureMatrix,
    fit_factorization_machine,
)
from quietbid.scaling.scratch import materialize, scratch_scope

_STEM_BYTES = (4, 6)
# A term's hash and a text's index within its batch are packed into one integer; the index takes this many bits.
_TEXT_BITS = 20
_TERM_COUNTS_SCHEMA = "term long, texts long, toxic long"
_TERM_POSTINGS_SCHEMA = "term long, holders array<int>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training on a deterministic sample of at most ``max_examples`` documents and ``max_terms`` terms.

    A term needs a likelihood-ratio statistic of at least ``min_evidence``; 15 is a p-value of about 0.0001.
    With enough examples every common word passes, so a term must also shift the log odds by ``min_effect``.
    It may meet both thresholds across all examples, or within those containing any one term that does.
    """

    max_examples: int = 50_000
    max_terms: int = 4096
    min_evidence: float = 15.0
    min_effect: float = 0.7
    rank: int = 8
    penalty: float = 0.2


DEFAULT_TOXICITY_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. ``terms`` are sorted hashes; feature ``i`` is the presence of ``terms[i]``.

    ``is_partner`` marks interaction terms, which are informative only in combination with another term.
    """

    terms: np.ndarray
    is_partner: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on the full text and independent of other rows.

        A null or empty text gets the same score as any text with no selected terms.
        """

        def predict_probabilities(texts: Sequence[bytes]) -> dict:
            return {
                "score": self.machine.probabilities(
                    SparseFeatureMatrix(
                        *_extract_features(texts, self.terms), self.is_partner
                    )
                )
            }

        return make_text_udf(predict_probabilities, "score double")(text)["score"]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_TOXICITY_SETTINGS,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and ``toxic`` as 0 or 1.

    Label rows containing a null are dropped. Duplicate ids are reduced to their maximum label and
    maximum text. Identical texts with the same label are also deduplicated, since otherwise all their
    words would appear significant. Null texts are treated as empty. Without examples, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    with scratch_scope(docs.sparkSession):
        examples = labelled.groupBy("doc_id", "toxic").agg(
            F.max(text_or_empty()).alias("text")
        )
        examples = materialize(examples.drop("doc_id").distinct(), "toxicity-examples")
        informative_terms = _select_informative_terms(examples, settings)
        terms, log_odds = _sort_terms_by_hash(informative_terms)
        patterns = _aggregate_feature_patterns(examples, terms)
        if interaction_terms := _select_interaction_terms(
            examples, terms, patterns, settings
        ):
            terms, log_odds = _sort_terms_by_hash(informative_terms + interaction_terms)
            patterns = _aggregate_feature_patterns(examples, terms)
    is_interaction = np.isin(terms, [row.term for row in interaction_terms])
    machine = fit_factorization_machine(
        patterns, log_odds, settings.rank, settings.penalty, is_interaction
    )
    return ToxicityModel(terms, is_interaction, machine)


def _sort_terms_by_hash(term_stats: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes and their corresponding log odds."""
    sorted_stats = sorted(term_stats)
    return np.array([row.term for row in sorted_stats], np.int64), np.array(
        [row.log_odds for row in sorted_stats], float
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> list[Row]:
    """Select the terms most associated with the label by a G-test, with each term's effect on the log odds.

    These effects are the prior for the weights. Insults tend to co-occur, so with a zero prior they
    would split one weight between them, and a single insult would go undetected.
    """
    schema = ddl_to_arrow_schema(_TERM_COUNTS_SCHEMA)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    hashes, text_ids = _hash_terms(texts)
                    deduped_hashes = (
                        distinct(hashes << _TEXT_BITS | text_ids) >> _TEXT_BITS
                    )
                    run_starts = find_run_starts(deduped_hashes)
                    doc_counts = np.diff(run_starts, append=len(deduped_hashes))
                    yield pa.record_batch(
                        [deduped_hashes[run_starts], doc_counts, doc_counts * label],
                        schema,
                    )

    def log_likelihood(n_texts: Column, n_toxic: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / n_texts)).otherwise(0)
            for count in (n_toxic, n_texts - n_toxic)
        )

    total_texts, total_toxic = map(
        lit, examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    )
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    split_log_likelihood = log_likelihood(n_texts, n_toxic) + log_likelihood(
        total_texts - n_texts, total_toxic - n_toxic
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_texts, total_toxic))
    class_counts = (n_toxic, total_toxic), (
        n_texts - n_toxic,
        total_texts - total_toxic,
    )
    # Additive smoothing: adding 0.5 to each class's rescaled count keeps the odds finite.
    lift = [
        log(try_divide(count * total_texts, class_total) + 0.5)
        for count, class_total in class_counts
    ]
    by_term = examples.mapInArrow(count_terms, _TERM_COUNTS_SCHEMA).groupBy("term")
    term_stats = by_term.agg(
        g_statistic.alias("evidence"), (lift[0] - lift[1]).alias("log_odds")
    )
    is_informative = (col("evidence") >= settings.min_evidence) & (
        F.abs("log_odds") >= settings.min_effect
    )
    ranked_terms = term_stats.filter(is_informative).orderBy(desc("evidence"), "term")
    return ranked_terms.limit(settings.max_terms).collect()


def _select_interaction_terms(
    examples: DataFrame,
    terms: np.ndarray,
    patterns: TrainingExamples,
    settings: ToxicitySettings,
) -> list[Row]:
    """Select additional terms that predict the label within texts containing one of ``terms``.

    Their prior weight is zero. All pairs are counted inside a task, one candidate term at a time,
    so they are never materialized as rows.
    """
    counts_by_label = patterns.counts - patterns.positives, patterns.positives
    totals = np.array(
        [
            np.bincount(patterns.features, np.repeat(n, patterns.sizes), len(terms))
            for n in counts_by_label
        ]
    )
    has_both_labels = totals.all(axis=0)
    if not has_both_labels.any():
        return []
    # Each candidate is tested many times, so penalize its statistic to keep the same false positive rate.
    multiple_testing_penalty = 2 * np.log(has_both_labels.sum())
    starts = np.cumsum(patterns.sizes) - patterns.sizes

    def score_candidate(postings: np.ndarray) -> float:
        pattern, label = np.divmod(postings, 2)
        sizes = patterns.sizes[pattern]
        cells = patterns.features[concat_ranges(starts[pattern], sizes)] + np.repeat(
            label, sizes
        ) * len(terms)
        pair_counts = np.bincount(cells, minlength=totals.size).reshape(totals.shape)
        is_testable = has_both_labels & pair_counts.any(axis=0)
        observed = np.stack([pair_counts, totals - pair_counts])[:, :, is_testable]
        expected = (
            observed.sum(axis=1, keepdims=True)
            * totals[:, is_testable]
            / totals[:, is_testable].sum(axis=0)
        )
        g_statistic = 2 * (
            observed * np.log(np.maximum(observed, 1) / np.where(observed, expected, 1))
        ).sum(axis=(0, 1))
        log_odds = np.log((observed[:, 1] + 0.5) / (observed[:, 0] + 0.5))
        return (
            g_statistic[np.abs(log_odds[0] - log_odds[1]) >= settings.min_effect].max(
                initial=0
            )
            - multiple_testing_penalty
        )

    def score_candidates(posting_lists: pa.Array) -> pa.Array:
        return pa.array(
            [score_candidate(postings.values.to_numpy()) for postings in posting_lists],
            pa.float64(),
        )

    evidence = arrow_udf(score_candidates, "double")("holders").alias("evidence")
    term_stats = _build_postings(examples, terms, patterns, has_both_labels).select(
        "term", evidence, lit(0.0).alias("log_odds")
    )
    top_terms = term_stats.orderBy(desc("evidence"), "term").limit(
        settings.max_terms - len(terms)
    )
    return [row for row in top_terms.collect() if row.evidence >= settings.min_evidence]


def _build_postings(
    examples: DataFrame,
    terms: np.ndarray,
    patterns: TrainingExamples,
    target_mask: np.ndarray,
) -> DataFrame:
    """Build a posting list for each term not in ``terms``, over texts containing a term marked in ``target_mask``.

    Each text is encoded as ``2 * pattern_id + label``.
    """
    schema = ddl_to_arrow_schema(_TERM_POSTINGS_SCHEMA)

    def build_pattern_keys(features: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        return [
            pattern.tobytes() for pattern in np.split(features, np.cumsum(sizes))[:-1]
        ]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_ids = {
            key: index
            for index, key in enumerate(
                build_pattern_keys(patterns.features, patterns.sizes)
            )
        }
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    features, sizes = _extract_features(texts, terms)
                    codes = np.array(
                        [
                            2 * pattern_ids[key] + label
                            for key in build_pattern_keys(features, sizes)
                        ],
                        np.int32,
                    )
                    hashes, text_ids = _hash_terms(texts)
                    has_target = (
                        SparseFeatureMatrix(features, sizes).times(target_mask) > 0
                    )
                    pairs = distinct(
                        (hashes << _TEXT_BITS | text_ids)[has_target[text_ids]]
                    )
                    hashes, text_ids = np.divmod(
                        pairs[~np.isin(pairs >> _TEXT_BITS, terms)], 2**_TEXT_BITS
                    )
                    run_starts = find_run_starts(hashes)
                    postings = pa.ListArray.from_arrays(
                        np.append(run_starts, len(hashes)), codes[text_ids]
                    )
                    yield pa.record_batch([hashes[run_starts], postings], schema)

    by_term = examples.mapInArrow(emit_postings, _TERM_POSTINGS_SCHEMA).groupBy("term")
    return by_term.agg(flatten(collect_list("holders")).alias("holders"))


def _aggregate_feature_patterns(
    examples: DataFrame, terms: np.ndarray
) -> TrainingExamples:
    """Group examples by feature set, counting the total and toxic texts in each group."""

    def extract_feature_lists(texts: Sequence[bytes]) -> dict:
        features, sizes = _extract_features(texts, terms)
        return {"features": np.split(features, np.cumsum(sizes))[:-1]}

    features = make_text_udf(extract_feature_lists, "features array<int>")("text")[
        "features"
    ]
    patterns = examples.select(features.alias("features"), "toxic").groupBy("features")
    sets, *counts = (
        patterns.agg(F.count("*"), F.sum("toxic")).orderBy("features").toArrow().columns
    )
    return TrainingExamples(
        *(
            column.to_numpy()
            for column in (pc.list_flatten(sets), pc.list_value_length(sets), *counts)
        )
    )


def _hash_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every term occurrence."""
    words = TokenizedBatch(texts, LOWERCASE_TERM_TABLE)
    hashes = [words.hashes()]
    text_ids = [words.text_of]
    for stem_bytes in _STEM_BYTES:
        longer_than_stem = words.ends - words.starts > stem_bytes
        hashes.append(words.hashes(stem_bytes)[longer_than_stem])
        text_ids.append(words.text_of[longer_than_stem])
    return np.concatenate(hashes).view(np.int64) >> _TEXT_BITS, np.concatenate(text_ids)


def _extract_features(
    texts: Sequence[bytes], terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``terms`` in each text, flattened in text order, and the count per text."""
    hashes, text_ids = _hash_terms(texts)
    # Prefilter with a lookup table on the low bits to discard most occurrences before the search.
    low_bits = 2**18 - 1
    candidates = np.flatnonzero(
        np.isin(hashes & low_bits, terms & low_bits, kind="table")
    )
    matches = candidates[np.isin(hashes[candidates], terms)]
    pairs = distinct(text_ids[matches] << 32 | terms.searchsorted(hashes[matches]))
    return pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
