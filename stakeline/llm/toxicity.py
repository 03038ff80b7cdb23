"""Score documents for toxicity using weak supervision (Ratner et al., 2017).

1. Lexicon and pattern voters (labelling functions) vote on every document. If hand labels are
   provided, extra lexicons of toxic words and stems are mined from them, which covers languages
   that the built-in lexicons do not.
2. A label model estimates voter accuracies and correlations from the votes on the full corpus.
3. A linear classifier is trained on the label model's posteriors. It selects its own vocabulary,
   so it also learns terms that no voter covers.

Counting votes and scoring each scan the full corpus. Neither pass shuffles any text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, log, pmod, xxhash64

from stakeline.llm.frames import sparing_disk
from stakeline.llm.label_model import LabelModel, fit_label_model
from stakeline.llm.ragged import Ragged
from stakeline.llm.tasks import (
    Columns,
    map_partitions,
    apply_text_udf,
    iter_text_slices,
    text_as_utf8,
)
from stakeline.llm.training import (
    MAX_LABELLED,
    Design,
    fit_logistic,
    sigmoid,
    with_labels,
    drop_near_duplicates,
)
from stakeline.llm.voters import BUILT_IN_VOTERS, LexiconVoter, Terms, Voter, cast_votes
from stakeline.runtime.scratch import (
    materialize_with_cleanup,
    materialize,
    temporary_tables,
)
from stakeline.runtime.small_tables import collect_bounded

MAX_TRAINING_DOCS = 50_000

# Minimum toxic-to-clean frequency ratio for a mined term, and the minimum number of toxic texts
# it must appear in.
_MIN_RATE_RATIO = 10
_MIN_TOXIC_TEXTS = 3
# Each mined lexicon gets one voter per level: (minimum count, minimum fraction) of matching words.
_VOTER_THRESHOLDS = {"any": (1, 0.0), "some": (2, 0.004), "many": (3, 0.008)}
_RIDGE = 0.3
# Scale down per-term features so their weights act only as corrections to the shared weight.
_TERM_FEATURE_SCALE = 0.3
_SMOOTHING_WORDS = 100
# Sum weights as fixed-point integers so term selection does not depend on task order.
_FIXED_POINT_SCALE = 1000
_ALL_WORDS = ""


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, with the voters and label model used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    terms: tuple[str, ...]
    intercept: float
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    max_labelled: int = MAX_LABELLED,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Fit a model from votes on all documents and optional ``labels`` (``doc_id``, ``label``).

    Uses at most ``max_labelled`` hand labels, ignoring null and conflicting ones. The classifier
    is trained on a hash-based sample of at most ``max_training_docs`` labelled and unlabelled
    documents, with near-duplicates removed. Its vocabulary is the lexicon terms plus every term
    significantly associated with toxicity in the sample. If ``docs`` is empty, the model scores
    every text as 0.5.
    """
    with temporary_tables(), sparing_disk(docs.sparkSession):
        lexicon_terms = {
            term for voter in voters for term in getattr(voter, "terms", ())
        }
        if labels is None:
            texts = docs.select("doc_id", "text", lit(None).cast("int").alias("label"))
        else:
            texts = with_labels(docs, labels, max_labelled)
        hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1)))
        candidates = texts.where(isnotnull("label") | (hash_bucket < max_training_docs))
        sample = materialize_with_cleanup(
            lambda: drop_near_duplicates(candidates), "sample"
        )
        voters = (*voters, *_mine_lexicon_voters(sample.where(isnotnull("label"))))
        label_model = _fit_label_model_from_votes(texts, voters)

        def predict_posterior(texts: Ragged) -> np.ndarray:
            return label_model.posterior(cast_votes(voters, texts))

        soft_label = apply_text_udf(
            predict_posterior, "double", text_as_utf8(repaired=True)
        )
        examples = materialize(
            sample.withColumn("label", coalesce("label", soft_label)), "examples"
        )
        terms = tuple(sorted(lexicon_terms.union(_select_toxic_terms(examples))))
        intercept, weights = _fit_classifier(examples, terms, max_training_docs)
    return ToxicityModel(tuple(voters), label_model, terms, intercept, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's text is toxic.

    Null and empty texts score the same as a text with no vocabulary terms. The score depends only
    on the text, so duplicate rows get identical scores.
    """

    def score_batch(texts: Ragged) -> np.ndarray:
        return sigmoid(
            _build_features(texts, model.terms).times(model.weights) + model.intercept
        )

    return docs.withColumn(
        "score", apply_text_udf(score_batch, "double", text_as_utf8(repaired=True))
    )


def _mine_lexicon_voters(labelled_docs: DataFrame) -> list[Voter]:
    terms = _select_toxic_terms(labelled_docs)
    lexicons = {
        "words": tuple(term for term in terms if not term.endswith("*")),
        "stems": tuple(term for term in terms if term.endswith("*")),
    }
    return [
        LexiconVoter(f"{level}_mined_{kind}", lexicon, *thresholds)
        for kind, lexicon in lexicons.items()
        for level, thresholds in _VOTER_THRESHOLDS.items()
        if lexicon
    ]


def _fit_label_model_from_votes(
    texts: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    def encode_votes(texts: Ragged) -> pa.Array:
        return pa.array([votes.tobytes() for votes in cast_votes(voters, texts)])

    votes_df = texts.withColumn(
        "votes", apply_text_udf(encode_votes, "binary", text_as_utf8(repaired=True))
    )
    patterns = collect_bounded(
        votes_df.groupBy("votes", "label").count(), "patterns of votes"
    )
    patterns.sort(key=lambda row: (row.votes, str(row.label)))
    votes = np.array([list(row.votes) for row in patterns], bool)
    counts = np.array([row["count"] for row in patterns], float)
    hand_labels = np.array([row.label for row in patterns], float)
    return fit_label_model(
        votes.reshape(len(patterns), len(voters)), counts, hand_labels
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the terms significantly overrepresented in texts whose ``label`` is near 1.

    The likelihood ratio threshold grows with the number of terms tested, to correct for multiple
    comparisons. All passing terms are kept, since their number is bounded by the sample size
    regardless of the corpus size.
    """
    texts = examples.select(
        text_as_utf8(repaired=True).alias("text"), col("label").cast("double")
    )
    partial_counts = map_partitions(
        texts, _count_terms, "term string, toxic long, clean long, texts long"
    )
    sum_exprs = [
        (F.sum(name) / _FIXED_POINT_SCALE).alias(name)
        for name in ("toxic", "clean", "texts")
    ]
    frequent_terms = materialize(
        partial_counts.groupBy("term")
        .agg(*sum_exprs)
        .where(col("texts") >= _MIN_TOXIC_TEXTS),
        "terms",
    )
    totals = frequent_terms.where(col("term") == _ALL_WORDS).first()
    if totals is None or not totals.clean:
        return []
    toxic = col("toxic")
    clean = col("clean") + 1e-9
    base_rate = totals.toxic / (totals.toxic + totals.clean)
    log_likelihood_ratio = toxic * log(toxic / base_rate) + clean * log(
        clean / (1 - base_rate)
    )
    log_likelihood_ratio -= (toxic + clean) * log(toxic + clean)
    meets_rate_ratio = toxic / totals.toxic >= _MIN_RATE_RATIO * clean / totals.clean
    toxic_terms = frequent_terms.where(
        meets_rate_ratio & (log_likelihood_ratio >= math.log(frequent_terms.count()))
    )
    return sorted(toxic_terms.select("term").toArrow()["term"].to_pylist())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield label-weighted toxic and clean counts for each term.

    A term that occurs n times in one text counts as sqrt(n), to dampen term burstiness.
    """
    for batch in batches:
        batch_weights = np.round(batch["label"].to_numpy() * _FIXED_POINT_SCALE)
        for rows, texts in iter_text_slices(batch["text"]):
            tokens = Terms(texts)
            toxic_weights = batch_weights[rows]
            for form in tokens.forms:
                encoded = form.dictionary_encode()
                codes = encoded.indices.fill_null(-1).to_numpy()[tokens.words.values]
                pair_keys = (codes.astype(np.int64) * len(texts) + tokens.owners)[
                    codes >= 0
                ]
                pair_keys, term_counts = np.unique(pair_keys, return_counts=True)
                term_ids, doc_indices = np.divmod(pair_keys, len(texts))
                yield _aggregate_term_counts(
                    encoded.dictionary,
                    term_ids,
                    np.sqrt(term_counts),
                    toxic_weights[doc_indices],
                )
            word_counts = tokens.words.lengths()
            yield _aggregate_term_counts(
                pa.array([_ALL_WORDS]),
                np.zeros_like(word_counts),
                word_counts,
                toxic_weights * (word_counts > 0),
            )


def _aggregate_term_counts(
    vocabulary: pa.Array,
    terms: np.ndarray,
    counts: np.ndarray,
    toxic_weights: np.ndarray,
) -> Columns:
    weighted_counts = {
        "toxic": counts * toxic_weights,
        "clean": counts * (_FIXED_POINT_SCALE - toxic_weights),
        "texts": toxic_weights,
    }
    return {"term": vocabulary} | {
        name: np.bincount(terms, np.round(values), len(vocabulary)).astype(np.int64)
        for name, values in weighted_counts.items()
    }


def _fit_classifier(
    examples: DataFrame, terms: Sequence[str], max_rows: int
) -> tuple[float, np.ndarray]:
    feature_schema = "columns array<int>, values array<double>"
    features = apply_text_udf(
        partial(_feature_lists, terms=terms),
        feature_schema,
        text_as_utf8(repaired=True),
    )
    table = (
        examples.select(
            xxhash64("text", "label").alias("draw"), "label", features.alias("x")
        )
        .select("draw", "label", "x.*")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    design = Design(rows, columns, values, (len(table), len(terms) + 2))
    return fit_logistic(
        design, table["label"].to_numpy(), np.ones(len(table)), 0.0, _RIDGE
    )


def _feature_lists(texts: Ragged, terms: Sequence[str]) -> Columns:
    design = _build_features(texts, terms)
    order = np.argsort(design.rows, kind="stable")
    offsets = np.searchsorted(design.rows[order], np.arange(len(texts) + 1))
    return {
        "columns": Ragged(design.columns[order], offsets).to_lists(),
        "values": Ragged(design.values[order], offsets).to_lists(),
    }


def _build_features(texts: Ragged, terms: Sequence[str]) -> Design:
    """Build a sparse design matrix of log-scaled term frequencies per hundred words.

    Two extra columns hold the log-scaled rate and count of matches across all terms. These provide
    shared weights for rare terms, which have too few examples to learn their own.
    """
    tokens = Terms(texts)
    rate_scale = 100 / (tokens.words.lengths() + _SMOOTHING_WORDS)
    word_indices, term_ids = tokens.find(terms)
    pair_keys, term_counts = np.unique(
        tokens.owners[word_indices] * len(terms) + term_ids, return_counts=True
    )
    rows, columns = np.divmod(pair_keys, len(terms))
    matched_rows, match_counts = np.unique(
        tokens.owners[np.unique(word_indices)], return_counts=True
    )
    term_features = _TERM_FEATURE_SCALE * np.log1p(term_counts * rate_scale[rows])
    return Design(
        np.concatenate([rows, matched_rows, matched_rows]),
        np.concatenate(
            [columns, np.repeat([len(terms), len(terms) + 1], len(matched_rows))]
        ),
        np.concatenate(
            [
                term_features,
                np.log1p(match_counts * rate_scale[matched_rows]),
                np.log1p(match_counts),
            ]
        ),
        (len(texts), len(terms) + 2),
    )
