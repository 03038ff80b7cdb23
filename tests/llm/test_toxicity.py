import random
import string
import zlib

import numpy as np
import pytest
from made_up import documents, generate_prose, write_corpus
from support import collect_sorted_rows

from stakeline.llm import queries, toxicity
from stakeline.llm.label_model import fit_label_model
from stakeline.llm.ragged import Ragged
from stakeline.llm.voters import BUILT_IN_VOTERS, cast_votes


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    words = generate_prose(rng, 80).split() + rng.choices(insults, k=5)
    return " ".join(rng.sample(words, len(words)))


def test_voters_match_whole_words_stems_and_phrases():
    # Synthetic abusive text written for this test.
    texts = [
        "You are such an “IDIOT”!",
        "an idiotic trashcan",
        "Crétin, SHUT UP",
        "fucking",
        "",
    ]
    votes = cast_votes(
        BUILT_IN_VOTERS, Ragged.from_bytes([text.encode() for text in texts])
    )
    names = np.array([voter.name for voter in BUILT_IN_VOTERS])
    assert [names[row].tolist() for row in votes] == [
        ["insults", "name_calling"],
        [],
        ["french_abuse", "dismissal"],
        ["profanity"],
        [],
    ]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.5], [0.02, 0.05, 0.01, 0.03, 0.25]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05


def test_weakly_supervised_classifier_learns_term_not_covered_by_voters(spark):
    rng = random.Random(0)
    toxic = [
        generate_toxic_text(rng, ["idiot", "stupid", "scum", "shit", "zorbix"])
        for _ in range(80)
    ]
    clean = [generate_prose(rng, 80) for _ in range(400)]
    model = toxicity.fit_toxicity(documents(spark, list(enumerate(toxic + clean))))
    test_docs = documents(
        spark, [(0, generate_prose(rng, 80)), (1, generate_toxic_text(rng, ["zorbix"]))]
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        toxicity.score_toxicity(test_docs, model), "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_classifier_learns_new_language_without_holdout_label_leakage(
    spark, tmp_path_factory
):
    rng = random.Random(1)
    insults = [
        stem + suffix
        for stem in ("grumpf", "blarg")
        for suffix in ("o", "ik", "en", "ä")
    ]
    y_true = [int(rng.random() < 0.15) for _ in range(500)]
    texts = [
        generate_toxic_text(rng, insults) if label else generate_prose(rng, 80)
        for label in y_true
    ]

    def score_corpus(flip_holdout: int) -> list[tuple]:
        is_holdout = [
            zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(y_true))
        ]
        labels = [
            (i, None, label ^ (flip_holdout and is_holdout[i]))
            for i, label in enumerate(y_true)
        ]
        corpus_dir = tmp_path_factory.mktemp("corpus")
        corpus_dir = write_corpus(
            corpus_dir, documents=list(enumerate(texts)), labels=labels
        )
        return sorted(queries.toxicity_scores(spark, corpus_dir).collect())

    scored = score_corpus(flip_holdout=0)
    assert [row.predicted for row in scored] == y_true
    assert score_corpus(flip_holdout=1) == scored


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(2)
    benign_words = [f"plant{i}" for i in range(10)]
    original = f"{generate_toxic_text(rng, ['idiot'])} {' '.join(benign_words)}"
    toxic = [f"{original} {generate_prose(rng, 3)}" for _ in range(60)]
    toxic += [generate_toxic_text(rng, ["idiot", "scum"]) for _ in range(30)]
    texts = toxic + [generate_prose(rng, 80) for _ in range(400)]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"id < {len(toxic)} AS label"
    )
    model = toxicity.fit_toxicity(documents(spark, list(enumerate(texts))), labels)
    assert not set(benign_words) & set(model.terms)
    test_docs = documents(
        spark, [(0, generate_toxic_text(rng, benign_words)), (1, original)]
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        toxicity.score_toxicity(test_docs, model), "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_classifier_detects_toxicity_in_rarest_language(spark):
    rng = random.Random(3)
    # Each language's insults are synthetic strings of random letters.
    *common_lexicons, rare_lexicon = (
        ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(20)]
        for _ in range(41)
    )

    def generate_text_with_all(insults: list[str]) -> str:
        words = generate_prose(rng, 40).split() + insults
        return " ".join(rng.sample(words, len(words)))

    toxic = [
        generate_text_with_all(insults)
        for insults in common_lexicons * 12 + [rare_lexicon] * 8
    ]
    texts = toxic + [generate_prose(rng, 80) for _ in range(1500)]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"id < {len(toxic)} AS label"
    )
    model = toxicity.fit_toxicity(documents(spark, list(enumerate(texts))), labels)
    test_docs = documents(
        spark, [(0, generate_prose(rng, 60)), (1, generate_text_with_all(rare_lexicon))]
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        toxicity.score_toxicity(test_docs, model), "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.9
    mined_terms = {
        term for voter in model.voters for term in getattr(voter, "terms", ())
    }
    assert set(rare_lexicon).union(*common_lexicons) <= mined_terms & set(model.terms)
