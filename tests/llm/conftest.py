import random

import numpy as np
import pytest
from made_up import generate_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write an edge-case corpus with nulls, duplicates, ties and extra columns in every table."""
    rows = generate_edge_case_documents()
    rng = random.Random(3)
    labels = [(doc_id, 1, rng.choice([0, 0, 1, None])) for doc_id, _, _ in rows[:30]]
    # Synthetic URLs.
    urls = [
        None,
        "",
        "no scheme/en/",
        "://",
        "HTTPS://WWW.Example.NET/en/a?x=/de/",
        "https://example.net/EN/",
        "https://example.net",
        "https://notexample.net/en/",
        "http://a.b.example.com/de/#top",
        "http://example.com:80/de/",
        "http://m.casino-win.example.org/fr/1",
        "http://m.casino-win.example.org/en/1",
        "http://roads.example.org/en/?next=http://example.net/",
        "http://ÉX.org#/fr/",
        "http://" + "a." * 5000 + "net/" + "b" * 5000,
    ]
    vectors = np.random.default_rng(0).normal(size=(12, 4)).tolist()
    vectors += [
        vectors[1],
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [float("nan")] * 4,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(doc_id, text, None, source, None) for doc_id, text, source in rows],
        labels=[*labels, *labels[:2], (None, 0, 1), (10**9, None, None)],
        pages=[*enumerate(urls), (4, urls[4]), (None, urls[5])],
        embeddings=[(20 * i, vector) for i, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
