"""Check each corpus query against a reference implementation on sample, edge-case and empty data."""

import hashlib
import zlib
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import brute_force
import duckdb
import numpy as np
import pytest
from support import assert_same_rows, assert_same_table, read_rows

from stakeline.llm import queries
from stakeline.llm.__main__ import main
from stakeline.llm.sql import URL_VERDICTS_SQL


def read_document_texts(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_near_duplicate_groups(spark, corpus_dir):
    fingerprints = [
        (doc_id, brute_force.fingerprint(text))
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    groups = brute_force.hamming_groups({fp for _, fp in fingerprints}, 3)

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (i for i, f in fingerprints if f in groups[fp] and i is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir).collect(), expected
    )


def test_source_mix(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents")
    doc_sizes = [
        (r["doc_id"], len(brute_force.split_words(r["text"])), r["source"])
        for r in rows
    ]
    sources = sorted(
        {source for *_, source in doc_sizes}, key=lambda name: (name is None, name)
    )
    source_sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in sources
    }
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = brute_force.capped_targets(source_sizes, weights, Fraction(3, 2), 2)

    mixed = queries.source_mix(spark, corpus_dir).collect()
    expected = [
        (i, size, source_sizes[source], float(targets[source]))
        for i, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in mixed], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in mixed)
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in mixed if row.source == source)
        assert sampled_words == pytest.approx(float(target), rel=0.005, abs=1)


def test_url_verdicts(spark, corpus_dir):
    with duckdb.connect() as connection:
        pages = connection.read_parquet(f"{corpus_dir}/pages.parquet")
        pages.select("page_id, url").create("pages")
        expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, corpus_dir).toArrow(), expected)


def test_repeated_passages(spark, corpus_dir):
    rows = read_document_texts(corpus_dir)
    spans = brute_force.find_repeated_spans(rows, 100)
    expected = []
    for row in rows:
        data = (row[1] or "").encode()
        cleaned = bytearray(data)
        for start, end in reversed(spans[row]):
            del cleaned[start:end]
        expected.append(
            (
                row[0],
                len(data),
                len(data) - len(cleaned),
                len(spans[row]),
                sha256(cleaned),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, corpus_dir).collect(), expected)


def test_quality_verdicts(spark, corpus_dir):
    counts = [
        (doc_id, *brute_force.base_counts(text))
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert all(
        row.kept is (not row.base_failed and row.log_ratio >= -0.25) for row in verdicts
    )


def test_bpe_round_trip(spark, corpus_dir):
    expected = []
    for doc_id, text in read_document_texts(corpus_dir):
        ids = brute_force.token_ids(text)
        decoded = brute_force.tokenizer().decode(ids, skip_special_tokens=False)
        digests = sha256(",".join(map(str, ids)).encode()), sha256(decoded.encode())
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_token_store_round_trip(spark, corpus_dir):
    rows = sorted(
        read_document_texts(corpus_dir), key=lambda row: (row[0] is None, row[0])
    )
    encoded = [np.array([*brute_force.token_ids(text), 2], "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, offset in zip(rows, encoded, offsets, strict=False)
    ]
    assert_same_rows(
        queries.token_store_round_trip(spark, corpus_dir).collect(), expected
    )


def test_nearest_embeddings(spark, corpus_dir):
    vectors = {
        row["vec_id"]: vector
        for row in read_rows(corpus_dir, "embeddings")
        if np.isfinite(vector := np.array(row["embedding"] or [], float)).all()
        and vector.any()
    }
    true_pairs = {
        (query, vec_id)
        for query in vectors
        if query % 20 == 0
        for vec_id in sorted(
            set(vectors) - {query}, key=lambda i: -vectors[i] @ vectors[query]
        )[:20]
    }
    actual = sorted(queries.nearest_embeddings(spark, corpus_dir).collect())
    assert Counter(row.query_id for row in actual) == Counter(
        query for query, _ in true_pairs
    )
    assert len(true_pairs & {(r.query_id, r.vec_id) for r in actual}) >= 0.9 * len(
        true_pairs
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1)],
)
def test_classifiers_score_every_row_using_only_text(
    spark, corpus_dir, query, folds, fold
):
    rows = read_document_texts(corpus_dir)
    scored = query(spark, corpus_dir).collect()
    held_out = [
        (i, i is not None and zlib.crc32(str(i).encode()) % folds == fold)
        for i, _ in rows
    ]
    assert_same_rows([row[:2] for row in scored], held_out)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    texts = {doc_id: text or "" for doc_id, text in rows}
    assert len({(texts[row.doc_id], row.score) for row in scored}) == len(
        set(texts.values())
    )


def test_cli_runs_query_by_name(spark, sample, tmp_path, capsys):
    output_dir = str(tmp_path / "verdicts")
    main(["url_verdicts", "--data", sample, "--out", output_dir])
    assert spark.read.parquet(output_dir).count() == len(read_rows(sample, "pages"))
    with pytest.raises(SystemExit):
        main(["url_verdicts", "--data", str(tmp_path), "--out", output_dir])
    assert "has no pages.parquet" in capsys.readouterr().err
