from collections import Counter

import brute_force
from made_up import documents, generate_edge_case_documents, with_colliding_columns
from pyspark.sql.functions import col, length, lit
from support import collect_sorted_rows

import corpus_pipeline
from stakeline.llm import corpus, queries
from stakeline.runtime.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, sample):
    tables = [corpus.read(spark, sample, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduped, trimmed, mixed = (
        sorted(collect_sorted_rows(t, "doc_id", "text")) for t in tables[:-1]
    )

    kept_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample).where("kept").collect()
    }
    assert filtered == [row for row in raw if row[0] in kept_ids] != raw

    fingerprints = {row: brute_force.fingerprint(row[1]) for row in filtered}
    groups = brute_force.hamming_groups(set(fingerprints.values()), 3)
    assert (
        deduped
        == sorted({groups[fingerprints[row]]: row for row in filtered[::-1]}.values())
        != filtered
    )

    spans = brute_force.find_repeated_spans(deduped, 100)
    assert [old != new for old, new in zip(deduped, trimmed, strict=True)] == [
        bool(spans[row]) for row in deduped
    ]
    assert tables[3].where(col("n_chars") != length("text")).isEmpty()

    word_counts = [
        sum(len(brute_force.split_words(text)) for _, text in rows)
        for rows in (trimmed, mixed)
    ]
    assert abs(word_counts[1] / word_counts[0] - 1.5) < 0.001

    encoded = sorted(
        (doc_id, brute_force.token_ids(text), True) for doc_id, text in mixed
    )
    for result in (tables[-1], corpus_pipeline.run(spark, sample)):
        assert (
            sorted(collect_sorted_rows(result, "doc_id", "ids", "round_trips"))
            == encoded
        )


def test_mix_sources_emits_whole_documents_and_respects_quotas(spark, empty_corpus):
    sources = [None, *(f"source {number}" for number in range(29))]
    rows = [
        (n, " ".join([f"w{n}"] * (20 + n * 7 % 21)), sources[n % 30]) for n in range(90)
    ]
    rows += [(n, " ".join([f"w{n}"] * 37), "source 1") for n in range(90, 130)]
    docs = documents(spark, rows).withColumns(
        {"lang": lit("en"), "n_chars": length("text")}
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, empty_corpus).collect()
    assert sum(row.text != rows[row.doc_id][1] for row in mixed) == 0
    assert max(Counter(row.doc_id for row in mixed).values()) == corpus.MAX_REPEATS

    max_words, excess = 40, Counter()
    for row in mixed:
        excess[row.source] += len(brute_force.split_words(row.text))
    for quota in corpus.plan_standard_mix(docs, carry=("doc_id",)).quotas().collect():
        excess[quota.source] -= quota.words
    assert (
        max(map(abs, excess.values())) < max_words
        and abs(excess.total()) <= max_words / 2
    )


def test_stages_handle_edge_case_rows_and_colliding_columns(spark, odd_corpus):
    nulls = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs = with_colliding_columns(
        documents(spark, generate_edge_case_documents()).withColumns(nulls)
    )
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stage(spark, docs, odd_corpus)
        assert tuple(result.columns) == corpus.DOCUMENT_COLUMNS and result.collect()
    assert encode(spark, docs, odd_corpus).where("round_trips").count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
