"""Tests for BPE encoding with shared chunks and for the binary token store."""

import json
import random
from functools import cache
from pathlib import Path

import brute_force
import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from made_up import documents, generate_prose
from pyspark.sql.functions import lit
from support import collect_sorted_rows
from tokenizers import Tokenizer

from stakeline.errors import MissingInputError, StakelineError
from stakeline.llm import bpe
from stakeline.llm.corpus import tokenizer_path
from stakeline.llm.encoder import Encoder, BroadcastEncoder
from stakeline.llm.perfect_hash import PerfectHash
from stakeline.llm.ragged import Ragged
from stakeline.llm.token_store import TokenStore, write_token_store
from stakeline.llm.word_cache import WordCache
from stakeline.runtime.small_tables import create_small_dataframe

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.!,<|1\u00a0\u0085\u2003\u3000\x1cé漢🙂",
    "the",
    "'s",
    "ll",
    "  ",
]
EDGE_CASE_FRAGMENTS.append("<|endoftext|>")
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)


@cache
def encoder() -> Encoder:
    return Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


def to_ragged_bytes(texts: list[str]) -> Ragged:
    return Ragged.from_bytes([text.encode() for text in texts])


@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(
    st.lists(edge_case_texts, min_size=1, max_size=4), st.sampled_from([1, 3, 16])
)
def test_chunked_and_per_word_encoding_match_full_text_encoding(texts, chunk_bytes):
    expected = list(map(brute_force.token_ids, texts))
    assert encoder().encode(to_ragged_bytes(texts)).to_lists().to_pylist() == expected
    ids = bpe.encode_in_chunks(to_ragged_bytes(texts), encoder(), chunk_bytes, {})
    assert ids.to_lists().to_pylist() == expected
    assert encoder().decode(ids) == texts


def test_word_cache_handles_collisions_and_avoids_reencoding():
    encoded_words = []

    def fake_encode(words: Ragged) -> Ragged:
        encoded_words.extend(words.to_bytes())
        ids = [
            np.array([len(word), *word[::-2]], np.int32).tobytes()
            for word in words.to_bytes()
        ]
        return Ragged.from_bytes(ids, np.int32)

    cache = WordCache(largest_id=255, slot_bits=3)
    rng = random.Random(0)
    vocabulary = [
        "a" * size + suffix for size in range(30) for suffix in ("b", "\0", "b\0")
    ]
    for _ in range(300):
        words = to_ragged_bytes(rng.sample(vocabulary, 5))
        assert (
            cache.encode(words, fake_encode).to_bytes() == fake_encode(words).to_bytes()
        )
    for _ in range(2):
        cache.encode(to_ragged_bytes(["new"]), fake_encode)
    assert encoded_words.count(b"new") == 1


def test_chunk_boundaries_are_reconciled_when_merges_span_words():
    merges = [
        ("a", "Ġ"),
        ("aĠ", "aĠ"),
        ("Ġ", "b"),
        ("b", "a"),
        ("Ġb", "Ġb"),
        ("ĠbĠb", "ĠbĠb"),
    ]
    tokens = ["a", "b", "Ġ", *map("".join, merges)]
    definition = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    definition["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    definition["pre_tokenizer"]["use_regex"] = False
    definition = json.dumps(definition | {"added_tokens": []})

    rng = random.Random(0)
    fragments = ["a " * 7, " b" * 21, " b", "ab", "a"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(50)]
    ids = bpe.encode_in_chunks(to_ragged_bytes(texts), Encoder(definition), 4, {})
    expected = Tokenizer.from_str(definition).encode_batch(texts)
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


def test_shared_passage_is_encoded_once_regardless_of_offset(spark, monkeypatch):
    rng = random.Random(0)
    passage = generate_prose(rng, 3000)
    docs = documents(
        spark, [(i, f"{generate_prose(rng, 5 + i)} {passage}") for i in range(3)]
    )
    shared_chunks = bpe.encode_shared_chunks(
        docs, BroadcastEncoder(spark, tokenizer_path()), 256, 1 << 20
    )

    calls, encode = [], encoder().encode
    monkeypatch.setattr(
        encoder(), "encode", lambda texts: calls.append(texts) or encode(texts)
    )
    text = f"Something new. {passage}"
    ids = bpe.encode_in_chunks(to_ragged_bytes([text]), encoder(), 256, shared_chunks)
    assert ids.values.tolist() == brute_force.token_ids(text)
    assert sum(len(texts.values) for texts in calls) < 0.2 * len(text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_lists = [
        *np.random.default_rng(0).integers(0, 300, (50, 9)).tolist(),
        [50256, 99999, 5],
        [],
    ]
    df = create_small_dataframe(
        spark, zip([*id_lists, None, [None, 5]]), "ids array<int>"
    )
    for ids, decoded in bpe.decode_ids(df, tokenizer_path()).collect():
        non_null_ids = [token_id for token_id in ids or [] if token_id is not None]
        assert decoded == brute_force.tokenizer().decode(
            non_null_ids, skip_special_tokens=False
        )


def test_invalid_utf8_is_read_with_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb\xe2").cast("string").alias("text"))
    decoded = bpe.encode_texts(docs, tokenizer_path(), round_trip=True).select(
        "decoded"
    )
    assert collect_sorted_rows(decoded) == [("a\ufffdb\ufffd",)]


def test_lossy_tokenizer_is_rejected():
    lossy_path = Path(tokenizer_path()).with_name("word_bpe_49k.json")
    with pytest.raises(StakelineError, match="byte-level"):
        Encoder(lossy_path.read_text(encoding="utf-8"))


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 4 * count + 128


def test_token_store_writes_raw_shards_and_supports_key_lookup(
    spark, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(0)
    rows = [(7 * i - 50, generate_prose(rng, 40)) for i in range(60)]
    rows += [(500, "twice"), (500, "twice"), (501, None), (None, "no id")]
    docs = documents(spark, rows)
    store_dir = str(tmp_path / "a store")
    write_token_store(
        docs, store_dir, tokenizer_path(), 70_000, shard_bytes=2000, keys_per_part=4
    )
    # Simulate a partial shard left by a task whose executor was lost.
    Path(store_dir, "shards", "0000000-000000000-lost.bin").write_bytes(b"torn")

    store = TokenStore.open(spark, store_dir)
    expected = [[*brute_force.token_ids(text), 70_000] for _, text in rows]
    payload = b"".join(
        Path(store_dir, "shards", name).read_bytes() for name in store.shards
    )
    assert len(store.shards) > 5
    assert np.frombuffer(payload, "<u4").tolist() == sum(expected, [])
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == expected
    assert store.get(500, copy=1) is not None and store.get(500, copy=2) is None
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1300))

    keys = create_small_dataframe(
        spark, [(-43, 0), (-42, 0), (-43, None)], "doc_id long, copy long"
    )
    assert collect_sorted_rows(store.read(keys), "start", "ids") == [
        (len(expected[0]), expected[1])
    ]
    with pytest.raises(StakelineError, match="already holds"):
        write_token_store(docs, store_dir, tokenizer_path(), 2)


def test_opening_incomplete_token_store_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        TokenStore.open(spark, str(tmp_path))
