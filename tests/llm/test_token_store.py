from itertools import accumulate, chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import token_encoder
from spokehouse.llm.hashing import mix
from spokehouse.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from spokehouse.llm.queries import stored_tokens
from spokehouse.llm.tables import BYTE_LEVEL_TOKENIZER, tokenizer_file
from spokehouse.llm.token_encoder import TokenEncoder
from spokehouse.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

FRAGMENTS = [
    *" \n\t\r.,'a1é語😀\x00\x1c\x7f\x85\xa0\u2003\u3000",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    files = map(tokenizer_file, (BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"))
    return [(TokenEncoder(file), Tokenizer.from_file(file)) for file in files]


def assert_encodings_match(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def expected_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER))
    texts = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )
    return {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        for doc_id in sorted(texts)
    }


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(count):
    hashes = mix(np.arange(count, dtype=np.uint64))
    slots = slot_indices(
        hashes, find_pilots(hashes)[bucket_indices(hashes, count)], count
    )
    assert sorted(slots) == list(range(count))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, tokenizer in encoders:
        assert_encodings_match(encoder, tokenizer, texts)


def test_word_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(token_encoder, "REMEMBERED_BYTES", 3000)
    for seed in (1, 2, 1):
        assert_encodings_match(*encoders[0], [generate_text(seed, 2000)])


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(spark, tmp_path):
    store_dir = str(tmp_path / "a store")
    expected = expected_ids(make_edge_case_rows())
    write_token_store(
        table(spark, make_edge_case_rows()),
        store_dir,
        tokenizer_file(BYTE_LEVEL_TOKENIZER),
        end_id=2,
    )
    payload = b"".join(
        path.read_bytes() for path in sorted(Path(store_dir).glob("*.ids"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == list(chain(*expected.values()))

    store = TokenStore.open(store_dir)
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(100, 300))
    fetched = store.fetch(
        table(spark, [(key, "") for key in (10, 12, 12, None, 999)])
    ).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched
    ) == [
        (10, expected[10]),
        (12, expected[12]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            table(spark, []), store_dir, tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=2
        )


def test_large_token_ids_use_four_bytes(spark, work_dir):
    store = write_token_store(
        table(spark, [(1, "a")]),
        work_dir,
        tokenizer_file(BYTE_LEVEL_TOKENIZER),
        end_id=70_000,
    )
    assert store.get(1).tolist() == [64, 70_000]


def test_empty_input_creates_empty_store(spark, work_dir):
    store = write_token_store(
        table(spark, []), work_dir, tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=2
    )
    assert store.get(1) is None and store.fetch(store.keys(spark)).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir, work_dir):
    ids_by_doc = expected_ids(read_sample_rows(sample_dir))
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_rows_equal(stored_tokens(spark, sample_dir, work_dir), expected)
