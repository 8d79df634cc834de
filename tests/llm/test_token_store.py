import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.errors import InputError
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tests.llm.texts import checksum, encode_texts
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(odd_docs, str(store_dir), shard_bytes=3000, part_keys=3)
    return store_dir


@pytest.fixture(scope="module")
def ids(odd_texts):
    return dict(sorted(encode_texts(odd_texts).items()))


@given(st.sets(st.integers(0, 2**64 - 1), max_size=300))
def test_perfect_hash_maps_keys_to_contiguous_indices(keys):
    keys = np.array(list(keys), np.uint64)
    perfect_hash = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.numbers(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    assert (
        8 * len(PerfectHash.build(np.arange(100_000, dtype=np.uint64)).to_bytes())
        < 400_000
    )


def test_shards_contain_raw_token_ids_in_key_order(folder, ids):
    shards = sorted(folder.glob("ids/*"), key=lambda shard: int(shard.stem))
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 4
    assert stored_ids.tolist() == [
        token_id for token_ids in ids.values() for token_id in token_ids
    ]


def test_index_lookup_returns_every_document(folder, ids, shuffling_spark):
    store = TokenStore(str(folder))
    expected = []
    offset = 0
    for doc_id, token_ids in ids.items():
        expected.append(
            (doc_id, offset, len(token_ids), checksum(token_ids), token_ids)
        )
        offset += len(token_ids)
        assert store.get(doc_id).tolist() == token_ids
    assert_same_rows(store.look_up(store.keys(shuffling_spark)), expected)


def test_lookup_ignores_unknown_null_and_duplicate_keys(folder, table):
    store = TokenStore(str(folder))
    unknown_keys = range(1000, 1300)
    assert all(store.get(key) is None for key in unknown_keys)
    keys_df = table("doc_id long", [(key,) for key in (*unknown_keys, None, 9, 9)])
    assert collect_rows(store.look_up(keys_df).select("doc_id", "n_tokens")) == [(9, 2)]


def test_rejects_overwrite_and_incomplete_store(folder, no_docs, tmp_path):
    with pytest.raises(InputError, match="exists already"):
        write_token_store(no_docs, str(folder))
    with pytest.raises(InputError, match="no complete"):
        TokenStore(str(tmp_path))


def test_empty_input_creates_empty_store(no_docs, tmp_path):
    store = write_token_store(no_docs, str(tmp_path / "store"))
    assert store.get(1) is None
    assert collect_rows(store.look_up(store.keys(no_docs.sparkSession))) == []
