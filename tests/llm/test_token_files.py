import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from perigee.llm import tokenizing
from perigee.llm.token_files import TokenFolder, pack_ids, unpack_ids
from perigee.runtime.folders import Folder
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r'sA1.é×ßя日🙂\xa0\x85\x1c", "  ", "the", "'ll"]
FRAGMENTS += ["<|", "endoftext", "|>", "<|endoftext|>"]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def coders(name: str) -> tuple[tokenizing.Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    encoder, tokenizer = coders(name)
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        sequence.tolist() for sequence in np.split(ids, end_offsets[:-1])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 0)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            "byte_bpe_50k.json", [generate_prose(seed, 3000), "", "Übrig"]
        )


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_bit_packing_uses_minimum_bytes_and_supports_random_access(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 1000), 2**bits - 1)
    payload = pack_ids(ids, bits)
    assert len(payload) == -(-len(ids) * bits // 8)
    for start, stop in [(0, 1001), (333, 340), (1000, 1001), (5, 5)]:
        assert (
            unpack_ids(payload, bits, start, stop).tolist() == ids[start:stop].tolist()
        )


def unpack_token_ids(rows) -> list[int]:
    return np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()


def test_corpus_round_trip_preserves_tokens_in_doc_id_order(spark, tmp_path):
    rows = [
        (i * 7 % 200, generate_prose(i, 3 * i)) for i in range(200)
    ] + make_edge_case_rows()
    token_folder = TokenFolder(Folder(spark, str(tmp_path / "tokens")))
    token_folder.write(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        end_id=2,
        shards=3,
    )
    stored_rows = token_folder.documents().orderBy("start").collect()

    _, tokenizer = coders("byte_bpe_50k.json")
    expected = [(i, *tokenizer.encode(text or "").ids, 2) for i, text in rows]
    assert Counter(
        (row.doc_id, *unpack_token_ids([row])) for row in stored_rows
    ) == Counter(expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_doc_ids, None, None]
    token_counts = [row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *token_counts[:-1]]
    ).tolist()

    all_token_ids = unpack_token_ids(stored_rows)
    for start, stop in [
        (17, 18),
        (20_000, 190_000),
        (len(all_token_ids) - 3, 10**9),
        (10**8, 10**9),
    ]:
        range_rows = token_folder.between(start, stop).orderBy("start").collect()
        assert unpack_token_ids(range_rows) == all_token_ids[start:stop]


def test_small_vocabulary_uses_minimum_bit_width(spark, tmp_path):
    tokenizer = Tokenizer(WordLevel({"?": 0, "a": 1, "b": 2, "c": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    token_folder = TokenFolder(Folder(spark, str(tmp_path / "tokens")))
    token_folder.write(
        documents(spark, [(1, "a b c x")]), str(tmp_path / "tiny.json"), end_id=4
    )

    [block] = pq.read_table(tmp_path / "tokens" / "blocks").to_pylist()
    assert (block["bits"], block["payload"]) == (
        3,
        0b100_000_011_010_001.to_bytes(2, "little"),
    )
    assert unpack_token_ids(token_folder.documents().collect()) == [1, 2, 3, 0, 4]
