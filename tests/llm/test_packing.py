import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm import queries, tokens
from tallymart.llm.packing import (
    best_fit_decreasing,
    pack_pieces,
    pack_documents,
    assemble_sequences,
)
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0    　aZé7.漢😀ß", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder() -> tokens.CachingTokenizer:
    return tokens.CachingTokenizer(
        Path(tokens.resolve_tokenizer_path()).read_text(encoding="utf-8")
    )


def assert_encodes_like_its_tokenizer(
    encoder: tokens.CachingTokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def sequence_fills(placements: list[tuple], capacity: int) -> list[int]:
    """Return tokens per sequence from sorted (sequence, offset, length) rows, asserting no gaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def pack_and_get_fills(
    spark, lengths: list[int], capacity: int, **options
) -> list[int]:
    pieces_df = create_local_df(spark, zip(lengths), "length long")
    placements = rows(
        pack_pieces(pieces_df, capacity, **options), "sequence_id", "offset", "length"
    )
    assert sorted(length for *_, length in placements) == sorted(lengths)
    return sequence_fills(placements, capacity)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    assert encoder.by_words
    assert_encodes_like_its_tokenizer(encoder, texts)


def test_encoder_cache_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1500)
    for seed in range(5):
        assert_encodes_like_its_tokenizer(
            encoder, [generate_text(seed, 20), generate_text(0, 10)]
        )
        assert len(encoder.remembered) <= 50


def test_other_tokenizers_fall_back_to_full_text_tokenization():
    tokenizer_json = Path(tokens.resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    encoder = tokens.CachingTokenizer(tokenizer_json)
    assert not encoder.by_words
    assert_encodes_like_its_tokenizer(encoder, ["Two  Words", "", "é\n漢"])


def test_best_fit_selects_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([3, 7, 6, 4, 9]), 10)
    assert list(zip(bins, offsets)) == [(1, 7), (1, 0), (2, 0), (2, 6), (4, 0)]


def test_tree_merge_reduces_wasted_capacity_from_small_partitions(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(600)]
    merged_lengths = pack_and_get_fills(
        spark, lengths, 100, pieces_per_task=40, fan_in=4
    )
    unmerged_lengths = pack_and_get_fills(
        spark, lengths, 100, pieces_per_task=40, nearly_full=0
    )
    min_sequences = -(-sum(lengths) // 100)
    assert len(merged_lengths) - min_sequences <= min(
        3, (len(unmerged_lengths) - min_sequences) / 2
    )


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    assert pack_and_get_fills(spark, [60] * 90, 100, pieces_per_task=30) == [60] * 90


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_local_df(spark, [(5,), (None,), (11,)], "length long"), 10)


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(1, 3), None, "é 漢", generate_text(2, 5)]
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path())
    packed_df = pack_documents(
        make_documents_df(spark, texts), tokens.resolve_tokenizer_path(), capacity=40
    )
    decoded = {}
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length
        for doc_id, token_ids in zip(
            sequence.doc_ids, np.split(ids, sequence.offsets[1:])
        ):
            assert token_ids[-1] == 0
            decoded[doc_id] = tokenizer.decode(token_ids[:-1].tolist())
    assert decoded == {doc_id: text or "" for doc_id, text in enumerate(texts)}


def test_query_packs_every_token_in_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path())
    expected = []
    for doc in read_sample_rows(sample_dir):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(np.array(ids[start:stop], "<u4"))
            expected.append((doc["doc_id"], piece, start, stop - start, checksum))
    result_df = queries.best_fit_packing(spark, sample_dir)
    assert rows(result_df, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    sequence_lengths = sequence_fills(
        rows(result_df, "sequence_id", "offset", "length"), 2048
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1
