"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from tallymart.llm.words import (
    from_utf8_buffers,
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    to_struct_array,
    to_utf8_buffers,
)

# Storage dtype for token ids, chosen so a trainer can memory-map them without conversion.
ID_TYPE = np.dtype("<u4")

# Per-worker size limit for the cache of chunks and their token ids.
REMEMBERED_BYTES = 16 << 20

# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece may be short, so the end of
    the document has as much context as possible.

    Null or empty text yields one piece containing ``end_id``. Rows are processed independently,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = CachingTokenizer(broadcast.value["definition"])
        return _split_into_pieces(
            *broadcast.value["encoder"].encode(texts), max_length, end_id
        )

    pieces = map_text_batches(
        tokenize_batch,
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


class CachingTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer that caches the token ids of each distinct word.

    A byte-level tokenizer never merges a word with the whitespace that follows it, so texts can be
    split into chunks at those boundaries and the chunks' ids concatenated. Other tokenizer types
    bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self.by_words = _splits_at_word_boundaries(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])
        self.remembered = self.remembered_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.by_words:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = to_utf8_buffers(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = from_utf8_buffers(data, chunk_offsets).dictionary_encode()
        ids, id_byte_offsets = to_utf8_buffers(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_byte_offsets[np.searchsorted(chunk_offsets, offsets)]
            // ID_TYPE.itemsize,
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, tokenizing any cache misses.

        If the cache exceeds its size limit, all entries except these chunks are evicted.
        """
        chunk_indices = (
            pc.index_in(self.remembered, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[chunk_indices] = np.arange(len(chunk_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(chunk_indices) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        self.remembered = pa.concat_arrays([self.remembered, new_chunks])
        self.remembered_ids = pa.concat_arrays(
            [self.remembered_ids, self._tokenize(new_chunks)]
        )
        ids = self.remembered_ids.take(cache_indices[:-1])
        if self.remembered.nbytes + self.remembered_ids.nbytes > REMEMBERED_BYTES:
            self.remembered, self.remembered_ids = chunks, ids
        return ids

    def _tokenize(self, chunks: pa.Array, batch_size: int = 1000) -> pa.Array:
        ids = []
        for start in range(0, len(chunks), batch_size):
            words = chunks[start : start + batch_size].cast(pa.large_string())
            (encoding,) = self.tokenizer.encode_batch_fast(
                [words.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate([np.empty(0, ID_TYPE), *ids])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), to_utf8_buffers(chunks)[1]
        )
        return from_utf8_buffers(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_within_word_token, definition.get("added_tokens", [])))
    )


def _is_within_word_token(added_token: dict) -> bool:
    is_visible_ascii = all("!" <= char <= "~" for char in added_token["content"])
    return is_visible_ascii and not (added_token["lstrip"] or added_token["rstrip"])


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into chunks.

    Splits at text boundaries and before each space or newline, unless the preceding character
    could be whitespace.
    """
    separators = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev_bytes = data[separators - 1]
    maybe_unicode_space = (prev_bytes >= 0x80) & np.isin(
        data[separators - 2], WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[(prev_bytes > 0x20) & ~maybe_unicode_space]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, end_id: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_offsets = lengths_to_offsets(piece_counts)
    piece_lengths = np.full(doc_offsets[-1], max_length)
    piece_lengths[doc_offsets[:-1]] = doc_lengths - (piece_counts - 1) * max_length
    token_offsets = lengths_to_offsets(piece_lengths)
    first_piece = np.repeat(doc_offsets[:-1], piece_counts)
    pieces = to_struct_array(
        piece=(np.arange(len(piece_lengths)) - first_piece).astype(np.int32),
        start=token_offsets[:-1] - token_offsets[first_piece],
        length=piece_lengths,
        ids=from_utf8_buffers(
            ids.view(np.uint8), token_offsets * ID_TYPE.itemsize
        ).cast(pa.binary()),
    )
    return to_list_array(doc_offsets, pieces)
