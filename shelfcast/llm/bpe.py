"""Byte-level BPE that applies each merge across a corpus instead of searching each word for its next merge.

Each task batches its texts, pre-tokenizes them and deduplicates the pieces. An inverted index maps each
mergeable token pair to its positions. Merges are applied in rank order, each at all its positions at once,
and only the affected pairs are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    list_offsets,
    to_list_array,
    dictionary_encode,
    to_python_strings,
)
from shelfcast.llm.batches import apply_arrow_udf, map_batches, release_memory
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.words import is_word_byte

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never span match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PLAIN_WORD = r"^ ?\p{L}+$"
CORPUS_BYTES = 16 << 20
NONE = -1
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, with a merge table for token pairs. A token's id is its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, but lacks {missing}"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, NONE), strict=True)
        return cls(
            tokens=pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=np.array(pairs),
            merged=np.array(merged, np.int32),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], NONE)


class _PairIndex:
    """Inverted index from merge rank to candidate positions. Entries can be stale; ``due`` is the source of truth."""

    def __init__(self, merge_ranks: np.ndarray) -> None:
        self.due = merge_ranks
        self.positions = defaultdict(list)
        self.ranks = []
        self._post(np.arange(len(merge_ranks), dtype=np.int32), merge_ranks)

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.due[positions] = ranks
        self._post(positions, ranks)

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = ranks != NONE
        entries = ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        if not entries.size:
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self.positions:
                heapq.heappush(self.ranks, rank)
            self.positions[rank].append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.positions.pop(rank), dtype=np.int64)
            positions = positions[self.due[positions] == rank]
            if positions.size:
                yield rank, positions


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaaa``, by keeping every other pair from the left."""
    positions = np.sort(positions)
    indices = np.arange(len(positions))
    overlaps = np.append(False, next_pos[positions[:-1]] == positions[1:])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
    ]


def apply_merges(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each non-empty piece. Tokens form a linked list indexed by starting byte offset."""
    data, offsets = flatten_bytes(pieces)
    tokens = vocabulary.byte_ids[data]
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = NONE

    byte_merges = vocabulary.merge_of(vocabulary.byte_ids[:, None], vocabulary.byte_ids)
    index = _PairIndex(
        np.where(next_pos == NONE, NONE, byte_merges[data, np.roll(data, -1)])
    )
    for rank, left in index.in_rank_order():
        if tokens[left[0]] == tokens[next_pos[left[0]]]:
            left = _select_non_overlapping(left, next_pos)
        right = next_pos[left]
        tokens[left] = rank
        tokens[right] = index.due[right] = index.due[left] = NONE
        next_pos[left] = successors = next_pos[right]
        non_tail = left[successors != NONE]
        prev_pos[next_pos[non_tail]] = non_tail

        predecessors = prev_pos[left]
        affected = np.concatenate(
            [
                non_tail,
                predecessors[(predecessors != NONE) & (tokens[predecessors] != rank)],
            ]
        )
        ranks = vocabulary.merge_of(tokens[affected], tokens[next_pos[affected]])
        index.update(affected, ranks)
        if index.ranks and index.ranks[0] < rank:
            raise ValueError(
                f"Token {index.ranks[0]} ranks before its part {rank}, which BPE training never gives"
            )

    token_starts = np.flatnonzero(tokens != NONE)
    return to_list_array(tokens[token_starts], np.searchsorted(token_starts, offsets))


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece. One found in the vocabulary is a single token, even if merging would not produce it."""
    exact_ids = pc.index_in(pieces, vocabulary.tokens)
    singletons = to_list_array(exact_ids.fill_null(NONE), np.arange(len(pieces) + 1))
    return pc.if_else(
        exact_ids.is_valid(), singletons, apply_merges(pieces, vocabulary)
    )


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed ``SPLIT_PATTERN`` boundaries, so the regex runs at most once per distinct chunk.

    These occur at whitespace that follows a visible ASCII character or one in U+00C0 to U+07FF, and between
    an ASCII letter and a following ASCII non-letter.
    """
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & ~is_word_byte(data[1:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_chunks(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks' pieces and offsets. Most chunks are single-piece words and skip Python string conversion."""
    needs_split = ~pc.match_substring_regex(
        chunks.view(pa.string()), _PLAIN_WORD
    ).to_numpy(False)
    split = regex.compile(SPLIT_PATTERN).findall
    split_pieces = pa.array(
        map(split, to_python_strings(chunks.filter(needs_split))), pa.list_(pa.binary())
    )
    singletons = to_list_array(chunks, np.arange(len(chunks) + 1))
    indices = np.where(
        needs_split, len(chunks) + np.cumsum(needs_split) - 1, np.arange(len(chunks))
    )
    pieces = pa.concat_arrays([singletons, split_pieces]).take(indices)
    return pieces.flatten(), list_offsets(pieces)


def _gather_token_ids(
    ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Look up the token ids for each dictionary code and concatenate them per segment."""
    gathered = ids.take(codes)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _deduplicate_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, each chunk's dictionary code, and the text offsets into those codes."""
    data, text_offsets = flatten_bytes(texts)
    chunk_offsets = _find_chunk_offsets(data, text_offsets)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts as token ids, releasing memory between steps as each allocates several times the input size."""
    release_memory()
    chunks, chunk_codes, chunk_offsets = _deduplicate_chunks(texts)
    release_memory()
    pieces, piece_offsets = _split_chunks(chunks)
    piece_codes, pieces = dictionary_encode(pieces)
    release_memory()
    chunk_token_ids = _gather_token_ids(
        _encode_pieces(pieces, vocabulary), piece_codes, piece_offsets
    )
    release_memory()
    return _gather_token_ids(chunk_token_ids, chunk_codes, chunk_offsets)


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    def decode_slice(sequences: pa.ListArray) -> pa.Array:
        data, offsets = flatten_bytes(vocabulary.tokens.take(sequences.flatten()))
        return to_binary_array(data, offsets[list_offsets(sequences)])

    starts = range(0, len(ids) or 1, _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [decode_slice(ids.slice(start, _DECODE_BATCH_SIZE)) for start in starts]
    )


def _to_uint32_bytes(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(ids.flatten().to_numpy().view("<u4"), 4 * list_offsets(ids))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    corpus_bytes: int = CORPUS_BYTES,
    as_bytes: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and token ``ids``, without truncation or special tokens.

    ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. ``round_trip`` adds the
    ``decoded`` bytes in the same pass. ``corpus_bytes`` sets how much text is encoded at once; it trades
    memory for speed and does not affect the ids.

    Returns one row per input row, even for null or duplicate document ids. Null or empty text yields no tokens.
    Other columns are dropped. Identical pairs are merged left to right.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encode_texts(batch["text"], vocabulary)
        encoded = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": _to_uint32_bytes(ids) if as_bytes else ids,
            }
        )
        return (
            encoded.append_column("decoded", decode_ids(ids, vocabulary))
            if round_trip
            else encoded
        )

    schema = f"doc_id long, ids {'binary' if as_bytes else 'array<int>'}{', decoded binary' if round_trip else ''}"
    return map_batches(select_id_and_text(docs_df), encode_batch, schema, corpus_bytes)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to bytes. Nulls decode to empty bytes, and an out-of-range id raises an error."""
    return apply_arrow_udf(partial(decode_ids, vocabulary=vocabulary), "binary", ids)
