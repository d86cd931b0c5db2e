"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from variantry.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    slice_ranges,
)

_FALLBACK_BATCH_BYTES = 1 << 16
# An optional space followed by UTF-8 encoded Latin-1 letters. The byte-level pre-tokenizer never splits such a word.
_PLAIN_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xC3[^\x97\xB7]){1,32}\z"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A BPE symbol: its token id and the rank of its merge with the next symbol. Symbol arrays are handled as int64 views.
_SYMBOL_DTYPE = np.dtype([("id", np.int32), ("rank", np.uint32)])
_NO_MERGE = np.iinfo(np.uint32).max


class TextEncoder:
    """Batch encoder that exactly matches a ``tokenizers`` definition. Special tokens are encoded as ordinary text.

    Byte-level BPE never merges across the start of a word, so texts are split there and the pieces deduplicated.
    Plain words are encoded with vectorised merges, and only the remaining pieces fall back to the tokenizer.
    Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._merges = (
            _BpeMergeTable(config["model"]) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more UTF-8 ``texts``, appending ``eos_id`` to each. Return the flat ids and text offsets."""
        chunks = [self._cut(texts[rows]) for rows in slice_ranges(texts)]
        dict_array = (
            pa.chunked_array([pieces for pieces, _ in chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        distinct_pieces = dict_array.dictionary
        encoded_chunks = [
            self._encode_pieces(distinct_pieces[rows])
            for rows in slice_ranges(distinct_pieces)
        ]
        ids_by_piece = pa.concat_arrays(
            [pa.array([], _TOKEN_IDS_TYPE), *encoded_chunks]
        )
        ids, lengths = [], []
        for (pieces, text_bounds), offset in zip(
            chunks, lengths_to_offsets([len(pieces) for pieces, _ in chunks])
        ):
            encoded = ids_by_piece.take(dict_array.indices.slice(offset, len(pieces)))
            token_bounds = encoded.offsets.to_numpy()[text_bounds]
            ids.append(np.insert(encoded.values.to_numpy(), token_bounds[1:], eos_id))
            lengths.append(np.diff(token_bounds) + 1)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into pieces, and return them with the text boundaries as piece indices."""
        data, bounds = to_byte_buffer(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._merges
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        return to_binary_array(data, split_points), np.searchsorted(
            split_points, bounds
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        if not self._merges:
            return self._tokenize(pieces)
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_rows = np.flatnonzero(is_plain)
        fallback_rows = np.flatnonzero(~is_plain)
        encoded = pa.concat_arrays(
            [
                self._merges.apply(pieces.take(plain_rows)),
                self._tokenize(pieces.take(fallback_rows)),
            ]
        )
        return encoded.take(
            np.argsort(np.concatenate([plain_rows, fallback_rows]), kind="stable")
        )

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for rows in slice_ranges(pieces, _FALLBACK_BATCH_BYTES):
            strings = [
                piece.decode(errors="replace") for piece in pieces[rows].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded)


class _BpeMergeTable:
    """Ranked merges of a byte-level BPE model, vectorised over arrays of short words."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        alphabet = set(ByteLevel.alphabet())
        extra_code_points = count(256)
        # The vocabulary maps each non-printable byte to the next unused code point, starting at 256.
        byte_chars = [
            chr(byte) if chr(byte) in alphabet else chr(next(extra_code_points))
            for byte in range(256)
        ]
        self._byte_ids = np.int32([vocabulary[char] for char in byte_chars])
        self._pairs = pd.Index(
            [
                vocabulary[left] << 32 | vocabulary[right]
                for left, right in model["merges"]
            ]
        )
        self._merged_ids = np.int32(
            [vocabulary[left + right] for left, right in model["merges"]]
        )
        self._byte_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, applying the best merge to all words of equal length at once, longest first."""
        data, bounds = to_byte_buffer(words)
        sizes = np.diff(bounds)
        finished_rows = []
        finished_ids = []
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, sizes.max(initial=1)), np.int64)
        for width in range(symbols.shape[1], 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack(
                [symbols, self._spell(data[bounds[new_rows, None] + np.arange(width)])]
            )
            positions = symbols.view(_SYMBOL_DTYPE)["rank"].argmin(axis=1)
            best_ranks = symbols.view(_SYMBOL_DTYPE)["rank"][
                np.arange(len(rows)), positions
            ]
            can_merge = best_ranks != _NO_MERGE
            finished_rows.append(rows[~can_merge])
            ids = pa.array(symbols[~can_merge].view(_SYMBOL_DTYPE)["id"].ravel())
            finished_ids.append(
                pa.FixedSizeListArray.from_arrays(ids, width).cast(_TOKEN_IDS_TYPE)
            )
            rows = rows[can_merge]
            symbols = self._merge(
                symbols[can_merge], positions[can_merge], best_ranks[can_merge]
            )
        return pa.concat_arrays(finished_ids).take(
            np.argsort(np.concatenate(finished_rows), kind="stable")
        )

    def _spell(self, words: np.ndarray) -> np.ndarray:
        symbols = np.empty(words.shape, _SYMBOL_DTYPE)
        symbols["id"], symbols["rank"][:, -1] = self._byte_ids[words], _NO_MERGE
        symbols["rank"][:, :-1] = self._byte_ranks[words[:, :-1], words[:, 1:]]
        return symbols.view(np.int64)

    def _merge(
        self, symbols: np.ndarray, positions: np.ndarray, merge_ranks: np.ndarray
    ) -> np.ndarray:
        """Merge the symbol at each row's position with the next, recomputing ranks only for the two adjacent pairs."""
        width = symbols.shape[1] - 1
        remaining = symbols[np.arange(width + 1) != positions[:, None]]
        ids = remaining.view(_SYMBOL_DTYPE)["id"]
        ranks = remaining.view(_SYMBOL_DTYPE)["rank"]
        merged_indices = np.arange(len(symbols)) * width + positions
        ids[merged_indices] = self._merged_ids[merge_ranks]
        changed_indices = np.concatenate(
            [merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]]
        )
        ranks[changed_indices] = self._ranks(
            ids[changed_indices], ids[changed_indices + 1]
        )
        return remaining.reshape(len(symbols), width)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer is guaranteed to split.

    It splits at a space before a word, at a digit or punctuation after a letter, and after a single newline.
    """
    padded = np.pad(data, 2)
    second_prev, prev, current, following = (
        padded[shift : shift + len(data) + 1] for shift in range(4)
    )

    def is_non_whitespace(byte: np.ndarray) -> np.ndarray:
        # Conservative check: in UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
        return (byte > ord(" ")) & (byte != 0xC2) & (byte - 0xE1 > 2)

    after_letter = ((prev | 0x20) - ord("a") < 26) | (second_prev == 0xC3) & (
        prev != 0x97
    ) & (prev != 0xB7)
    return (
        (current == ord(" ")) & is_non_whitespace(following)
        | after_letter & (current > ord(" ")) & (current < ord("A"))
        | (prev == ord("\n"))
        & (second_prev > ord(" "))
        & (second_prev < 0x80)
        & is_non_whitespace(current)
    )
