"""Byte-level BPE encoding and decoding of full texts with a compiled automaton."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.frames import with_struct_fields
from seqlytics.llm.merge_automaton import MergeAutomaton
from seqlytics.llm.texts import (
    SPACE,
    TextBatch,
    to_list_array,
    map_text_batches,
    to_struct_array,
)

# English contraction suffixes (after the apostrophe) that byte-level BPE splits off.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Each distinct word in a slice is encoded once, so larger slices save work.
_SLICE_BYTES = 4 << 20


def byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def mark_word_starts(texts: TextBatch, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where BPE pre-tokenization starts a word, plus the end of the data.

    A word is a contraction; a run of letters, digits or other symbols, including any preceding space; or a run
    of whitespace, excluding its last character if more text follows. Words never cross ``boundaries``.
    """
    data, classes = texts.data, texts.classes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_whitespace_end = (classes == SPACE) & is_start[1:] & ~is_boundary[1:]
    is_prefix_space = is_whitespace_end & (data == 0x20)
    is_start[1:] &= ~is_prefix_space
    is_start[:-1] |= is_prefix_space
    other_whitespace = np.flatnonzero(is_whitespace_end & ~is_prefix_space)
    for _ in range(2):
        other_whitespace -= (data[other_whitespace] & 0xC0) == 0x80
    is_start[other_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported_options = [
        settings.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[name]
        for token in settings["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )


class Tokenizer:
    """A byte-level BPE tokenizer, compiled from the contents of a ``tokenizer.json`` file."""

    def __init__(self, settings: dict):
        _check_supported(settings)
        vocabulary = settings["model"]["vocab"]
        alphabet = byte_alphabet()
        self.added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {token_id: text.encode() for text, token_id in self.added.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, text))
            for text, token_id in vocabulary.items()
            if token_id not in id_to_bytes
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        )
        # Reserve an extra token, which decodes to no bytes, for all out-of-vocabulary ids.
        self.unknown = max(id_to_bytes) + 1
        self.automaton = MergeAutomaton(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.unknown + 1)],
            [vocabulary[character] for character in alphabet],
            (
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merges
            ),
        )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a tokenizer from a file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            json.loads(
                Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                    encoding="utf-8"
                )
            )
        )

    def _added_spans(self, texts: TextBatch) -> list[tuple[int, int]]:
        if not self.added:
            return []
        longest_first = sorted(map(str.encode, self.added), key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        data = texts.data.data
        bounds = pairwise(texts.offsets.tolist())
        return [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(data, start, end)
        ]

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Encode each text as token ids. Added tokens in the text are recognised, but no special tokens are inserted."""
        added_spans = np.array(self._added_spans(texts), np.int64).reshape(-1, 2)
        is_start = mark_word_starts(
            texts, np.concatenate((texts.offsets, added_spans.ravel()))
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)
        )

        dict_encoded = words.dictionary_encode()
        distinct_words = TextBatch(dict_encoded.dictionary)
        added_ids = pa.array(
            [[token_id] for token_id in self.added.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [
                self.automaton.encode(distinct_words.data, distinct_words.offsets),
                added_ids,
            ]
        )
        added_indices = (
            pc.index_in(
                dict_encoded.dictionary, pa.array(self.added, pa.large_string())
            )
            .fill_null(-1)
            .to_numpy()
        )
        encoding_indices = np.where(
            added_indices < 0,
            np.arange(len(distinct_words)),
            len(distinct_words) + added_indices,
        )

        word_tokens = encodings.take(encoding_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(
            word_tokens.values,
            word_tokens.offsets.to_numpy()[
                np.searchsorted(word_offsets, texts.offsets)
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        sanitized_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.unknown), flat_ids, self.unknown
        )
        decoded_bytes = self.automaton.spell(sanitized_ids, offsets - offsets[0])
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
                pa.string(),
            )


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row, adding ``token_ids`` and ``n_tokens`` columns.

    If ``decode_again`` is true, the ids are also decoded in the same pass into a ``decoded`` column.
    Null and empty texts have no tokens. No truncation or padding is applied. Rows are processed independently, so
    duplicate rows and null ids are preserved, and empty input returns no rows. Other columns pass through, but
    existing columns with the same names as the new ones are overwritten.
    """

    def encode_batch(texts: TextBatch) -> pa.Array:
        ids = tokenizer.encode(texts)
        fields = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        return (
            to_struct_array(**fields, decoded=tokenizer.decode(ids))
            if decode_again
            else to_struct_array(**fields)
        )

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    return with_struct_fields(
        documents, map_text_batches(text, encode_batch, schema, _SLICE_BYTES)
    )


def decode_tokens(
    documents: DataFrame, tokenizer: Tokenizer, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including added tokens, into a ``decoded`` column.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8, such as at the
    ends of a truncated sequence, is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return documents.withColumn("decoded", decode(F.coalesce(ids, F.array())))
