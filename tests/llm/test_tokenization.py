"""Tests for the BPE merge automaton against naive sequential merging and the tokenizers library."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seqlytics.llm.merge_automaton import MergeAutomaton
from seqlytics.llm.queries import TOKENIZER_FILE, token_round_trip
from seqlytics.llm.tokenization import Tokenizer, decode_tokens, encode_texts
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    make_texts,
    add_conflicting_columns,
)
from tests.support import data_dir, rows, query_to_pandas

TEXT_FRAGMENTS = [
    *"'stdm 0-=.é漢😀\n\t\0\x1c\x85\xa0\u3000",
    "re",
    "ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
    "<|",
    "ab" * 60,
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def reference_token_ids(reference_tokenizer, strings) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            list(strings), add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices([*b"aabb", *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word: str) -> list[int]:
        for left, right, merged_id in merges:
            word = word.replace(chr(left) + chr(right), chr(merged_id))
        return list(map(ord, word))

    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    words += ["".join(rng.choices("aab", k=400)) for _ in range(5)]
    texts = make_texts(*words)
    encoded = MergeAutomaton(vocab, range(256), merges).encode(
        texts.data, texts.offsets
    )
    assert encoded.to_pylist() == list(map(apply_merges, words))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, strings):
    ids = tokenizer.encode(make_texts(*strings))
    assert ids.to_pylist() == reference_token_ids(library, strings)
    assert tokenizer.decode(ids).to_pylist() == strings


def test_handles_edge_case_rows(spark, tokenizer, library):
    input_rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 200_000)),
        (5, "ab" * 20_000),
    ]
    df = add_conflicting_columns(documents(spark, input_rows), "token_ids", "decoded")
    round_trip_df = decode_tokens(encode_texts(df, tokenizer), tokenizer)
    expected_rows = [(doc_id, text or "") for doc_id, text in input_rows]
    expected_ids = reference_token_ids(library, (text for _, text in expected_rows))
    actual = round_trip_df.select(
        "doc_id", "decoded", "token_ids", "n_tokens"
    ).collect()
    assert actual == [
        (*row, ids, len(ids)) for row, ids in zip(expected_rows, expected_ids)
    ]
    assert_conflicting_columns_preserved(round_trip_df)
    assert encode_texts(df.limit(0), tokenizer).collect() == []


def test_decoding_truncated_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    truncated_ids = reference_token_ids(library, ["a😀"])[0][:-1]
    df = create_small_dataframe(
        spark,
        [(None,), ([],), (truncated_ids,), ([64, None, -3, 99_999, 50_256],)],
        "token_ids array<int>",
    )
    decoded = [row.decoded for row in decode_tokens(df, tokenizer).collect()]
    assert decoded == [
        "",
        "",
        library.decode(truncated_ids),
        library.decode([64, 99_999, 50_256], skip_special_tokens=False),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                    encoding="utf-8"
                )
            )
        )


def test_query_digests_match_reference(spark, library):
    docs_pdf = query_to_pandas(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir("sf0.01")
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )
        for doc_id, text, ids in zip(
            docs_pdf["doc_id"],
            docs_pdf["text"],
            reference_token_ids(library, docs_pdf["text"]),
        )
    ]
    assert rows(token_round_trip(spark, data_dir("sf0.01"))) == expected
