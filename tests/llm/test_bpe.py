"""Tests for byte-pair encoding against tiktoken and a reference implementation."""

import random
from itertools import pairwise
from math import inf

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tapsift.llm.bpe import RankQueue, Vocabulary, decode, encode, merge
from tests.llm.support import collect_and_check_passthrough, documents, prose
from tests.support import assert_rows_equal, make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while (
        min(
            pair_ranks := [ranks.get(a + b, inf) for a, b in pairwise(parts)],
            default=inf,
        )
        < inf
    ):
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(st.lists(st.integers(0, 300_000) | st.integers(0, 70)))
@settings(deadline=None)
def test_rank_queue_pops_buckets_in_ascending_rank_order(ranks):
    queue, actual = RankQueue(300_001), []
    queue.push(np.array(ranks, int), np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        actual += [(rank, position) for position in sorted(positions)]
    assert actual == sorted((rank, position) for position, rank in enumerate(ranks))


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1), max_size=5),
)
@settings(deadline=None, max_examples=400)
def test_merge_matches_reference_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 700 * n for n, token in enumerate(tokens)
    }
    pieces = [text.encode() for text in texts]
    actual = merge(pieces, ranks, *Vocabulary(ranks).pairs())
    assert actual.to_pylist() == [reference_bpe_merge(piece, ranks) for piece in pieces]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(name)
    alphabet = (
        "aZé9٣½ \n\t\r\x00\x1c\x1f\x85\xa0\u2028\u3000\u200b\ufeff'sdll!中😀\u0301"
    )
    texts = [
        None,
        "",
        " ",
        "I'll  go<|endoftext|>\n\n\n x ",
        prose(rng, 20_000),
        "=" * 5_001,
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    texts += ["".join(rng.choices("etaoin", k=30_000)), texts[3]]
    docs = documents(spark, [(None, text) for text in texts])
    rows = collect_and_check_passthrough(decode(encode(docs, vocabulary), vocabulary))
    reference_encoding = tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [301]]
    ids_df = make_df(spark, zip(id_lists), "token_ids array<int>")
    decoded_df = decode(ids_df, Vocabulary(BYTE_RANKS | {b"hi": 300})).select("decoded")
    assert_rows_equal(decoded_df, [(b"hi",), (b"",), *[(None,)] * 5])


def test_empty_input(spark):
    vocabulary = Vocabulary(BYTE_RANKS)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
