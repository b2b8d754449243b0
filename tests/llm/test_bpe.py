"""BPE against the tiktoken library and round trips; all texts are made up for the test."""

import gc
import os
import random
import time
import weakref

import pytest
import tiktoken

from rosterkit.llm import bpe

ODD_TEXTS = [None, "", " ", "a" * 5000, "the" * 3000, " \n\t  x", "don't we'll", "日本語 🙂 naïve",
             "<|endoftext|>", "12 345", "x y", "\\### </turn>", " " * 700 + "end"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(rank_file):
    with open(rank_file, "rb") as lines:
        return bpe.BytePairEncoder(lines.read())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                             special_tokens={})


def test_random_texts_encode_as_the_library_does(encoder, library):
    letters = random.Random(7)
    for _ in range(3000):
        text = "".join(letters.choices("abcdeghinorstT  \n'é本🙂#*01", k=letters.randint(0, 50)))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_an_encoder_leaves_memory_with_its_last_use():
    gc.disable()
    try:
        encoder = bpe.BytePairEncoder(b"YQ== 0\nYg== 1\nYWI= 2")
        assert encoder.encode("abba").tolist() == [2, 1, 0]
        left = weakref.ref(encoder)
        del encoder
        assert left() is None
    finally:
        gc.enable()


def test_short_pieces_do_without_the_automaton():
    encoder = bpe.BytePairEncoder(b"YQ== 0\nYg== 1\nYWI= 2")
    assert encoder.encode("abba" * 8).tolist() == [2, 1, 0] * 8
    assert "automaton" not in vars(encoder)
    assert encoder.encode("abba" * 9).tolist() == [2, 1, 0] * 9
    assert "automaton" in vars(encoder)


def test_every_token_encodes_to_itself(encoder):
    for token, rank in list(encoder.ranks.items())[::37]:
        assert encoder.merge(token) == [rank]


def test_neighbours_are_those_that_merging_leaves_apart(encoder):
    pick = random.Random(2)
    common = [rank for token, rank in encoder.ranks.items() if len(token) < 4]
    for _ in range(20000):
        left, right = pick.choice(common), pick.choice(common)
        assert encoder._may_follow(left, right) == (encoder.merge(encoder.tokens[left] + encoder.tokens[right]) == [left, right])


def test_time_grows_with_length(encoder):
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrst", k=400_000))  # made up: one word without a break
    seconds = []
    for length in (50_000, 400_000):
        start = time.process_time()
        encoder.encode(letters[:length])
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * seconds[0]  # 8 if linear, 64 if quadratic


def test_columns_round_trip(spark, rank_file, library):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[:3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ranks = bpe.share_ranks(spark, rank_file)
    encoded = docs.select("doc_id", "text", bpe.token_encoder(ranks)("text").alias("tokens"))
    for row in encoded.select("*", bpe.token_decoder(ranks)("tokens").alias("back")).collect():
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "text string")
    ranks = bpe.share_ranks(spark, rank_file)
    assert docs.select(bpe.token_encoder(ranks)("text")).count() == 0
