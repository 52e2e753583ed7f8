"""Texts made up for the test that once broke an operator: very long runs of one kind."""

import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from meteostream.llm import bpe, token_ids


@pytest.fixture(scope="module")
def encoder(spark):
    return token_ids.DocumentEncoder(bpe.read_vocabulary(spark, token_ids.default_vocabulary()))


def test_white_space_by_itself_gives_the_same_ids(monkeypatch, encoder):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "7", "#", "'s", "é", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "　", " " * 9]) for _ in range(40)) for _ in range(2000)]
    want = [encoder.encode(t).tolist() for t in texts]
    monkeypatch.setattr(token_ids, "LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{2,}"))
    assert [encoder.encode(t).tolist() for t in texts] == want


@pytest.mark.parametrize("text", ["x" + " " * 3_000_000 + "y", " \n" * 1_000_000, "\t" * 2_000_000 + "é"])
def test_millions_of_white_space_characters(encoder, text):
    assert encoder.decode(encoder.encode(text)) == text
