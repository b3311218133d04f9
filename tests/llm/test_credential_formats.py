"""Formats learned from half of the labelled credentials find the other half without their key words."""

import os
import zlib
from collections import defaultdict

from lakeline.llm import credentials
from tests.conftest import data_root


def test_held_out_credentials_are_found_and_ordinary_tokens_are_not(spark):
    documents = spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet"))
    values, ordinary = set(), set()
    for row in documents.select("text").where("text IS NOT NULL").toLocalIterator():
        found = credentials._examples(row.text)
        values.update(found[0])
        ordinary.update(found[1])
    held_out = lambda token: zlib.crc32(token.encode()) % 2 == 1
    # One text per token, so that a held-out one is nowhere in the training texts.
    texts = [(f"token={t}",) for t in values if not held_out(t)] + [(t,) for t in ordinary if not held_out(t)]
    finder = credentials.train_finder(spark.createDataFrame(texts, "text string"))
    lengths = defaultdict(list)
    for value in filter(held_out, values):
        if credentials._CANDIDATE.fullmatch(value):
            lengths[len(value)].append(finder[value])
    assert lengths
    for length, accepted in lengths.items():
        assert sum(accepted) >= 0.9 * len(accepted), (length, len(accepted), sum(accepted))
    assert [t for t in ordinary if held_out(t) and finder[t]] == []


def test_every_notation_is_sampled_in_any_order():
    # Made-up tokens: many words, few addresses.
    tokens = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100]}" * 2 for i in range(1000)] + [f"10.20.{i}.{i * 7 % 250}" for i in range(40)]
    samples = [credentials.EachNotation(100) for _ in range(2)]
    for some, order in zip(samples, (tokens, tokens[::-1])):
        for token in order:
            some.add([token])
    first, second = (sorted(some.cut()) for some in samples)
    assert first == second and sum(row[-1].startswith("10.") for row in first) > 10


def test_few_slots_are_the_same_in_any_order():
    tokens = [f"{'a1' * (i % 23)}.{'B-' * (i % 31)}{i}" for i in range(3000)]
    samples = [credentials.EachNotation(20) for _ in range(2)]
    for some, order in zip(samples, (tokens, tokens[::-1])):
        for token in order:
            some.add([token])
    assert samples[0].cut() == samples[1].cut() and len(samples[0].cut()) == 20
