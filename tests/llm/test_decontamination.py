"""Hashes of long windows, and the time that long benchmark items take."""

import time

import numpy as np
import pytest

from lakeline.llm.decontamination import Benchmark, tile
from lakeline.llm.words import hash_windows, scramble


@pytest.mark.parametrize("width", [1, 4, 16, 17, 40, 99, 100, 101])
def test_rolled_hashes_equal_plain_ones(width):
    words = np.random.default_rng(0).integers(0, 1 << 64, 100, np.uint64, endpoint=False)
    plain = [sum(int(w) * pow(0x9E3779B97F4A7C15, width - 1 - j, 1 << 64) for j, w in enumerate(words[i : i + width])) % (1 << 64)
             for i in range(len(words) - width + 1)]
    assert hash_windows(words, width).tolist() == scramble(np.array(plain, np.uint64)).tolist()


def test_time_grows_in_proportion_to_the_length_of_an_item():
    def seconds(count):
        words = np.random.default_rng(1).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
        start = time.process_time()
        assert tile(np.concatenate([words[count // 2 :], words[: count // 2]]), words) == (count, count // 2)
        return time.process_time() - start

    seconds(1000)
    assert seconds(128_000) < 24 * max(seconds(16_000), 0.02)


def test_long_reordered_item_is_found_whole():
    words = [f"word{i}" for i in range(20_000)]
    found = Benchmark([(7, " ".join(words))]).leaks(" ".join(words[9_000:] + ["between"] + words[:9_000]), 0.5)
    assert list(found) == [(7, 1.0, 11_000)]
