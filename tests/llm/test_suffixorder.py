"""The order of suffixes against plain sorting, and equal strings against plain comparison."""

import random

import numpy as np

from corater.llm.repeats import equal_strings
from corater.llm.suffixorder import suffix_order


def test_suffixes_as_sorted():
    r = random.Random(5)
    made_up = [[r.randrange(kinds) for _ in range(r.randrange(40))] for kinds in (1, 2, 3, 9) for _ in range(700)]
    for symbols in [*made_up, [0, 1] * 300, [2] * 500 + [0], list(range(300)), list(range(300, 0, -1))]:
        assert suffix_order(np.array(symbols, dtype=int)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_equal_strings_are_together_and_stay_inside_their_texts():
    r = random.Random(6)
    for _ in range(300):
        bodies = [bytes(r.choice(b"\x00a\xff") for _ in range(r.randrange(12))) for _ in range(r.randrange(1, 9))]
        whole, ends = b"".join(bodies), np.cumsum([len(b) for b in bodies])
        start, new = equal_strings(np.frombuffer(whole, np.uint8) + np.int64(1), ends, 3)
        inside = [i for b, e in zip(bodies, ends) for i in range(e - len(b), e - 2)]
        assert sorted(start.tolist()) == inside
        kinds = [{whole[i:i + 3] for i in same} for same in np.split(start, new[1:])] if inside else []
        assert all(len(k) == 1 for k in kinds)
        assert len(set().union(*kinds)) == len(kinds)
