"""Conversation repair against trying all edits."""

import random
from functools import cache

import pytest

from jamcurve.llm import conversations as c


def tried(turns):
    """The cheapest edits, the first by alphabet on ties, by trying all with at most three insertions in a row."""
    @cache
    def best(at, before, insertions):
        options = [(0, "")] if at == len(turns) and before in ("", "a") else []
        expected = "a" if before == "u" else "u"

        def add(cost, name, *state):
            if (rest := best(*state)) is not None:
                options.append((cost + rest[0], name + rest[1]))

        if insertions < 3:
            add(3, "I", at, expected, insertions + 1)
        if at < len(turns):
            initial, fault = turns[at]
            add(4, "D", at + 1, before, 0)
            if fault in (c.SOUND, c.TRUNCATED):
                add(3 + 3 * (fault == c.TRUNCATED), "R", at + 1, expected, 0)
                if initial == expected or (initial == "s" and not before):
                    add(3 * (fault == c.TRUNCATED), "K", at + 1, initial, 0)
        return min(options, default=None)

    return best(0, "", 0)


def test_cheapest_edits():
    r = random.Random(1)
    for _ in range(3000):
        turns = [(r.choice("suuaax"), r.choice([0, 0, 0, 1, 2, 3])) for _ in range(r.randint(0, 9))]
        assert c.cheapest(turns) == tried(tuple(turns)), turns


def test_long_conversation():
    cost, audit = c.cheapest([("u", 0), ("a", 0), ("a", 0)] * 50_000)
    assert len(audit) >= 150_000 and cost == 50_000 * 3


# All conversations are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "),
    (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 5, "assistant", "cut of"), (2, 6, "assistant", " \n"), (2, 7, "user", "Two."), (2, None, None, None),
    (3, 4, "user", ""), (None, 1, "assistant", "Yes."), (None, 2, "user", "So."),
]


def test_tables(spark):
    turns = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id long, turn int, role string, text string, audit string, place int").repartition(3)
    audits = c.repairs(turns)
    found = {r.conv_id: tuple(r[1:]) for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 2, 1, 1, 3, 18, "DKDKDKI"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 6, "IKKI")}
    rows = {}
    for r in c.repaired(turns, audits).collect():
        rows.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert rows == {1: [(1, "system", "Be kind."), (2, "user", "Hello?"), (3, "assistant", "Hi! ")], 2: [(1, "user", "One."), (2, "assistant", "cut of"), (3, "user", "Two."), (4, "assistant", "")],
                    None: [(1, "user", ""), (2, "assistant", "Yes."), (3, "user", "So."), (4, "assistant", "")]}


@pytest.mark.parametrize("n", [0, 1])
def test_few_rows(spark, n):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").limit(n)
    assert c.repairs(turns).count() == n
    assert c.repaired(turns, c.repairs(turns)).count() == 0  # a system turn alone has to go
