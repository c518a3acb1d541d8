"""Repeated runs against a plain search of every period.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from eodlake.llm.repeated_runs import collapse_repeats, find_runs, repetition_report
from tests.llm.brute import ODD_TEXTS, SPACE_WORDS, documents


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng):
    """A few words with periods inside periods, and some errors."""
    unit = [rng.choice("ab") for _ in range(rng.randint(1, 5))] * 40
    unit = unit[: rng.randint(3, 40)]
    for _ in range(rng.randint(0, 3)):
        unit[rng.randrange(len(unit))] = rng.choice("abC")
    return [rng.choice("ab") for _ in range(rng.randint(0, 2))] + (unit * 3)[: 2 * len(unit) + rng.randint(-1, 3)]


def test_every_run_of_short_and_repetitive_sequences():
    rng = random.Random(2)
    cases = [[int(b) for b in f"{i:b}"] for i in range(1 << 12)] + [[ord(c) for c in repetitive(rng)] for _ in range(3000)]
    for words in cases:
        found = find_runs(np.array(words, np.uint64), least_words=2)
        assert list(zip(*(x.tolist() for x in found))) == plain_runs(words, 2)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", "\n ", "\t"]).join(repetitive(rng)) for _ in range(150)] * 2 + ODD_TEXTS + [" é ß" * 9 + " é ß ", "x y " * 20000]
    for r in collapse_repeats(documents(spark, texts)).collect():
        words = SPACE_WORDS.findall(texts[r.doc_id // 7] or "")
        runs = plain_runs(words, 12) if len(words) < 4000 else [(0, len(words), 1 if words[0] == words[1] else 2)]
        assert [tuple(x) for x in r.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.source.startswith("src") and r.score == 1
    assert collapse_repeats(documents(spark, texts).limit(0)).count() == 0


def test_report(spark):
    texts = ["start " + "a b c " * 5 + "end", "a " * 12 + "x " + "b " * 12, None, "one"]
    rows = {r.doc_id // 7: r for r in repetition_report(documents(spark, texts)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0][1:] == (1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("start a b c end"))
    assert rows[1][1:] == (2, 0, 12, 1, 12000, sha("0,12,1\n13,12,1\n"), sha("a x b"))
    assert rows[2][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[3][1:] == (0, None, None, None, None, sha(""), sha("one"))
