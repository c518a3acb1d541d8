"""Plain versions of the text operators' rules, for small tables.  All texts are made up for the tests."""

import random
import re

SPACE_WORDS = re.compile(r"[^ \t-\r]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n\t ", "é𝒳 ü", "one", "a" * 5000, "word " * 3000, "ß" * 700]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, partitions=3):
    """Documents with the columns of the table and further ones whose names operators also use."""
    rows = [(7 * i, t, ["en", None][i % 2], f"src{i % 3}", None if t is None else len(t), "x", 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string, score int"
    return spark.createDataFrame(rows, schema).repartition(partitions)


def near_copies(n=250, seed=1):
    """Texts of a few groups of near copies, some with a common first line, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)]
    bases = [[rng.choice(words) for _ in range(size)] for size in (5, 12, 40, 90, 90)]
    line = [rng.choice(words) for _ in range(12)]
    texts = []
    for i in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append((" " if i % 2 else "\n").join(line + text if i % 4 == 0 else text))
    return texts + ODD_TEXTS
