"""Find passwords, tokens and keys in texts, with Spark functions alone.

Three patterns catch secrets of known form.  Other strings that mix letters and
digits are judged by the Shannon entropy of a window that slides over them: random
keys have nearly evenly used characters, words and numbers do not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.spans import LABELLED, count_of, labelled, matches, written
from eodlake.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}"
SHORTEST_ASSIGNED = 6

# Strings of at least a window's length with a letter and a digit.
KEY_LIKE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character classes, narrowest first, with the least entropy in bits per character of a random window.  Of random
# windows over the class's own characters, 2 in 100 have less; only strings with signs need more, as paths and
# names of several words come near to random ones.
CLASSES = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.1),
    (r"^[0-9A-Fa-f]+$", 3.25),
    (r"^([A-Z2-7]+|[a-z2-7]+)$", 3.6),
    (r"^([A-Z0-9]+|[a-z0-9]+)$", 3.65),
    (r"^[A-Za-z0-9]+$", 3.9),
    (r"^[A-Za-z0-9+/_=-]+$", 4.1),
)
# Strings that look random but are no secrets: record ids, checksums, placeholders.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(sha1|sha256|sha384|sha512|md5)-"
    r"|example|sample|placeholder|changeme|dummy|0123456789|abcdefgh|(.)\3{5}"
)

SECRET_MARK = "[SECRET]"


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` consecutive characters of ``value``.

    Each step adds the character that enters and takes away the one that leaves, and
    corrects the running sum of ``n * log2(n)`` over the character counts.
    """
    letters = F.array(*[F.lit(c) for c in alphabet])
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    codes = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.array_position(letters, c).cast("int"))
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).cast("double").alias("sum"),
        F.lit(0.0).cast("double").alias("best"),
        F.array().cast("array<int>").alias("seen"),
    )

    def shifted(counts: Column, total: Column, code: Column, by: int) -> tuple[Column, Column]:
        n = F.get(counts, code)
        changed = F.transform(counts, lambda x, k: F.when(k == code, x + by).otherwise(x))
        return changed, total + F.get(weight, n + by) - F.get(weight, n)

    def enter(state: Column, code: Column) -> Column:
        counts, total = shifted(state["counts"], state["sum"], code, 1)
        return F.struct(
            counts.alias("counts"), total.alias("sum"), state["best"].alias("best"), F.concat(state["seen"], F.array(code)).alias("seen")
        )

    def leave(state: Column) -> Column:
        full = F.size(state["seen"]) > window
        counts, total = shifted(state["counts"], state["sum"], F.get(state["seen"], F.lit(0)), -1)
        return F.struct(
            F.when(full, counts).otherwise(state["counts"]).alias("counts"),
            F.when(full, total).otherwise(state["sum"]).alias("sum"),
            state["best"].alias("best"),
            F.when(full, F.slice(state["seen"], 2, window)).otherwise(state["seen"]).alias("seen"),
        )

    def step(state: Column, code: Column) -> Column:
        # A one-element transform names the state between the two changes, so it is computed once.
        entered = F.transform(F.array(enter(state, code)), leave)
        return F.get(
            F.transform(
                entered,
                lambda s: F.struct(
                    s["counts"].alias("counts"),
                    s["sum"].alias("sum"),
                    F.when(F.size(s["seen"]) == window, F.greatest(s["best"], math.log2(window) - s["sum"] / window))
                    .otherwise(s["best"])
                    .alias("best"),
                    s["seen"].alias("seen"),
                ),
            ),
            F.lit(0),
        )

    return F.aggregate(codes, start, step, lambda s: s["best"])


def looks_random(value: Column) -> Column:
    """Whether ``value``, or a part of it between signs, has a window with the entropy of a random string of its narrowest class.

    Parts are judged too, so that a prefix or padding does not put a key into a wider class.
    """

    def random(part: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(part.rlike(pattern), bits).otherwise(least)
        return window_entropy(part, ALPHABET) >= least

    parts = F.filter(F.split(value, "[+/_=-]+"), lambda p: (F.length(p) >= WINDOW) & p.rlike("[0-9]") & p.rlike("[A-Za-z]"))
    return F.exists(F.array_distinct(F.concat(F.array(value), parts)), random) & ~value.rlike(ALLOWED)


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: sorted spans of kind ``assign``, ``access``, ``hex`` and ``entropy``.

    ``assign`` is a value of 6 characters or more given to a password, secret, token or
    API key; ``access`` a cloud access key; ``hex`` a run of 24 or more small
    hexadecimal digits; ``entropy`` any other random-looking string that no earlier
    kind touches.  A NULL or empty text has no spans.  A column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(matches(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= SHORTEST_ASSIGNED)
    known = F.concat(labelled(assigned, "assign", 0), labelled(matches(text, ACCESS_KEY), "access", 1), labelled(matches(text, HEX_KEY), "hex", 2))
    with_known = documents.drop("secrets").withColumn("secrets", known.cast(LABELLED))
    apart = F.filter(
        matches(text, KEY_LIKE), lambda s: ~F.exists("secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    )
    random = F.filter(apart, lambda s: looks_random(s["value"]))
    return with_known.withColumn("secrets", F.array_sort(F.concat("secrets", labelled(random, "entropy", 3))))


def redact(text: Column, spans: Column, mark: str = SECRET_MARK) -> Column:
    """``text`` with every stretch covered by the sorted ``spans`` replaced by one ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(seen: Column, span: Column) -> Column:
        fresh = span["start"] >= seen["at"]
        kept = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(seen["out"], kept, F.lit(mark))).otherwise(seen["out"]).alias("out"),
        )

    clean = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def document_secrets(spark, tables: str) -> DataFrame:
    """Secrets in every document: counts by known form, a checksum of those spans, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        count_of(F.col("secrets"), "assign").alias("n_assign"),
        count_of(F.col("secrets"), "access").alias("n_access"),
        count_of(F.col("secrets"), "hex").alias("n_hex"),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
