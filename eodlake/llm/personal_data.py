"""Find personal data in texts: fixed formats, and candidates judged by boosted trees.

Addresses, card numbers and phone numbers in a strict format are always found.  A
second, loose search proposes every number or address that might be one, overlaps
included.  Boosted decision trees score the proposals by their format and the words
before them.

No labels exist for the loose formats, so the strict matches of all documents supply
them: each is written anew in the other ways people write contacts, and in the ways
they write amounts, dates and order numbers.  Numbers in the documents that look like
a card or a network address but fail its check are further counter-examples.  The
least score for a redaction keeps the wanted precision on matches that the trees were
not fitted to.  Texts are handled by Spark functions alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.spans import FOUND, LABELLED, count_of, labelled, matches, written
from eodlake.sources.tables import read_table

# Strict formats.  A match may start only where a run of its characters starts, or right after the match before.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Loose formats: any number of 7 digits or more that stands alone, any spelled-out address.
LOOSE_NUMBER = r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
LOOSE_ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++"
# Words shortly before a number that name a contact, and words that name something else.
CUES = r"(?i)(phone|tel|call|fax|mobile|cell|card|visa|account|iban|mail|contact|write|address|server|host|\bip)[^\n]{0,12}$"
OTHER_CUES = r"(?i)\b(order|invoice|ticket|item|part|serial|version|isbn|ref|reference|id|year|date|since|total)\b[^\n]{0,12}$"
# Dates, spans of years and book numbers.
KNOWN_NUMBER = r"^(?:(?:19|20)[0-9]{2}(?![0-9])|[0-9]{1,2}[\x20./-][0-9]{1,2}[\x20./-](?:19|20)[0-9]{2}|97[89](?:-|[0-9]{10}$))"
AMOUNT = r"^[0-9]{1,3}(?:[\x20.][0-9]{3})+$"
# Characters before a proposal that the trees may look at.
CONTEXT = 24

# What the trees may ask about a proposal, in this order.
FEATURES = ("address", "long", "very_long", "grouped", "brackets", "dots", "cue", "other_cue", "checksum", "known", "amount", "sentence_end")
LEAST_PRECISION = 0.95
# One strict match in so many sets the least score; the trees are fitted to the others.
CALIBRATION_SHARE = 4

# Ways to write the last ten digits of a phone number, and whether each is a contact without any word that says so.
PHONE_FORMS = (
    ("($1$2$3) $4$5$6-$7$8$9$10", True),
    ("$1$2$3-$4$5$6-$7$8$9$10", True),
    ("$1$2$3.$4$5$6.$7$8$9$10", True),
    ("0$1$2 $3$4$5$6 $7$8$9$10", True),
    ("$1$2$3$4$5$6$7$8$9$10", False),
    ("$1$2$3$4$5$6$7$8", False),
    ("$1 $2$3$4 $5$6$7 $8$9$10", False),
    ("$1$2.$3$4$5.$6$7$8", False),
)
# Dates, spans of years and book numbers with some of its digits: never a contact.
NUMBER_FORMS = ("20$1$2-0$3-1$4", "20$1$2-0$3-1$4 1$5", "1$1.1$2.20$3$4", "19$1$2-20$3$4", "978-$1-$2$3-$4$5$6$7$8$9-$10")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = F.transform(
        F.sequence(F.lit(1), F.length(number)),
        lambda i: F.substr(number, i, F.lit(1)).cast("int") * F.when((F.length(number) - i) % 2 == 1, 2).otherwise(1),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Sorted spans of kind ``email``, ``ip``, ``card`` and ``phone`` in their strict formats."""
    length = lambda s: F.length(digits(s["value"]))
    ip = F.filter(matches(text, IP), lambda s: s["value"].rlike(IP_PARTS))
    card = F.filter(matches(text, CARD), lambda s: F.when(length(s) <= 19, luhn(digits(s["value"]))).otherwise(False))
    phone = F.filter(matches(text, PHONE), lambda s: length(s).between(10, 15))
    found = F.concat(labelled(matches(text, EMAIL), "email", 0), labelled(ip, "ip", 1), labelled(card, "card", 2), labelled(phone, "phone", 3))
    return F.array_sort(found.cast(LABELLED))


def answers(before: Column, value: Column, address: Column) -> Column:
    """Bits of a number or address and the text before it: bit ``i`` answers ``FEATURES[i]``."""
    n = F.length(digits(value))
    asked = (
        address,
        n >= 10,
        n >= 14,
        value.rlike(r"[0-9][\x20-][0-9]"),
        value.rlike(r"[()\[]"),
        value.rlike(r"[0-9]\.[0-9]"),
        before.rlike(CUES),
        before.rlike(OTHER_CUES),
        F.when(~address & n.between(14, 19), luhn(digits(value))).otherwise(False),
        value.rlike(KNOWN_NUMBER),
        value.rlike(AMOUNT),
        value.rlike(r"[.]\x20"),
    )
    return sum((F.when(a, 1 << i).otherwise(0) for i, a in enumerate(asked)), F.lit(0))


def text_before(text: Column, span: Column) -> Column:
    return F.substr(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))


def proposals(text: Column) -> Column:
    """Loose matches as ``(start, end, value, bits)``, where bit ``i`` answers ``FEATURES[i]``."""

    def described(s: Column, address: bool) -> Column:
        bits = answers(text_before(text, s), s["value"], F.lit(address))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), bits.alias("bits"))

    return F.concat(
        F.transform(matches(text, LOOSE_ADDRESS), lambda s: described(s, True)),
        F.transform(matches(text, LOOSE_NUMBER), lambda s: described(s, False)),
    )


def rewritten(kind: Column, value: Column) -> Column:
    """A strict match in other spellings, as ``(value, address, alone, cued)``.

    ``alone`` says whether the spelling is personal data by itself, ``cued`` whether it
    is after a word that names a contact.
    """

    def form(value: Column, address: bool, alone: bool, cued: bool) -> Column:
        return F.struct(value.alias("value"), F.lit(address).alias("address"), F.lit(alone).alias("alone"), F.lit(cued).alias("cued"))

    ten = r"^.*(.)(.)(.)(.)(.)(.)(.)(.)(.)(.)$"
    respelled = lambda to: F.regexp_replace(digits(value), ten, to)
    phones = [form(respelled(to), False, alone, True) for to, alone in PHONE_FORMS] + [form(respelled(to), False, False, False) for to in NUMBER_FORMS]
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    addresses = [
        form(F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), True, True, True),
        form(F.concat(name, F.lit("[at]"), host), True, True, True),
        form(F.concat(name, F.lit(" @ "), host), True, True, True),
        form(F.concat(name, F.lit(" @ "), F.replace(host, F.lit("."), F.lit(". "))), True, False, False),
    ]
    number = digits(value)
    # Another last digit breaks the checksum.
    broken = F.concat(F.substr(number, F.lit(1), F.length(number) - 1), ((F.right(number, F.lit(1)).cast("int") + 1) % 10).cast("string"))
    fours = lambda v: F.regexp_replace(v, "(.{4})(?=.)", "$1.")
    cards = [form(fours(number), False, True, True), form(broken, False, False, False), form(fours(broken), False, False, False)]
    return F.when(kind == "phone", F.array(*phones)).when(kind == "email", F.array(*addresses)).when(kind == "card", F.array(*cards))


@dataclass
class Tree:
    """Two questions deep: the leaf for (first, second) answers."""

    first: int
    second: int
    leaves: list[float]

    def leaf(self, bits: int) -> float:
        return self.leaves[2 * (bits >> self.first & 1) + (bits >> self.second & 1)]


@dataclass
class BoostedTrees:
    """Logistic gradient boosting over yes-or-no features, fitted to counts per combination of answers."""

    base: float = -4.0
    trees: list[Tree] = field(default_factory=list)
    threshold: float = math.inf

    def score(self, bits: int) -> float:
        return self.base + sum(t.leaf(bits) for t in self.trees)

    def fit(self, cells: dict[int, tuple[int, int]], rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
        """``cells``: for each combination the number of examples and of those that are personal data."""
        for _ in range(rounds if cells else 0):
            chance = {b: 1 / (1 + math.exp(-self.score(b))) for b in cells}
            best = None
            for first in range(len(FEATURES)):
                for second in range(first, len(FEATURES)):
                    slope, curve = [0.0] * 4, [1.0] * 4
                    for b, (n, hits) in cells.items():
                        k = 2 * (b >> first & 1) + (b >> second & 1)
                        slope[k] += hits - n * chance[b]
                        curve[k] += n * chance[b] * (1 - chance[b])
                    gain = sum(s * s / c for s, c in zip(slope, curve))
                    if best is None or gain > best[0]:
                        best = gain, Tree(first, second, [rate * max(-4.0, min(4.0, s / c)) for s, c in zip(slope, curve)])
            self.trees.append(best[1])
        return self

    def calibrate(self, cells: dict[int, tuple[int, int]], precision: float = LEAST_PRECISION) -> BoostedTrees:
        """Set the lowest score at which, and above which, personal data make up the wanted share of the examples in ``cells``."""
        n = hits = 0
        for score, size, good in sorted(((self.score(b), *c) for b, c in cells.items()), reverse=True):
            n, hits = n + size, hits + good
            if hits >= precision * n and good >= precision * size:
                self.threshold = score
        return self

    def accepts(self, bits: Column) -> Column:
        """The trees as an expression over the answers."""
        if math.isinf(self.threshold):
            return F.lit(False)
        total = F.lit(self.base)
        for t in self.trees:
            asked = [F.shiftright(bits, i).bitwiseAND(F.lit(1)) == 1 for i in (t.first, t.second)]
            total = total + F.when(asked[0], F.when(asked[1], t.leaves[3]).otherwise(t.leaves[2])).otherwise(
                F.when(asked[1], t.leaves[1]).otherwise(t.leaves[0])
            )
        return total >= self.threshold - 1e-9


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def examples(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled examples ``(value, bits, hit)`` for the trees, made from the strict matches and failed checks of all documents.

    Each strict match appears in every spelling of ``rewritten``, after its own words, after
    a word that names a contact and after one that names something else.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.filter(text.rlike("[0-9@]")).select(text.alias("body")).select("body", strict_spans(F.col("body")).alias("strict"))

    def source(kind: Column, value: Column, before: Column, bits: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), before.alias("before"), bits.cast("int").alias("bits"))

    def failed(p: Column) -> Column:
        checked = p["value"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$") | F.length(digits(p["value"])).between(14, 19)
        return checked & ~F.exists("strict", lambda s: overlaps(s, p))

    body = F.col("body")
    found = F.transform("strict", lambda s: source(s["kind"], F.substr(body, s["start"] + 1, s["end"] - s["start"]), text_before(body, s), F.lit(None)))
    wrong = F.transform(F.filter(proposals(body), failed), lambda p: source(F.lit("failed"), p["value"], F.lit(""), p["bits"]))
    sources = rows.select(F.explode(F.concat(found, wrong)).alias("s")).select("s.*")

    def example(before: Column, x: Column) -> Column:
        hit = F.when(before.rlike(OTHER_CUES), False).when(before.rlike(CUES), x["cued"]).otherwise(x["alone"])
        return F.struct(answers(before, x["value"], x["address"]).alias("bits"), hit.cast("int").alias("hit"))

    spelled = F.transform(
        F.array("before", F.lit("call "), F.lit("order ")), lambda before: F.transform(rewritten(F.col("kind"), F.col("value")), lambda x: example(before, x))
    )
    own = F.array(F.struct(F.col("bits"), F.lit(0).alias("hit")))
    return sources.select("value", F.explode(F.when(F.col("kind") == "failed", own).otherwise(F.flatten(spelled))).alias("x")).select("value", "x.*")


def learn_formats(documents: DataFrame, text_col: str = "text") -> BoostedTrees:
    """Fit the trees to ``examples`` of all documents, and set their threshold on a quarter of the matches kept apart.

    Spark counts the examples per combination of answers, so the driver receives
    ``2 * 2 ** len(FEATURES)`` rows at most, whatever the number of documents.
    Documents without any strict match give no examples; then no proposal is accepted.
    """
    apart = F.pmod(F.xxhash64("value"), F.lit(CALIBRATION_SHARE)) == 0
    counts = examples(documents, text_col).groupBy(apart.alias("apart"), "bits").agg(F.count("*").alias("n"), F.sum("hit").alias("hits")).collect()
    fitted, kept = ({r.bits: (r.n, r.hits) for r in sorted(counts) if r.apart == side} for side in (False, True))
    return BoostedTrees().fit(fitted).calibrate(kept)


def find_personal_data(documents: DataFrame, trees: BoostedTrees, text_col: str = "text") -> DataFrame:
    """Add ``personal``: sorted spans of kind ``email``, ``ip``, ``card``, ``phone`` and ``likely``.

    The first four have their strict format; ``likely`` are proposals that the trees
    accept and that touch none of them.  A NULL or empty text has no spans.  A column of
    that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.drop("personal").withColumn("personal", strict_spans(text))
    accepted = F.filter(proposals(text), lambda p: trees.accepts(p["bits"]) & ~F.exists("personal", lambda s: overlaps(s, p)))
    if math.isinf(trees.threshold):
        accepted = F.array().cast(FOUND)
    return found.withColumn("personal", F.array_sort(F.concat("personal", labelled(accepted, "likely", 4))))


def document_personal_data(spark, tables: str) -> DataFrame:
    """Personal data in every document: counts by strict format, a checksum of those spans, and all spans."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_personal_data(documents, learn_formats(documents))
    strict = F.filter("personal", lambda s: s["rank"] < 4)
    return found.select(
        "doc_id",
        *[count_of(F.col("personal"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("personal")).alias("spans"),
    )
