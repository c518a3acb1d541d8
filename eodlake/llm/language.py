"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent runs of one to three bytes of letters,
most frequent first; a word's edge counts as a letter.  A text gets the language
whose profile puts the text's own most frequent runs closest to the places they
have in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.textarrays import LOWER, text_blocks
from eodlake.sources.tables import read_table

PROFILE_SIZE = 400
UNKNOWN = "und"

# Letters in lower case; everything else in ASCII is the edge of a word.
LETTERS = np.where(np.char.isalpha([chr(i) for i in range(128)] + ["a"] * 128), LOWER, 32).astype(np.int32)
EDGE = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Codes of all runs of one to three letters of one text, runs across an edge and lone edges left out."""
    x = np.concatenate([[EDGE], LETTERS[data], [EDGE]]).astype(np.int32)
    inside = x != EDGE
    pair = inside[1:] | inside[:-1]
    two = (x[:-1] << 8) | x[1:]
    three = (two[:-1] << 8) | x[2:]
    return np.concatenate([x[inside], two[pair], three[inside[1:-1]]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` summed over the task's texts."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        languages = batch.column(0)
        for lang in pc.unique(languages).to_pylist():
            texts = batch.column(1).filter(pc.equal(languages, lang))
            for _, data, offsets in text_blocks(texts):
                # An edge between texts keeps them apart.
                gram, n = np.unique(_grams(np.insert(data, offsets[1:-1], EDGE)), return_counts=True)
                if lang in total:
                    gram, n = np.concatenate([total[lang][0], gram]), np.concatenate([total[lang][1], n])
                    gram, at = np.unique(gram, return_inverse=True)
                    n = np.bincount(at, weights=n).astype(np.int64)
                total[lang] = gram, n
    for lang, (gram, n) in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(n, pa.int64())],
            names=["lang", "gram", "n"],
        )


class Profiles:
    """The place of every n-gram in each language's profile."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages = sorted(ranked)
        self.size = size
        self.grams = np.unique(np.array([g for x in ranked.values() for g in x], np.int32))
        self.place = np.full((len(ranked), len(self.grams) + 1), size, np.int64)
        for row, lang in enumerate(self.languages):
            self.place[row, np.searchsorted(self.grams, np.array(ranked[lang], np.int32))] = np.arange(len(ranked[lang]))

    def nearest(self, data: np.ndarray) -> tuple[str, float]:
        """The closest language, and 1 less the mean distance as a share of the largest one."""
        gram, n = np.unique(_grams(data), return_counts=True)
        if len(gram) == 0 or not self.languages:
            return UNKNOWN, 0.0
        top = gram[np.argsort(-n, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at = np.where(self.grams[at] == top, at, len(self.grams))
        place = self.place[:, at]
        distance = np.where(place < self.size, np.abs(place - np.arange(len(top))), self.size).sum(axis=1)
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in ``labelled``, counted over all its rows; rows without text or language are left out.

    Counts are summed in each task before they are shuffled.  The driver receives
    ``16 * size`` n-grams of each language at most.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", F.pmod("gram", F.lit(16))).orderBy(F.desc("n"), "gram")
    best = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    ranked: dict[str, list[tuple[int, int]]] = {}
    for r in best.collect():
        ranked.setdefault(r.lang, []).append((-r.n, r.gram))
    return Profiles({k: [g for _, g in sorted(v)[:size]] for k, v in ranked.items()}, size)


def identify_language(documents: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text
    when no language was learned.  Of languages equally close, the first in
    alphabetical order wins.  Columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    known = documents.sparkSession.sparkContext.broadcast(profiles)
    at = kept.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, data, offsets in text_blocks(batch.column(at)):
                for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    letters = LETTERS[data[a:b]]
                    # Characters beyond ASCII need not be letters.
                    if ((letters > EDGE) & (letters < 128)).any() or any(map(str.isalpha, batch.column(at)[first + row].as_py() or "")):
                        found.append(known.value.nearest(data[a:b]))
                    else:
                        found.append((UNKNOWN, 0.0))
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed quarter of the rows, by checksum of the id, that no profile learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, tables: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that are not held out."""
    documents = read_table(spark, tables, "documents")
    profiles = learn_profiles(documents.filter(~held_out()))
    predicted = identify_language(documents.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
