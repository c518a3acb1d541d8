"""The report on documents without repeated strings, against a plain count of all strings of 400 bytes."""

import hashlib
import random
from collections import Counter

from eodlake.llm.suffix_dedup import documents_without_repeated_strings
from tests.llm.brute import ODD_TEXTS, documents


def test_report_matches_a_plain_count(spark, tmp_path):
    rng = random.Random(8)
    # Made-up texts: passages just under, at and over the length, in different surroundings and twice in one text.
    filler = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    passages = [filler(n) for n in (340, 350, 360, 420, 900)]
    texts = [filler(rng.randint(0, 300)) + rng.choice(passages) + filler(rng.randint(0, 300)) for _ in range(40)]
    texts += [passages[4] + "x" + passages[4][1:], "x" * 401, *ODD_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for r in documents_without_repeated_strings(spark, str(tmp_path)).collect():
        d = data[r.doc_id // 7]
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if count[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\x01" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert r.text == kept.decode(errors="replace")
