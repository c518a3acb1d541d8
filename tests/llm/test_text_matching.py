"""Near duplicates, benchmark passages and repeated strings against brute force."""

import random

import numpy as np
import pytest

from eodlake.llm.contamination import PhraseBook, find_benchmark_passages, judge_contamination
from eodlake.llm.sentence_dedup import remove_repeated_passages
from eodlake.llm.suffix_dedup import front_code, merge_runs, remove_repeated_strings, shared_prefix
from eodlake.llm.textarrays import ALPHANUMERIC, words
from tests.llm.brute import LETTER_WORDS, ODD_TEXTS, SPACE_WORDS, documents, lower, near_copies


def components(rows, width, percent):
    sets, top = {}, {}
    for i, text in rows:
        w = SPACE_WORDS.findall(lower(text))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set()
        top[i] = i
    find = lambda x: x if top[x] == x else find(top[x])
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and (x := find(i)) != (y := find(j)):
                top[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("pass_bytes", [10**6, 300])
def test_benchmark_passages(spark, pass_bytes):
    passages = [" ".join(f"B{i}x{k}" for k in range(30)) for i in range(6)]
    texts = ["say " + p[10 * i :] + ", w0 w1" for i, p in enumerate(passages)] + [passages[0] * 2, "Tiny Test"] + near_copies(40)
    items = [*enumerate(passages), (9, "tiny test"), (10, None), (11, ""), (1, passages[1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    phrases = {}
    for item, text in items:
        w = LETTER_WORDS.findall(lower(text))
        for k in range(max(len(w) - 13, 0) + 1 if w else 0):
            phrases.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    found = judge_contamination(find_benchmark_passages(docs, benchmark, pass_bytes=pass_bytes)).collect()
    text_of = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == len(text_of)
    for r in found:
        w, hit, own = LETTER_WORDS.findall(lower(text_of[r.doc_id])), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    own |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(own))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_merged_runs_are_sorted_and_know_shared_lengths():
    given = [[b"", b"ab", b"abc"], [b"ab", b"b"], [], [b"aba", b"abc", b"abcd"]]
    merged = [(n, x) for n, _, x in merge_runs([front_code(x) for x in given])]
    assert [x for _, x in merged] == sorted(x for run in given for x in run)
    assert all(n == shared_prefix(a, b, 0) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_repeated_strings(spark):
    docs = documents(spark, [t and t[:600] for t in near_copies(60)])
    length, seen = 50, {}
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for data in texts.values():
        for k in range(len(data) - length + 1):
            seen[data[k : k + length]] = seen.get(data[k : k + length], 0) + 1
    for r in remove_repeated_strings(docs, length=length, gram=25).collect():
        data, gone = texts[r.doc_id], set()
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone.update(range(k, k + length))
        assert bytes(r.kept) == bytes(x for k, x in enumerate(data) if k not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_repeated_passages(spark):
    passage = " ".join(f"This is made up sentence {i} of a passage that comes back." for i in range(6))
    texts = [f"Alpha starts here. {passage} Alpha ends.", f"Beta is another text.\n{passage}\nBeta ends.", passage, "Short. Short. Short.", *ODD_TEXTS]
    got = {r.doc_id // 7: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[3].text == texts[3]
    assert got[1].text == "Beta is another text.\nBeta ends." and got[1].n_removed == 6
    assert got[2].text == "" and got[4].text is None and got[5].text == ""
    assert len(got) == len(texts)


def test_repeated_passages_of_short_sentences(spark):
    # Made up lists, verse and text without spaces between words.
    verse = "\n".join(f"Line {i} of verse" for i in range(15))
    chinese = "".join(f"這是第{chr(0x4E00 + i)}個句子它會在別處再次出現。" for i in range(5))
    thai = "นี่คือข้อความที่แต่งขึ้นและจะปรากฏซ้ำอีกครั้งในเอกสารอื่น" * 3
    texts = [f"Alpha.\n{verse}\nEnd.", f"Beta.\n{verse}\nStop.", f"甲。{chinese}乙。", f"丙！{chinese}丁？！", thai, thai, "See you. Yes. No. Thanks.", "See you. Yes. No. Thanks."]
    ending = " ".join(["A made up sentence of many words stands before the short ones at the end of this passage."] + [f"Short {i}." for i in range(7)])
    texts += [f"Gamma. {ending} Other.", f"Delta. {ending} Another."]
    got = {r.doc_id // 7: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [got[i] for i in (0, 2, 4, 6, 7, 8)] == [texts[i] for i in (0, 2, 4, 6, 7, 8)]
    assert (got[1], got[3], got[5], got[9]) == ("Beta.\nStop.", "丙！丁？！", "", "Delta. Another.")


def test_phrase_table_against_plain_sets():
    rng = random.Random(8)
    items = [(rng.choice(["a", "b", "ab", None]), " ".join(rng.choice("xyz") for _ in range(rng.choice([0, 1, 2, 5, 9])))) for _ in range(60)]
    book = PhraseBook([i for i, _ in items], [t for _, t in items], 4)
    expected = {}
    for item, text in items:
        w = text.split()
        for k in range(max(len(w) - 4, 0) + 1 if w else 0):
            expected.setdefault(tuple(w[k : k + 4]), set()).update({item} - {None})
    word = {int(book.numbers(words(np.frombuffer(c.encode(), np.uint8), np.array([0, 1]), ALPHANUMERIC)[1])[0]): c for c in "xyz"}
    got = {tuple(word[k] for k in book.number[b : b + n].tolist()): set(book.items_with(np.array([p]))) for p, (b, n) in enumerate(zip(book.begin, book.length))}
    assert got == expected
