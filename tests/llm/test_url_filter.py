"""URL parts and rules against plain versions, name splitting against all splits, and the classifier on made-up sites."""

import itertools
import random

from eodlake.llm.url_filter import RULES, Segmenter, judge_urls, learn_classes, url_parts, word_counts

URLS = [
    None, "", "no url", "http://", "http://a.COM/x", "https://x.Example.com/en/1?q=/de/", "http://www.example.com/en/", "http://a.www.example.com/en/2",
    "http://example.com", "http://shop.net/es/?a", "http://net/fr/#x", "http://notexample.com/en/", "http://ÄB.net/de/a://b/", "x\ny://h.net/fr/\nz", "HTTP://u.net?/es/",
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, verdict string")
    segmenter = Segmenter({})
    classes = learn_classes(pages.select(*[c.alias(n) for c, n in zip(url_parts(pages.url), ("host", "path"))]), segmenter)
    for r in judge_urls(pages, segmenter, classes).collect():
        host, path, rule, verdict = plain_verdict(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or "allow")
    assert judge_urls(pages.limit(0), segmenter, classes, rules=[]).count() == 0


def test_names_split_into_the_most_likely_words():
    rng = random.Random(1)
    counts = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))): rng.randint(1, 500) for _ in range(12)}
    segmenter = Segmenter(counts, known=[])
    cost = lambda words: sum(segmenter.cost.get(w, segmenter.unknown(len(w))) for w in words)
    for _ in range(300):
        name = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 9)))
        splits = ([name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])] for k in range(len(name)) for cuts in itertools.combinations(range(1, len(name)), k))
        assert abs(cost(segmenter.split(name)) - min(map(cost, splits))) < 1e-9
    assert "".join(segmenter.split("ab" * 50_000)) == "ab" * 50_000 and segmenter.split("") == []


def test_unwanted_sites_are_blocked(spark):
    text = "<p>free money for lucky people who win big</p><script>var casino='</p>'</script> the garden club of the old town" * 3
    counts = word_counts(spark.createDataFrame([(text,), (None,), ("",)], "html string"), "html", markup=True)
    assert counts["the"] == 6 and "casino" not in counts and "p" not in counts
    segmenter = Segmenter(counts)
    assert segmenter.split("luckycasino") == ["lucky", "casino"]
    rng = random.Random(2)
    bad = ["luckycasino", "bigbets", "casinowin", "freepoker", "luckypoker", "winbigbets"]
    good = ["gardenclub", "oldtown", "thegarden", "clubofthetown", "people", "theoldclub"]
    # One allowed site has most of the rows.
    sites = [rng.choice(bad) if i % 10 == 0 else rng.choice(good) if i % 3 == 0 else "oldtown" for i in range(900)]
    urls = [f"http://www.{s}.org/{rng.choice(['en', 'de'])}/{i}" for i, s in enumerate(sites)] + ["http://luckywin.org/en/", "http://oldgarden.org/en/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string").repartition(4)
    classes = learn_classes(pages.select(*[c.alias(n) for c, n in zip(url_parts(pages.url), ("host", "path"))]), segmenter)
    for r in judge_urls(pages, segmenter, classes).collect():
        # The last bad site has no listed word, only words that come with them.
        assert (r.verdict == "block") == any(b in r.url for b in [*bad, "luckywin"]), r
