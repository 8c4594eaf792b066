"""Differences between sources against plain counting.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from tidewater.llm.source_divergence import source_divergence


def plain(rows, least, top):
    counts, langs, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(found), langs[lang].update(found), docs[lang].update(set(found))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares(counts[lang, source]), shares(langs[lang])
        pair = [(sum(abs(own[t] - other[t]) for t in kept), s) for k, s in groups if k == lang and s != source for other in [shares(counts[k, s])]]
        term = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", pair), ("term", term)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


def test_equals_plain_counting(spark):
    draw = random.Random(8)
    words = ["Über", "über", "naïve", "don't", "x2y", "日本", "ÉCOLE"] + [f"{a}{b}" for a in "abcdefgh" for b in ("ri", "To", "ma")]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "en", "en", "fr", None]), draw.choice(["s1", "s2", "s2", "s3", "S4", None]))
            for _ in range(400)]
    rows += [(None, "en", "wordless"), ("rare words only", "xx", "s1"), ("", "xx", "s2"), ("ari " * 5000, "en", "s1")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, terms int")
    got = source_divergence(frame, min_documents=20, top_terms=5).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 20, 5)
    assert source_divergence(frame.limit(0)).count() == 0
