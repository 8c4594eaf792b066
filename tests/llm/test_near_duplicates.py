"""Near-duplicate groups against exact similarities of all pairs.  All texts are made up for the test."""

import random

from tidewater.llm import near_duplicates


def plain(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_equal_exact_links_of_all_pairs(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=200)

    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            text[draw.randrange(len(text))] = draw.choice(words)
        return text

    # Copies with few edits, a chain in which only neighbours are near, a loose group, and texts on their own.
    texts = [edited(base, draw.randrange(4)) for _ in range(60)]
    chain = [draw.choices(words, k=150)]
    for _ in range(15):
        chain.append(edited(chain[-1], 2))
    loose = draw.choices(words, k=120)
    texts += chain + [edited(loose, 3) for _ in range(60)] + [draw.choices(words, k=draw.randrange(1, 80)) for _ in range(60)]
    draw.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain(rows)


def test_texts_of_a_loose_group_meet_only_if_near(spark):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(150)]

    def edited(text, places):
        return [f"x{draw.randrange(10**9)}" if i in places else w for i, w in enumerate(text)]

    # Each differs from all others by more than a link allows; the last ones are near the one before, also if shorter or longer.
    texts = [edited(base, {draw.randrange(5, 45), draw.randrange(50, 95), draw.randrange(100, 145)}) for _ in range(40)]
    near = [(39, len(texts) + i) for i in range(4)]
    texts += [edited(texts[39], {3}), texts[39][:140], texts[39] + ["more", "words", "at", "the", "end"], texts[39][8:]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "node long, text string")
    found = near_duplicates._by_rare_shingles(frame, 85)
    other = found.selectExpr("bucket", "-side as side", "node as other")
    met = {tuple(r) for r in found.join(other, ["bucket", "side"]).where("node < other").select("node", "other").distinct().collect()}
    assert met.issuperset(near)
    assert all(a >= 39 for a, _ in met)
