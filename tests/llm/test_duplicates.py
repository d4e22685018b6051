"""Passage, line and document duplicates and leaks against brute force, on made-up texts."""

import random

import numpy as np

from threadline.llm import decontamination, lines, setjoin, substrings
from threadline.llm.components import connected_components


def _texts(seed=5, copies=40):
    """Made-up texts: random words, shared passages, copies with a few changed words, odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passage = [rng.choice(words) for _ in range(70)]
    texts = [None, "", " \t\n", "one", "one", "a b c d", "A b c d"]
    for _ in range(copies):
        base = [rng.choice(words) for _ in range(rng.randint(3, 200))]
        texts.append(" ".join(base))
        if rng.random() < .5:
            changed = [w if rng.random() > .04 else rng.choice(words) for w in base]
            texts.append("\n".join(changed))
        if rng.random() < .4:
            texts.append(" ".join(base[:50] + passage[rng.randint(0, 9):] + base[:5]))
    return texts


def _docs(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i, text, "x", None, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, starts string, removed int")


def test_repeated_passages(spark):
    texts = _texts()
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = substrings.remove_repeated_passages(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(removed for _, removed, _ in want.values()) > 0
    assert substrings.remove_repeated_passages(_docs(spark, texts).where("false")).count() == 0


def test_similar_groups(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.similar_groups(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert setjoin.similar_groups(_docs(spark, texts).where("false")).count() == 0


def test_sketches_keep_small_similar_sets():
    """Three of four shingles in common, of which two share a range with the fourth."""
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    places = setjoin.mix(hashes ^ np.uint64(0x5BD1E995))
    hashes, ranges = hashes[np.argsort(places)], np.sort(places) >> np.uint64(56)
    smallest, *common = hashes[ranges == 7][:3]
    common = np.array([*common, hashes[ranges == 9][0]])
    x, y = setjoin.sketch(common), setjoin.sketch(np.append(common, smallest))
    assert (x != y).sum() == 1 and ((x | y) > 0).sum() == 2
    assert setjoin._near(x, y, np.int64(7))


def test_similar_sets_equal_a_plain_comparison():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 60))) + 100 * (i % 2) for i in range(60)]
    sets += [np.arange(9000), np.arange(2250, 9000), np.arange(2251, 9000)]
    common = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    union = np.array([[len(np.union1d(a, b)) for b in sets] for a in sets])
    assert (setjoin.similar_sets(sets) == (100 * common >= 75 * union)).all()


def test_close_groups_dont_give_a_row_per_pair(spark):
    """Two components of 30 nodes each, all with the same sketch and two signatures in common."""
    shared = spark.createDataFrame([(s, n) for s in (1, 2) for n in range(60)], "signature long, node long")
    components = spark.createDataFrame([(n, n // 30 * 30) for n in range(60)], "node long, component long")
    sketches = spark.createDataFrame([(n, bytearray(b"x" * setjoin.SKETCH), 100) for n in range(60)],
                                     "node long, sketch binary, n_shingles long")
    got = setjoin._unsettled_clusters(shared, components, sketches).collect()
    assert sorted((r.cluster, r.node, r.component) for r in got) == [(0, n, n // 30 * 30) for n in range(60)]


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    texts = _texts(seed=8, copies=60)
    want = {r.doc_id: r.component_id for r in setjoin.similar_groups(_docs(spark, texts)).collect()}
    for name, size in (("BLOCK", 2), ("FULL_BLOCK", 1), ("BLOCK_SHINGLES", 50)):
        monkeypatch.setattr(setjoin, name, size)
    assert {r.doc_id: r.component_id for r in setjoin.similar_groups(_docs(spark, texts)).collect()} == want


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    rng = random.Random(4)
    texts = [None, "", "short\nshort"]
    for _ in range(25):
        base = "".join(rng.choice("abcdé ") for _ in range(rng.randint(28, 50)))
        for _ in range(4):
            line = list(base)
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
            texts.append("".join(line) + "\nkept")
    for edits in (1, 2):
        earlier, want = [], {}
        for i, text in enumerate(texts):
            kept = []
            for line in (text or "").split("\n"):
                allowed = edits if len(line) >= 30 else 0
                if not line or not any(abs(len(o) - len(line)) <= allowed and _distance(o, line) <= allowed
                                       for o in earlier if allowed == 0 or len(o) >= 30):
                    kept.append(line)
                earlier.append(line)
            want[i] = None if text is None else "\n".join(kept)
        got = lines.remove_repeated_lines(_docs(spark, texts), edits)
        assert got.columns == ["doc_id", "text", "node", "starts", "removed", "n_removed"]
        assert {r.doc_id: r.text for r in got.collect()} == want


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["All rights reserved.\n\n \u00a0\none", "two\n\n \u00a0\nAll rights reserved.", "All rights reserved!\none"]
    got = lines.remove_repeated_lines(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {
        0: (texts[0], 0), 1: ("two\n\n \u00a0", 1), 2: ("All rights reserved!", 1)}


def test_contamination(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(900)]
    items = [(i, " ".join(rng.choices(words, k=25)), " ".join(rng.choices(words, k=rng.randint(0, 7)))) for i in range(150)]
    items += [(200, None, None), (201, "", "")]
    texts, want = [None, "", "x"], set()
    for i in range(60):
        text = rng.choices(words, k=rng.randint(0, 300))
        if i % 3 == 0:
            item = rng.choice(items[:150])
            text.insert(len(text) // 2, f"{item[1]}, {item[2].upper()}!")
            want.add((len(texts), item[0]))
        texts.append(" ".join(text))
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = decontamination.find_contamination(_docs(spark, texts), asked)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert decontamination.find_contamination(_docs(spark, texts), asked.where("false")).count() == 0


def test_items_of_any_length_are_found_with_a_tenth_of_their_words_changed(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=length)), "") for i, length in enumerate([12, 23, 24, 40, 64, 90, 200] * 3)]
    texts, around = [], " ".join(rng.choices(words, k=150))
    for _, text, _ in items:
        changed = text.split()
        for place in range(5, len(changed), 10):
            changed[place] = "other"
        texts.append(f"{around} {' '.join(changed)} {around}")
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = decontamination.find_contamination(_docs(spark, [*texts, *texts]), asked).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i % len(items)) for i in range(2 * len(items))]


def test_long_items_are_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=length)), "") for i, length in enumerate([65, 100, 160, 200, 500] * 4)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90)) + [item[1]] + rng.choices(words, k=50)) for item in items]
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = decontamination.find_contamination(_docs(spark, texts), asked).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(len(items))]


def test_items_with_a_changed_word_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(3000)]
    question, answer = rng.choices(words, k=18), rng.choices(words, k=8)
    item, texts = question + answer, []
    for i in range(len(item)):
        copy = [*item[:i], "changed", *item[i + 1:]]
        texts.append(" ".join(rng.choices(words, k=70) + copy + rng.choices(words, k=70)))
    texts.append(" ".join(question + rng.choices(words, k=70)))
    one = spark.createDataFrame([(1, f"{' '.join(question)}. {' '.join(answer)}.")], "item_id long, text string")
    two = spark.createDataFrame([(1, " ".join(question), " ".join(answer))], "item_id long, question string, answer string")
    for items in (decontamination.with_answers(one), two):
        got = decontamination.find_contamination(_docs(spark, texts), items).collect()
        assert sorted(r.doc_id for r in got) == list(range(len(item)))


def test_index_search_equals_full_scoring():
    rng = random.Random(2)
    items = [(i, rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for i in range(300)]
    holding = {t: sum(t in words for _, words in items) for t in "abcdefghijklmnop"}
    index = decontamination.BenchmarkIndex(items, holding, len(items), 5.0)
    for _ in range(200):
        terms, threshold = set(rng.choices("abcdefghijklmnopq", k=5)), rng.choice([.2, .5, .8])
        scores = [sum(dict(zip(p.items, p.shares)).get(i, 0) for t in terms if (p := index.terms.get(t))) for i in range(300)]
        near = {i for i, s in enumerate(scores) if abs(s - threshold) < 1e-9}
        assert {i for i, _ in index.search(terms, threshold)} - near == {i for i, s in enumerate(scores) if s >= threshold} - near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
