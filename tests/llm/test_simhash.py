"""SimHash groups against a direct comparison of all fingerprints."""

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components, local_components

SCHEMA = "doc_id bigint, text string, fp string, id int"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(values, radius):
    label = {i: i for i in range(len(values))}
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= radius:
                a, b = label[i], label[j]
                label = {k: min(a, b) if v in (a, b) else v for k, v in label.items()}
    return label


def made_up_texts():
    """Invented word salad for the test: copies, near copies, empty and odd texts."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(vocabulary, 400)) for _ in range(25)]
    for base in texts[:8]:
        for _ in range(4):
            words = base.split()
            words[rng.integers(400)] = "changed"
            texts.append("\t".join(words))
    return texts + [texts[0], texts[0].upper(), None, "", " \n", "one", "One two", "Éa  b c\x1cd", "x " * 3000]


def test_groups_equal_a_direct_comparison(spark):
    texts = made_up_texts()
    rows = [(i * 3 - 40, t, "other", i) for i, t in enumerate(texts)] + [(-40, texts[0], None, None), (None, texts[1], "", 0)]
    out = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), tree_size=1024).collect()
    assert len(out) == len(rows)
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = reachable(prints, 2)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root[i]] = min(least.get(root[i], r[0]), r[0])
    expected = sorted((str(r[0]), prints[i], least[root[i]]) for i, r in enumerate(rows))
    assert sorted((str(o.id), o.fp % 2**64, o.component_id) for o in out) == expected
    assert len(set(root.values())) < len(rows) - 20


def test_long_text_in_pieces(monkeypatch):
    text = " ".join(f"word{i % 97} \n" for i in range(5000))
    whole = simhash.fingerprint(text)
    assert whole == plain_fingerprint(text)
    monkeypatch.setattr(simhash.word_lists, "__defaults__", (7,))
    assert simhash.fingerprint(text) == whole


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=30), st.integers(0, 3), st.data())
def test_tree_finds_every_pair(values, radius, data):
    flips = data.draw(st.lists(st.tuples(st.integers(0, len(values) - 1), st.integers(0, 63)), max_size=60))
    values = np.unique(np.array(values + [values[i] ^ (1 << b) for i, b in flips], np.uint64))
    a, b = simhash.BKTree(values).links(radius)
    found = set(zip(a.tolist(), b.tolist()))
    assert len(found) == len(a)
    assert found == {(i, j) for i in range(len(values)) for j in range(i)
                     if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_crowded_bands_are_divided_without_losing_links(spark):
    rng = np.random.default_rng(3)
    low = rng.choice(1 << 14, 900, replace=False).astype(np.uint64)
    far = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    values = np.unique(np.concatenate([low, far, far ^ np.uint64(1 << 62), far ^ np.uint64(3 << 30)]))
    fps = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    for size in (16, 4096):
        links = simhash._tree_links(simhash._tree_members(fps, 2, size), 2, size)
        got = {r.node: r.component for r in connected_components(links).collect()}
        parts = {}
        for v in values.view(np.int64).tolist():
            parts.setdefault(got.get(v, v), set()).add(v)
        root = reachable([int(v) for v in values], 2)
        want = {}
        for i, v in enumerate(values.view(np.int64).tolist()):
            want.setdefault(root[i], set()).add(v)
        assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


def test_one_row_of_each_group_stays(spark):
    texts = made_up_texts()
    rows = [(i, t, "a", i) for i, t in enumerate(texts)] + [(0, texts[0], "b", 1), (None, texts[3], "c", 2),
                                                            (None, "only here", "c", 2), (None, "only here", "c", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    root = reachable([plain_fingerprint(r[1]) for r in rows], 2)
    assert kept.count() == len(set(root.values()))
    assert [tuple(r) for r in kept.where("doc_id = 0").collect()] == [rows[0]]


def test_rows_that_share_an_id_stay_unless_they_are_near_copies(spark):
    rows = [(5, "one two three four", "a", 1), (5, "quite another text than that", "a", 1),
            (5, "one two three four", "b", 1), (None, "and a third text without id", None, None),
            (6, "One two three four", "a", 1)]
    assert len({plain_fingerprint(r[1]) for r in rows}) == 3
    kept = sorted((tuple(r) for r in simhash.one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert kept == sorted([rows[0], rows[1], rows[3]], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.one_per_group(empty).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), max_size=40))
def test_local_components(pairs):
    label = list(range(21))
    for _ in range(21):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    a, b = (np.array([p[i] for p in pairs], int) for i in (0, 1))
    assert local_components(21, a, b).tolist() == label


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (None, 1), (7, 1000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(1000, 1300)}
