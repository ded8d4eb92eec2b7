"""Line deduplication against a direct comparison of all lines."""

import numpy as np

from ledgerline.llm import line_dedup

SCHEMA = "doc_id bigint, text string, lines string, removed int, n_chars int"


def made_up_documents():
    """Invented text for the test: equal lines, near copies in chains, blank lines and odd rows."""
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyz    ")

    def line(n):
        return "".join(rng.choice(letters, n)).strip() + "é."

    shared = [line(n) for n in (60, 90, 200, 400)]
    docs = []
    for i in range(60):
        mine = [line(int(rng.integers(5, 150))) for _ in range(4)]
        copy = list(shared[i % 4])
        for _ in range(i // 12):
            copy[int(rng.integers(len(copy)))] = "#"
        docs.append((i, "\n".join([mine[0], "".join(copy), "", mine[1], shared[i % 3] if i % 5 == 0 else mine[2], "  "]), "x", 1, 5))
    same = docs[7][1]
    return docs + [(100, None, None, None, None), (101, "", None, 0, 0), (102, same, "x", 1, 1), (103, "short", "x", 1, 1),
                   (104, "short\nshort\nshorts", "x", 1, 1), (None, "only here, without a number", "x", 1, 1), (7, same, "x", 1, 5)]


def similarity(a, b):
    """Jaccard similarity of the runs of eight bytes of two lines."""
    x, y = ({s[i:i + 8] for i in range(max(1, len(s) - 7))} for s in (a, b))
    return len(x & y) / len(x | y)


def expected_texts(rows, threshold):
    place = sorted({(r[0] is not None, r[0] or 0, r[1]) for r in rows if r[1]}, key=lambda p: p[:2])
    lines = [(p, n, x) for p in place for n, x in enumerate(p[2].split("\n")) if x.strip()]
    distinct = list(dict.fromkeys(x for *_, x in lines))
    label = {x: x for x in distinct}
    for i, x in enumerate(distinct):
        for y in distinct[:i]:
            if label[x] != label[y] and similarity(x.encode(), y.encode()) >= threshold:
                old, new = label[x], label[y]
                label = {k: new if v == old else v for k, v in label.items()}
    seen, gone = set(), {}
    for p, n, x in lines:
        if label[x] in seen:
            gone.setdefault(p[:2] + (p[2],), set()).add(n)
        seen.add(label[x])
    out = []
    for r in rows:
        drop = gone.get((r[0] is not None, r[0] or 0, r[1]), set())
        kept = None if r[1] is None else "\n".join(x for n, x in enumerate(r[1].split("\n")) if n not in drop)
        out.append((str(r[0]), kept, sum(bool(x.strip()) for x in (r[1] or "").split("\n")), len(drop)))
    return sorted(out, key=str)


def test_one_line_of_each_group_stays(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = line_dedup.without_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "removed", "n_chars", "lines", "lines_removed"]
    got = sorted(((str(r.doc_id), r.text, r.lines, r.lines_removed) for r in got.collect()), key=str)
    assert got == expected_texts(rows, 0.8)
    assert sum(r[3] for r in got) > 40


def test_similar_pairs(monkeypatch):
    lines = [r.encode() for row in made_up_documents() for r in (row[1] or "").split("\n")][:200] + [b"ab", b"ab ", b""]
    expected = {(i, j) for j in range(len(lines)) for i in range(j) if similarity(lines[i], lines[j]) >= 0.8}
    for columns in (4096, 13):
        monkeypatch.setattr(line_dedup, "COLUMNS", columns)
        assert set(zip(*(x.tolist() for x in line_dedup.similar_pairs(lines, 0.8)))) == expected
    assert len(expected) > 50


def test_crowded_bands_in_small_units(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "UNIT_LINES", 3)
    rows = made_up_documents()
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")).collect()
    assert sorted(((str(r.doc_id), r.text, r.lines, r.lines_removed) for r in got), key=str) == expected_texts(rows, 0.8)


def test_lines_at_the_threshold_share_a_band():
    rng = np.random.default_rng(0)
    found = total = 0
    for _ in range(400):
        a = bytearray(rng.integers(97, 123, 260, dtype=np.uint8).tobytes())
        b = bytearray(a)
        for at in rng.choice(np.arange(0, 250, 10), 3, replace=False):
            b[at] = 35
        if 0.8 <= similarity(bytes(a), bytes(b)) < 0.86:
            total += 1
            found += bool((np.equal(*line_dedup.band_keys([bytes(a), bytes(b)]))).any())
    assert total > 100 and found >= 0.98 * total


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_dedup.without_repeated_lines(empty).count() == 0
