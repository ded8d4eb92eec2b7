"""Source mixing against the weights applied step by step."""

from ledgerline.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size int, target string"


def step_by_step(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Give out the words by weight, cut what is too much and give that out again until nothing is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        total, over = sum(weigh[s] for s in free), 0.0
        for s in free:
            target[s] += left * weigh[s] / total
            over += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
        left = over
    return target


def made_up_documents():
    """Invented documents for the test: one large source, small ones, and odd rows."""
    rows = [(i, " word" * (i * 37 % 90 + 1), "big", 1, "x") for i in range(600)]
    rows += [(1000 + i, "a b\tc\n" * (i % 9 + 1), f"s{i % 5}", 1, None) for i in range(300)]
    return rows + [(2000, None, "s1", 0, None), (2001, "", "s1", 0, None), (2002, "x y z", None, 0, None),
                   (None, "one two", "s2", 0, None), (2003, None, "silent", 0, None), (5, rows[5][1], "big", 1, "x")]


def test_targets_and_words_taken(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, longest = {}, {}
    for r in rows:
        n = len((r[1] or "").split())
        sizes[r[2]] = sizes.get(r[2], 0) + n
        longest[r[2]] = max(longest.get(r[2], 0), n)
    target = step_by_step(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.mix_size == len((r.text or "").split()) and r.mix_source_size == sizes[r.source]
        assert abs(r.mix_target - target[r.source]) < 1e-6
        assert r.mix_taken in (0, r.mix_size, 2 * r.mix_size)
        taken[r.source] += r.mix_taken
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1e-6 for s in sizes)
    again = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mixed_documents(df).columns == df.columns
    assert mixing.mixed_documents(df).count() == sum(r.mix_copies for r in got)


def test_empty_table_and_silent_sources(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = spark.createDataFrame([(1, None, "a", 0, None), (2, " ", None, 0, None)], SCHEMA)
    assert [r.mix_taken for r in mixing.mix_sources(silent).collect()] == [0, 0]
