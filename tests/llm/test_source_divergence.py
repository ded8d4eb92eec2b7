"""Source divergence against exact fractions over every word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import queries, source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"


def plainly(rows, least_docs=30, ranks=50):
    """The report by Python's own whole numbers, for rows (text, lang, source)."""
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        key = (lang or "", source or "")
        groups.add(key)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        count[key].update(words)
        docs[key[0]].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for k, s in groups if k == lang)
        of = {s: count[lang, s] for s in sources}
        of[None] = sum(of.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in of.items()}
        share = {s: {t: 1 + 10 ** 9 * (c[t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s, c in of.items()}
        for s in sources:
            pair = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            term = [(share[None][t] - share[s][t], t.encode()) for t in kept if of[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pair, None), ("term", term, ranks)):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up_documents():
    """Invented documents for the test: three languages, one large source, and odd rows."""
    pick = random.Random(3)
    words = ["The", "the", "tHE", "été", "Été", "naïve", "a1b", "x_y", "straße", "日本", "o'clock", "—"]
    words += [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = [(i, " ".join(pick.choices(words, k=pick.randrange(40))), pick.choice(["en", "de", None]),
             pick.choice(["big"] * 6 + ["s1", "s2", None, ""]), "x", 1) for i in range(900)]
    return rows + [(1, None, None, "silent", None, None), (2, "", "rare", "s1", None, None), (3, "rare", "rare", "s2", None, 1),
                   (4, "\x00\x7f 12 !", "rare", None, None, 1), (5, "word " * 100_000, "en", "s1", "y", 2), rows[0]]


def test_against_exact_fractions(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plainly([r[1:4] for r in rows])
    assert {r[2] for r in want} == {"pair", "term"}
    for cells in (source_divergence.SHARD_CELLS, 40):
        got = source_divergence.source_divergence(df, shard_cells=cells).collect()
        assert sorted(map(tuple, got)) == want
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def test_documents_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, queries.divergence_of_sources(spark, sf_dir).collect())) == plainly(rows)


def test_shares_of_large_counts_are_exact():
    part, whole = np.array([1, 7 * 10 ** 14, 8 * 10 ** 15]), 9 * 10 ** 15 - 1
    assert source_divergence.billionths(part, whole).tolist() == [10 ** 9 * int(p) // whole for p in part]
