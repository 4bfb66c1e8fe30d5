"""Source divergence against plain counting."""

import random
import re
from collections import Counter, defaultdict

from stowage.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def by_counting(rows, least, best):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    found = set()
    for lang, source in uses:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = [s for other, s in uses if other == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = shares(uses[lang, source])
        pairs = []
        for other in set(sources) - {source}:
            theirs = shares(uses[lang, other])
            pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other))
        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        told = [(-((own[t] - usual[t]) ** 2 // usual[t]), t) for t in kept if uses[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(told, key=lambda x: (x[0], x[1].encode()))[:best])):
            found |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


def test_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "été", "ÉTÉ", "x9y", "a-b", "straße", "日本", "zz"] + [f"w{chr(97 + i)}" for i in range(20)]
    # Made-up texts for the test.
    rows = [
        (i, " ".join(rng.choices(words, k=rng.randrange(0, 30))), rng.choice(["en", "fr", None]), rng.choice("abcd"), "extra")
        for i in range(150)
    ]
    rows += [(200, None, "en", "a", ""), (201, "", "de", "only", ""), (202, "1 2 3", "de", None, ""), (None, "the the", "en", "new", None)]
    rows += rows[:5]
    rows.append((300, "the " * 50_000, "fr", "b", ""))
    monkeypatch.setattr(sd, "USES_HELD", 40)
    monkeypatch.setattr(sd, "CELLS", 30)
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), best=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_counting(rows, 3, 4)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_large_counts_are_exact():
    import numpy as np

    uses, total = 4_567_890_123_456, 8_901_234_567_890_123
    assert sd.share(np.array([uses]), total).tolist() == [1 + 10**9 * uses // total]
