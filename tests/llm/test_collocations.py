"""Collocations against counts of every phrase. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from scorewright.llm.collocations import _counts, mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase int, n int"


def plain(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    found = []
    often = {k: n for k, n in counts.items() if n >= min_count and len(k[1]) > 1}
    for (lang, words), a in often.items():
        longer = [k for k, n in often.items() if k[0] == lang and n >= a and len(k[1]) > len(words)]
        if any(x[i : i + len(words)] == words for _, x in longer for i in range(len(x))):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    out = []
    for lang in {x[0] for x in found}:
        best = sorted((x for x in found if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:top]
        out += [(lang, rank, *x[1:]) for rank, x in enumerate(best, 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(4)
    words = ["Sea", "red", "fish", "été", "the", "of", "x y", "moon", "42", "İ"]
    set_phrases = ["the red sea", "moon of the  red sea", "x y\t42", "fish, fish", "été of moon the sea"]
    rows = [(None, None, None), (1, "", "en"), (2, " \n\t.", None), (3, "once", "und"), (4, "the red sea " * 30, "en"), (4, "the red sea " * 30, "en")]
    for k in range(120):
        parts = [rng.choice(set_phrases if rng.random() < 0.4 else words) + rng.choice(["", "", "", ".", ";", "\r"]) for _ in range(rng.randint(1, 40))]
        rows.append((k, " ".join(parts), rng.choice(["en", "en", "fr", None])))
    rows = [(*r, 7, 7) for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, max_words, top in ((8, 5, 2000), (20, 3, 4)):
        found = mine_collocations(docs, min_count, max_words, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain(rows, min_count, max_words, top)


def test_no_documents_give_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_with_rare_parts_are_not_counted_however_many_are_frequent():
    others = np.unique(np.random.default_rng(5).integers(1, 2**63, 5_000_000, dtype=np.uint64))
    text = np.arange(1, 1001, dtype=np.int32)
    counted = list(_counts(text, 1, 3, 5, (others, np.ones(len(others), dtype=np.int32))))
    assert [len(columns[-1]) for columns in counted] == [999]
