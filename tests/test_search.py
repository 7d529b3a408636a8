"""The word index and word pairs against plain Python over the same tokens."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from vellum.plans import text
from vellum.sources.corpus import resource


def tokens_by_passage(spark, base):
    found = defaultdict(list)
    for r in text.word_tokens_query(spark, base).orderBy("passage_id", "sent_idx", "tok_idx").collect():
        found[r.passage_id].append((r.sent_idx, r.token))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_collocations(spark, request, folder):
    base = request.getfixturevalue(folder)
    stops = {tuple(r) for r in resource(spark, base, "stop_words").select("lang", "word").collect()}
    langs = {r.passage_id: r.lang and r.lang.strip(" ").lower() for r in resource(spark, base, "passages").collect()}
    together = Counter()
    for passage, found in tokens_by_passage(spark, base).items():
        lang = langs[passage]
        for (s1, one), (s2, two) in pairwise(found):
            if s1 == s2 and one.isalpha() and two.isalpha() and not {(lang, one.lower()), (lang, two.lower())} & stops:
                together[lang, one.lower(), two.lower()] += 1
    n, f, s = Counter(), Counter(), Counter()
    for (lang, one, two), count in together.items():
        n[lang] += count
        f[lang, one] += count
        s[lang, two] += count
    expected = {k: (c, math.log2(n[k[0]] * c / (f[k[:2]] * s[k[0], k[2]]))) for k, c in together.items() if c >= 3}
    rows = {(r.lang, r.first_word, r.second_word): (r.together, pytest.approx(r.score)) for r in text.word_collocations_query(spark, base).collect()}
    assert expected and rows == expected
