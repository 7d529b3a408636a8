"""License phrases against a plain search; the texts are made up for the test."""

import random
import re

from vellum.llm.license_scan import NOTICES, PHRASES, license_scan_query, scan_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    own = words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split())


def test_phrases_and_notices(spark, tmp_path):
    rng = random.Random(6)
    parts = ["under the", "MIT License", "Apache License, Version 2", "2.0", "cc", "by-NC", "the", "é", "K", "under the mit license"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(300)]
    notice = next(t for t, label in NOTICES.items() if label == "bsd").split()
    texts += [None, "", "?!", "one two", "cc by nc " * 20_000, "so: " + " ".join([*notice[:8], "extra", *notice[8:]]), " ".join(notice[:6]), "cc by nc", "cc by nc"]
    rows = [(k if k < len(texts) - 1 else k - 1, t, 0) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    found = license_scan_query(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for row in found:
        places = plain(texts[row.doc_id])
        assert row.n_words == len(words(texts[row.doc_id]))
        assert (row.n_base, row.first_word, row.last_word) == (len(places), places[0][0] if places else None, places[-1][0] if places else None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    by_id = {r.doc_id: r for r in found}
    assert by_id[305].labels == "bsd" and 0.6 <= by_id[305].score < 1 and by_id[306].labels == ""


def test_versions_of_a_license_are_told_apart(spark):
    # The licenses are made up for the test.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    common, clause, other = ([word() for _ in range(n)] for n in (90, 25, 70))
    texts = {"plain-1": common, "plain-2": common + clause, "other": other}
    licenses = spark.createDataFrame([(" ".join(t), label) for label, t in texts.items()] + [(None, "none"), ("short", "none"), (" ".join(other), "other")], "text string, label string")
    edited = [w for i, w in enumerate(common + clause) if i % 30 != 7]
    docs = {
        1: ["so", *common, "end"], 2: common + clause, 3: edited, 4: common + other + ["and"] * 50 + common + clause,
        5: other[:30], 6: (other[:3] + ["x"]) * 200, 7: common + common, 8: [],
    }
    rows = spark.createDataFrame([(k, " ".join(t), "x") for k, t in docs.items()], "doc_id long, text string, label string")
    found = {r.key: [(s.label, s.start) for s in sorted(r.spans, key=lambda s: s.start)] for r in scan_licenses(rows, licenses=licenses).collect()}
    assert found == {
        1: [("plain-1", 1)], 2: [("plain-2", 0)], 3: [("plain-2", 0)], 4: [("plain-1", 0), ("other", 90), ("plain-2", 210)],
        5: [], 6: [], 7: [("plain-1", 0), ("plain-1", 90)], 8: [],
    }
