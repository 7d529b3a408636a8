"""Stems of a word list and the tagger's accuracy, on small tables made up for the test."""

from vellum.plans import text

# Stems of the published English Snowball algorithm, before its release 3.0.
STEMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "idly": "idl", "Gently": "gentl", "only": "onli", "news": "news", "howe": "howe",
    "inning": "inning", "herring": "herring", "succeed": "succeed", "GENEROUSLY": "generous", "communities": "communiti", "arsenal": "arsenal",
    "dog's": "dog", "by": "by",
}


def test_snowball_word_list(spark, tmp_path):
    words = [*STEMS.items(), ("skis", "ski"), (None, None)]
    spark.createDataFrame([(i, w) for i, (w, _) in enumerate(words)], "word_id long, word string").write.parquet(f"{tmp_path}/word_forms.parquet")
    found = {r.word_id: (r.word, r.stem) for r in text.snowball_exceptions_coverage_query(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(words))
