"""Review split and sampling jobs stated in SQL (DuckDB dialect), used as test oracles."""

LABELLED_REVIEW_SPLITS_SQL = """
SELECT review_id, text, label,
       CASE WHEN split = 'train' AND substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 1) IN ('d', 'e', 'f')
            THEN 'validation' ELSE split END AS split
FROM reviews
WHERE label IS NOT NULL AND split <> 'unsup'
"""

SEEDED_SAMPLE_SQL = f"""
WITH s AS ({LABELLED_REVIEW_SPLITS_SQL})
SELECT review_id, split, label FROM (
  SELECT review_id, split, label,
         row_number() OVER (PARTITION BY split ORDER BY md5('42:' || CAST(review_id AS VARCHAR)), review_id) AS rn
  FROM s WHERE split IN ('train', 'test')) t
WHERE (split = 'train' AND rn <= 2000) OR (split = 'test' AND rn <= 500)
"""

LABEL_BALANCE_SQL = f"""
WITH s AS ({LABELLED_REVIEW_SPLITS_SQL})
SELECT split, label, count(*) AS rows FROM s GROUP BY split, label
"""
