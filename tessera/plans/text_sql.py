"""Reference SQL for the text job, for DuckDB over ``corpus_lines``."""

# Lower-cased runs of ASCII letters with at most one inner apostrophe, length >= 4.
_TOKENS = """
WITH toks AS (
  SELECT line_id, unnest(regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?')) AS word
  FROM corpus_lines),
kept AS (SELECT * FROM toks WHERE length(word) >= 4),
counts AS (SELECT word, COUNT(*) AS count FROM kept GROUP BY word),
tf AS (SELECT word, count, count / (SELECT SUM(count) FROM counts) AS tf FROM counts)
"""

WORD_COUNTS_SQL = _TOKENS + "SELECT word, count FROM counts"
TERM_FREQUENCY_SQL = _TOKENS + "SELECT * FROM tf"
TOP_TERMS_SQL = _TOKENS + "SELECT * FROM tf ORDER BY tf DESC, word ASC LIMIT 10"

# Over the table documents; N is the documents with a kept token, df those with the word.
DOCUMENT_KEYWORDS_SQL = """
WITH toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?')) AS word FROM documents),
kept AS (SELECT * FROM toks WHERE length(word) >= 4),
counts AS (SELECT doc_id, word, COUNT(*) AS count FROM kept GROUP BY 1, 2),
known AS (SELECT word, COUNT(*) AS df FROM counts GROUP BY 1),
sizes AS (SELECT doc_id, COUNT(*) AS tokens FROM kept GROUP BY 1),
scored AS (
  SELECT doc_id, word, count, count / tokens AS tf,
         (count / tokens) * ln((SELECT COUNT(*) FROM sizes) / df) AS score
  FROM counts JOIN known USING (word) JOIN sizes USING (doc_id)),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INT) AS rank FROM scored)
SELECT doc_id, rank, word, count, tf, score FROM ranked WHERE rank <= 10
"""
