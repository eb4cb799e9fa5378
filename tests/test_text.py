"""Text job: tokens, counts and term frequency against DuckDB, brute force and small cases."""

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tessera.operators import text
from tessera.plans import text as text_plans
from tessera.plans import text_sql
from tessera.sources.text import read_lines
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import tables_dir

WORD = re.compile(r"[a-z]+(?:'[a-z]+)?")


def _brute_tokens(sf):
    table = pq.read_table(str(Path(tables_dir(sf)) / "corpus_lines.parquet")).to_pydict()
    out = []
    for line_id, line in zip(table["line_id"], table["text"]):
        kept = [w for w in WORD.findall(line.lower()) if len(w) >= 4]
        out += [(line_id, i + 1, w) for i, w in enumerate(kept)]
    return out


@pytest.mark.parametrize(
    "query,sql,ordered",
    [
        (text_plans.word_counts, text_sql.WORD_COUNTS_SQL, False),
        (text_plans.term_frequency, text_sql.TERM_FREQUENCY_SQL, False),
        (text_plans.top_terms, text_sql.TOP_TERMS_SQL, True),
        (text_plans.term_report, text_sql.TOP_TERMS_SQL, True),
    ],
    ids=["word_counts", "term_frequency", "top_terms", "term_report"],
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf, query, sql, ordered):
    d = tables_dir(sf)
    assert_same_rows(spark_rows(query(spark, d)), duckdb_rows(d, sql, ["corpus_lines"]), ordered=ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_corpus_tokens_match_brute_force(spark, sf):
    actual = spark_rows(text_plans.corpus_tokens(spark, tables_dir(sf)))
    assert_same_rows(actual, _brute_tokens(sf))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sketches_within_their_error(spark, sf):
    exact = Counter(w for _, _, w in _brute_tokens(sf))
    n = sum(exact.values())
    vocab = spark_rows(text_plans.approx_vocabulary_size(spark, tables_dir(sf)))
    assert vocab[0][1] == n
    assert abs(vocab[0][0] - len(exact)) <= 0.02 * len(exact)

    approx = spark_rows(text_plans.approx_top_terms(spark, tables_dir(sf)))
    assert len(approx) <= 10
    tenth = sorted(exact.values(), reverse=True)[9]
    reported = {w for w, _, _ in approx}
    for word, count, tf in approx:
        assert abs(count - exact[word]) <= 0.001 * n
        assert exact[word] >= tenth - 0.002 * n
        assert math.isclose(tf, count / n)
    for word, count in exact.items():
        if count > tenth + 0.002 * n:
            assert word in reported


def test_tokenizer_edge_cases(spark):
    # Made-up line mixing apostrophes, accents, digits and Cyrillic.
    df = spark.createDataFrame([(1, "Don't rock'n'roll café x2y dogs' it’s привет")], "line_id long, text string")
    words = [r.word for r in text.corpus_tokens(df, 1).orderBy("position").collect()]
    assert words == ["don't", "rock'n", "roll", "caf", "x", "y", "dogs", "it", "s"]


def test_small_corpus_top_terms(spark, scratch):
    path = Path(scratch) / "a.txt"
    path.write_text("Harbour fog, harbour bell; an owl.\n")
    rows = spark_rows(text.top_terms(read_lines(spark, str(path)), 3, 4))
    assert [(w, c) for w, c, _ in rows] == [("harbour", 2), ("bell", 1)]
    assert math.isclose(rows[0][2], 2 / 3) and math.isclose(rows[1][2], 1 / 3)


def test_ties_break_by_word(spark):
    df = spark.createDataFrame([("ropes tides tides kelp ropes salt",)], "text string")
    rows = spark_rows(text.top_terms(df, 2, 4))
    assert rows == [("ropes", 2, 1 / 3), ("tides", 2, 1 / 3)]


@pytest.mark.parametrize("n", [0, -1])
def test_no_rows_for_non_positive_n(spark, n):
    df = spark.createDataFrame([("apple banana",)], "text string")
    out = text.top_terms(df, n, 4)
    assert out.columns == ["word", "count", "tf"] and out.count() == 0


def test_empty_and_short_corpus_gives_no_rows(spark, scratch):
    df = spark.createDataFrame([("",), ("a an the",)], "text string")
    assert text.top_terms(df, 10, 4).count() == 0
    out = Path(scratch) / "out"
    src = Path(scratch) / "short.txt"
    src.write_text("a an the\n\n")
    result = text_plans.run_term_report(spark, str(src), output=str(out))
    assert result.count() == 0 and not out.exists()


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_term_report_writes_one_file(spark, scratch, fmt):
    src = Path(scratch) / "c.txt"
    src.write_text("apple banana banana\nbanana pear\n")
    out = Path(scratch) / f"out_{fmt}"
    text_plans.run_term_report(spark, str(src), top=2, output=str(out), fmt=fmt)
    files = [p for p in out.iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    back = spark.read.option("header", True).csv(str(out)) if fmt == "csv" else spark.read.parquet(str(out))
    assert [r[0] for r in back.collect()] == ["banana", "apple"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_keywords_match_reference_sql(spark, sf):
    d = tables_dir(sf)
    assert_same_rows(spark_rows(text_plans.document_keywords(spark, d)), duckdb_rows(d, text_sql.DOCUMENT_KEYWORDS_SQL, ["documents"]))


def test_keywords_of_small_documents(spark):
    docs = [(1, "Tree tree house\nred"), (2, "tree"), (3, None), (4, "a b"), (5, "tree")]
    got = spark_rows(text.document_keywords(spark.createDataFrame(docs, "doc_id long, text string"), 1))
    # "tree" is in all three documents that have words long enough, so it says nothing.
    assert_same_rows(got, [(1, 1, "house", 1, 1 / 3, math.log(3) / 3), (2, 1, "tree", 1, 1.0, 0.0), (5, 1, "tree", 1, 1.0, 0.0)])


def test_keywords_with_any_number_of_common_words(spark, monkeypatch):
    # Made-up documents: 40 words that all have, one that two have, one of their own.
    docs = [(i, " ".join([*(f"common{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(40)), f"pair{chr(97 + i // 2)}x", f"solo{chr(97 + i)}"])) for i in range(20)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    whole = sorted(spark_rows(text.document_keywords(table, 3)))
    assert [r[2][:4] for r in whole[:3]] == ["solo", "pair", "comm"]
    for common in (1, 40, 45):
        monkeypatch.setattr(text, "COMMON_WORDS", common)
        assert sorted(spark_rows(text.document_keywords(table, 3))) == whole
