"""Fill-in-the-middle texts against a plain-Python version, and the way back to the text."""

import hashlib
import random

import pytest

from tessera.llm.fill_middle import document_fill_in_middle, fill_in_middle, restored
from tests.compare import spark_rows
from tests.conftest import tables_dir


def model(key, text, unit="character", cut=90, suffix_first=20):
    """(units, form, prefix units, middle units, output) of one text."""
    text = text or ""
    units = list(text) if unit == "character" else text.splitlines(keepends=True)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or c % 100 >= cut:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if d % 100 < suffix_first:
        return len(units), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def made(spark, rows, **options):
    # A column named like a result is replaced; others stay.
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "'old' as output", "id as form_id")
    out = fill_in_middle(df, "id", "text", **options)
    assert out.columns == ["id", "text", "form_id", "units", "form", "prefix_units", "middle_units", "output"]
    return out


ODD = ["", None, "a", "é", "𝔘𝔫", "two\nlines\n", "\n\n", "ends <P", "a <M> inside", "<<S><", "x" * 70_000 + "ü", "a\x00b", "<S"]


@pytest.mark.parametrize("options", [{}, {"unit": "line"}, {"cut_percent": 100, "suffix_first_percent": 50}])
def test_equals_the_plain_version(spark, options):
    rows = [(i, text) for i in range(40) for text in ODD] + [(None, "no id"), (3, "a"), (3, "a")]
    names = {"unit": "unit", "cut_percent": "cut", "suffix_first_percent": "suffix_first"}
    expected = [model(*row, **{names[k]: v for k, v in options.items()}) for row in rows]
    out = made(spark, rows, **options)
    got = spark_rows(out.select("units", "form", "prefix_units", "middle_units", "output", restored("form", "output")))
    assert sorted(map(str, got)) == sorted(str((*e, row[1] or "")) for e, row in zip(expected, rows))


def test_every_text_comes_back(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab<>PSM\n é€𝔘", k=draw.randrange(14))) for _ in range(3_000)]
    out = made(spark, list(enumerate(texts)), cut_percent=100)
    assert dict(spark_rows(out.select("id", restored("form", "output")))) == dict(enumerate(texts))


def test_an_empty_table_and_an_unknown_unit(spark):
    assert made(spark, []).count() == 0
    with pytest.raises(ValueError):
        made(spark, [], unit="page")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_documents(spark, sf):
    docs = spark.read.parquet(f"{tables_dir(sf)}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for key, text in docs.select("doc_id", "text").collect():
        *cut, output = model(key, text)
        expected.append((key, *cut, digest(output), digest(text or "")))
    assert sorted(spark_rows(document_fill_in_middle(spark, tables_dir(sf)))) == sorted(expected)
