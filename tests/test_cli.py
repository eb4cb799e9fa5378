"""The command-line entry points, run in-process on the small tables."""

from pathlib import Path

from tessera.__main__ import main
from tests.conftest import tables_dir


def test_text_job_writes_top_terms(spark, scratch, capsys):
    out = Path(scratch) / "top"
    main(["text", "--input", f"{tables_dir('sf0.001')}/corpus_lines.parquet", "--output", str(out), "--top", "3"])
    assert "top_terms" in capsys.readouterr().out
    assert len(list(out.glob("part-*.csv"))) == 1


def test_efficiency_job_ranks(spark, scratch, capsys):
    d = tables_dir("sf0.001")
    main(["efficiency", "--players", f"{d}/player_register.parquet", "--salaries", f"{d}/player_salaries.parquet",
          "--stats", f"{d}/season_stats.parquet", "--output", scratch, "--top", "2"])
    assert "== ranking" in capsys.readouterr().out
    assert (Path(scratch) / "top_players").exists()


def test_salary_and_retail_jobs(spark, scratch, capsys):
    d = tables_dir("sf0.001")
    main(["salary", "--input", f"{d}/salary_workbook.parquet", "--table", f"{scratch}/salary"])
    main(["retail", "--input", f"{d}/invoice_lines.parquet", "--work-dir", f"{scratch}/retail", "--tasks", "ingest,analytics"])
    out = capsys.readouterr().out
    assert "== history" in out and "== top_products" in out


def test_salary_job_from_workbook_files(spark, scratch, capsys):
    from tests.test_workbook import _book

    # Made-up salary sheets: one season in each of two editions.
    shared = ["Register Value", "Player Name", "Salary in $", "Season Start", "Season End", "Team", "Full Team Name", "Ann", "Bo", "Kings"]
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFG"))

    def row(r, reg, name_idx, salary):
        return (f'<row r="{r}"><c r="A{r}"><v>{reg}</v></c><c r="B{r}" t="s"><v>{name_idx}</v></c>'
                f'<c r="C{r}"><v>{salary}</v></c><c r="D{r}"><v>1990</v></c><c r="E{r}"><v>1991</v></c>'
                f'<c r="F{r}" t="s"><v>9</v></c><c r="G{r}" t="s"><v>9</v></c></row>')

    books = Path(scratch) / "books"
    books.mkdir()
    _book(books / "salaries_edition_1.xlsx", f'<row r="1">{header}</row>' + row(2, 1, 7, 100) + row(3, 2, 8, 200), shared)
    _book(books / "salaries_edition_2.xlsx", f'<row r="1">{header}</row>' + row(2, 3, 7, 150), shared)
    main(["salary", "--input", str(books), "--workbooks", "--table", f"{scratch}/salary", "--season", "1991"])
    out = capsys.readouterr().out
    assert "== season_salaries" in out and "150" in out
