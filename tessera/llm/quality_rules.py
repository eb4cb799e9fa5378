"""Quality rules kept as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger stores what was measured and, in one
integer, which rules the document fails; a policy is a set of rules, so that judging by a
new policy, comparing two or dropping a rule takes bit operations on the ledger and never
reads a text again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import bound_batches
from tessera.sources.tables import read_table

# Words in a run that counts as repeated when the text holds it twice.
RUN = 5
WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())

MEASURES = ["n_words", "word_chars", "letters", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters"]

# Each rule is true for a text that fails it. Its place here is its bit in the ledger: add new
# rules at the end and leave the others where they are. None depends on the language.
RULES = {
    "few_words": "n_words < 10",
    "repeated_runs": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "exclamations": "5 * n_exclamations > n_words",
    "few_letters": "2 * letters < word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "stutters": "5 * n_stutters > n_words",
}

# A policy never changes once it has been used; a new set of rules is a new version.
POLICIES = {
    "base": ["few_words", "repeated_runs"],
    "v1": ["few_words", "repeated_runs", "symbols", "repeated_lines"],
    "v2": list(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """How many of the words lie in a run of ``RUN`` words that occurs twice or more."""
    if len(words) <= RUN:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    runs, span = ids, len(known)
    for place in range(1, RUN):
        if span * len(known) >= 2**63:
            # Number the runs anew, so that their codes keep fitting.
            runs = np.unique(runs, return_inverse=True)[1]
            span = len(runs)
        runs, span = runs[:-1] * len(known) + ids[place:], span * len(known)
    _, run, count = np.unique(runs, return_inverse=True, return_counts=True)
    twice, inside = count[run] > 1, np.zeros(len(words), dtype=bool)
    for place in range(RUN):
        inside[place : place + len(twice)] |= twice
    return int(inside.sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text; words end at ASCII white space only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        len(text.translate(None, NO_LETTERS + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        text.count(b"!"),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def _measured(texts: pa.Array) -> pa.Array:
    values = np.array([text_measures(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], dtype=np.int64)
    columns = values.reshape(-1, len(MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=MEASURES)


def rule_mask(names: list[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(name) for name in set(names))


def rule_ledger(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` without its text, with the ``MEASURES`` and ``failed``, the bits of the rules a text fails.

    A NULL text counts as empty and so fails ``few_words``. Every row gets its own entry,
    repeated ones too. Columns of ``df`` named like new ones are replaced.
    """
    bound_batches(df.sparkSession)
    kept = [c for c in df.columns if c not in (text_col, "failed", *MEASURES)]
    measured = F.arrow_udf(_measured, f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>")
    rows = df.select(F.struct(F.lit(0), *kept).alias("_row"), measured(text_col).alias("_found"))
    rows = rows.select(*(F.col("_row").getField(c).alias(c) for c in kept), *(F.col("_found").getField(m).alias(m) for m in MEASURES))
    bits = (F.when(F.expr(rule), F.lit(1 << place)).otherwise(0) for place, rule in enumerate(RULES.values()))
    return rows.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("bigint"))


def passes(policy: str, failed: Column | str = "failed") -> Column:
    """Whether a ledger entry fails none of the policy's rules."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, failed, failed_alone), in rows of the ledger.

    ``failed_alone`` rows fail no other rule of the policy, so they are what dropping the
    rule would let in. Equal sets of failed rules are counted first; only those counts are
    then looked at rule by rule.
    """
    names = POLICIES[policy]
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(rule_mask(names))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(rule_mask([n])).alias("bit")) for n in names)))
    by_rule = sets.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return by_rule.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )


def document_rules(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and the policy's verdict."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "failed",
    )


def document_rule_ablation(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """How many documents each rule of the policy rejects, and how many it alone rejects."""
    return ablation(rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text"), policy)
