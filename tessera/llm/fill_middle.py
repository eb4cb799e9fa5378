"""Fill-in-the-middle training texts, made column by column with Arrow's compute functions.

A text is cut at two random places into prefix, middle and suffix, and the pieces are put
in an order that makes a model write the middle last. Whole batches are worked on at once:
the texts become lists of units, the lists are flattened next to their parent's number,
each unit gets its place in its text and from that its role, and the units of one role
are gathered into lists again and joined. Nothing is shuffled.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import bound_batches, text_slices
from tessera.sources.tables import read_table

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of the texts that are cut, and percent of those that start with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
UNITS = ("character", "line")
RESULT = pa.struct(
    [
        ("units", pa.int64()),
        ("form", pa.string()),
        ("prefix_units", pa.int64()),
        ("middle_units", pa.int64()),
        ("output", pa.string()),
    ]
)


def _int64(values) -> pa.Array:
    return pc.cast(values, pa.int64())


def unit_lists(texts: pa.Array, unit: str) -> pa.Array:
    """Each text as a list of its units: code points, or lines with their line break."""
    size = pc.binary_length(texts)
    ends = _int64(pc.cumulative_sum(_int64(size)))
    data = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_buffer()
    octets = pa.Array.from_buffers(pa.uint8(), data.size, [None, data])
    if unit == "line":
        # A unit starts after each line break, and every text starts a unit of its own.
        breaks = pc.add(_int64(pc.indices_nonzero(pc.equal(octets, ord("\n")))), 1)
        starts = pc.unique(pa.concat_arrays([breaks, pc.subtract(ends, _int64(size))]))
        starts = starts.filter(pc.less(starts, data.size))
        starts = starts.take(pc.array_sort_indices(starts))
    else:
        # Bytes 10xxxxxx continue a code point.
        starts = _int64(pc.indices_nonzero(pc.not_equal(pc.bit_wise_and(octets, pa.scalar(0xC0, pa.uint8())), 0x80)))
    borders = pa.concat_arrays([pc.cast(starts, pa.int32()), pa.array([data.size], pa.int32())])
    units = pa.StringArray.from_buffers(len(starts), borders.buffers()[1], data)
    # The number of units that start before a text's end is where its list ends.
    upto = pa.array(starts.to_numpy().searchsorted(ends.to_numpy()), pa.int32())
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), upto]), units)


def _joined(units: pa.Array, role: pa.Array, counts: pa.Array) -> pa.Array:
    """The units marked in ``role``, joined to one string per text; ``counts`` says how many each text has."""
    ends = pc.cast(pc.cumulative_sum(counts), pa.int32())
    lists = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), units.filter(role))
    return pc.binary_join(lists, "")


def _remainder(values: pa.Array, by) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def rearranged(texts: pa.Array, draws: list[pa.Array], unit: str, cut_percent: int, suffix_first_percent: int) -> pa.Array:
    """``RESULT`` rows for the texts; ``draws`` are four columns of random non-negative integers."""
    texts = pc.fill_null(texts, "")
    lists = unit_lists(texts, unit)
    total = _int64(pc.list_value_length(lists))
    one, two = (_remainder(draw, pc.add(total, 1)) for draw in draws[:2])
    low, high = pc.min_element_wise(one, two), pc.max_element_wise(one, two)

    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    before = pc.subtract(pc.cumulative_sum(total), total)
    ordinal = pc.subtract(pa.arange(0, len(units)), before.take(parent))
    first, last = pc.less(ordinal, low.take(parent)), pc.greater_equal(ordinal, high.take(parent))
    prefix = _joined(units, first, low)
    middle = _joined(units, pc.invert(pc.or_(first, last)), pc.subtract(high, low))
    suffix = _joined(units, last, pc.subtract(total, high))

    marked = pc.or_(pc.or_(pc.match_substring(texts, PREFIX), pc.match_substring(texts, SUFFIX)), pc.match_substring(texts, MIDDLE))
    plain = pc.or_(pc.or_(pc.equal(total, 0), marked), pc.greater_equal(_remainder(draws[2], 100), cut_percent))
    suffix_first = pc.less(_remainder(draws[3], 100), suffix_first_percent)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays(
        [
            total,
            pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
            pc.if_else(plain, none, low),
            pc.if_else(plain, none, pc.subtract(high, low)),
            pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
        ],
        fields=list(RESULT),
    )


def seeded_draws(id_col: str, seed: int) -> list[Column]:
    """Four random 32-bit numbers per row, from the SHA-256 of ``seed:id``; the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    df: DataFrame,
    id_col: str,
    text_col: str,
    *,
    seed: int = 1,
    unit: str = "character",
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``df`` with the columns of ``RESULT``: the rearranged text ``output`` and how it was cut.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text left as it is: an empty or NULL one (``output`` is then empty), one
    that holds a mark already, and the share that isn't to be cut. Where it is plain, the
    piece lengths are NULL. ``unit`` ``line`` cuts between lines only. Rows with equal ids
    are cut at places drawn from the same numbers; a NULL id counts as empty. Columns of
    ``df`` named like new ones are replaced.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {UNITS}")
    bound_batches(df.sparkSession)

    @F.arrow_udf("struct<units: bigint, form: string, prefix_units: bigint, middle_units: bigint, output: string>")
    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        parts, low = [pa.array([], RESULT)], 0
        for part in text_slices(texts, 1 << 19):
            draws = [x.slice(low, len(part)) for x in (a, b, c, d)]
            parts.append(rearranged(part, draws, unit, cut_percent, suffix_first_percent))
            low += len(part)
        return pa.concat_arrays(parts)

    names = [field.name for field in RESULT]
    kept = [c for c in df.columns if c not in names]
    rows = df.select(F.struct(*kept).alias("_row"), rearrange(F.col(text_col), *seeded_draws(id_col, seed)).alias("_made"))
    return rows.select(*(F.col("_row").getField(c).alias(c) for c in kept), *(F.col("_made").getField(c).alias(c) for c in names))


def restored(form: Column | str, output: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, from its ``form`` and ``output`` alone."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    # Each mark stands once, as texts that hold one are left plain.
    after_suffix, after_prefix = F.substring_index(output, SUFFIX, -1), F.substring_index(output, PREFIX, -1)
    prefix_first = F.concat(
        F.substr(F.substring_index(output, SUFFIX, 1), F.lit(len(PREFIX) + 1)),
        F.substring_index(after_suffix, MIDDLE, -1),
        F.substring_index(after_suffix, MIDDLE, 1),
    )
    suffix_first = F.concat(
        F.substring_index(after_prefix, MIDDLE, 1),
        F.substring_index(after_prefix, MIDDLE, -1),
        F.substr(F.substring_index(output, PREFIX, 1), F.lit(len(SUFFIX) + 1)),
    )
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with checksums of the made text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("form", "output"), 256).alias("restored_sha256"),
    )
