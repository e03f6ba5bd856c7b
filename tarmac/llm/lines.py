"""Removing lines that repeat an earlier line up to a few edits, with built-in functions only.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A *variant* of a line has a
gap mark where a character was deleted, or where another line may have lost one. Two lines are
within ``k`` edits exactly if they share a variant with ``k`` gaps. All lines of a variant are
therefore close to each other, and each is verified against the earliest only, never pair by pair.

Nearly all variants of long lines match nothing. With one edit they need not be made: such lines
agree outside the block that holds the edit. So each line is narrowed down to *cores*, blocks whose
*context*, the text around them, occurs in another line too, and only cores are varied.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    isnull,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tarmac.llm.support.frames import (
    stash_columns,
    corpus_position,
    digest,
    alias_columns,
    restore_columns,
    stored,
)
from tarmac.llm.support.words import WORD_PATTERN
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import union_all
from tarmac.runtime.scratch import new_scratch_folder, scope

# No line holds a line break, so it also serves as the gap mark.
LINE_BREAK = "\n"
BLOCKS_PER_CORE = 8
MAX_VARIANT_CORE_LENGTH = 16
DOCUMENT_KEY_COLUMNS = ["place", "owner"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 20
) -> DataFrame:
    """Take repeated lines out of each ``text``, and add ``n_lines`` and ``n_removed``.

    Lines end at ``\\n``. One goes if an earlier line is equal to it, or is within ``max_edits``
    insertions, deletions or substitutions of characters while both have at least
    ``min_fuzzy_length`` characters. Earlier means a smaller ``doc_id``, or the same document and
    a smaller line number, and is judged on the input. Blank lines always stay. The work is linear
    in the text for one edit; for ``k`` edits it grows with the ``k``-th power of line length.

    A null text stays null and has no lines. Null ids come last, and different texts under one id
    go by their hash. Rows equal in id and text are one document and get the same result. Other
    columns stay, unless they have the name of a result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = stash_columns(docs, **corpus_position(), text="text")
    folder = new_scratch_folder(docs.sparkSession, "lines")
    with scope(docs.sparkSession):
        repeats = _find_duplicate_lines(
            rows.select(*DOCUMENT_KEY_COLUMNS, "text"), max_edits, min_fuzzy_length
        )
        removals = stored(_collect_line_numbers(repeats), folder)

    rows = lookup_join(rows, removals, DOCUMENT_KEY_COLUMNS).withColumn(
        "lines", F.split("text", LINE_BREAK)
    )
    remaining = array_except(sequence(lit(0), F.size("lines") - 1), "numbers")
    rebuilt = array_join(transform(remaining, lambda n: get("lines", n)), LINE_BREAK)
    return restore_columns(
        rows,
        docs,
        text=when(isnull("numbers"), col("text")).otherwise(rebuilt),
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        n_removed=zeroifnull(array_size("numbers")).cast("long"),
    )


def _line_position() -> Column:
    return struct(*DOCUMENT_KEY_COLUMNS, "number").alias("position")


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    numbered = lines.select("position.*")
    return numbered.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set("number").alias("numbers")
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """The ``position`` of every line that goes."""
    line = col("line")
    numbered = posexplode(F.split("text", LINE_BREAK))
    split = texts.select(*DOCUMENT_KEY_COLUMNS, numbered.alias("number", "line"))
    described = alias_columns(
        digest=digest(line), length=F.length(line), halves=_half_hashes(line)
    )
    lines = stored(
        split.filter(line.rlike(WORD_PATTERN)).select(_line_position(), *described),
        bulky=True,
    )

    copied = lines.groupBy("digest").agg(
        *alias_columns(first=F.min("position"), copies=count("*"))
    )
    lines = lookup_join(lines, copied.filter("copies > 1"), ["digest"])
    is_copy = coalesce(col("first") < col("position"), lit(False)).alias("is_copy")
    lines = stored(lines.select("position", "length", "halves", is_copy))
    exact = lines.filter("is_copy").select("position")
    if not max_edits:
        return exact

    suspects = lines.filter(~col("is_copy") & (col("length") >= min_fuzzy_length))
    if max_edits == 1:
        suspects = _filter_shared_contexts(
            suspects.select("position", explode("halves").alias("context"))
        )
    cores = _whole_lines_as_cores(texts, suspects)
    if max_edits == 1:
        cores = _narrow_to_cores(stored(cores))
    return exact.union(_find_near_duplicate_cores(cores, max_edits))


def _half_hashes(line: Column) -> Column:
    """Hashes of which lines within one edit share one, as the edit spares a half of the shorter."""
    sizes = [shiftright(F.length(line) - shorter_by, 1) for shorter_by in (0, 1)]
    halves = (half(line, size) for half in (left, right) for size in sizes)
    return array_distinct(array(*map(xxhash64, halves)))


def _filter_shared_contexts(rows: DataFrame, needed: Column | None = None) -> DataFrame:
    """The rows whose ``context`` occurs in several lines, if ``needed`` holds for one of them."""
    is_shared = F.min(xxhash64("position")) != F.max(xxhash64("position"))
    if needed is not None:
        is_shared &= bool_or(needed)
    contexts = (
        rows.groupBy("context").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return lookup_join(rows, contexts.select("context"), ["context"], "left_semi")


def _whole_lines_as_cores(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines at the wanted positions, as cores with nothing around them."""
    rows = lookup_join(
        texts, _collect_line_numbers(wanted), DOCUMENT_KEY_COLUMNS, "inner"
    )
    rows = rows.select(
        *DOCUMENT_KEY_COLUMNS, "numbers", F.split("text", LINE_BREAK).alias("lines")
    )
    rows = rows.withColumn("number", explode("numbers"))
    return rows.select(
        _line_position(),
        *alias_columns(context=lit(0), core=get("lines", col("number")))
    )


def _narrow_to_cores(lines: DataFrame) -> DataFrame:
    """Short cores such that lines within one edit have cores within one edit in equal contexts.

    Blocks are measured on the ``span`` of the shorter line of a pair, the block of the longer one
    taking the extra character. Each line enters twice, as the shorter and as the longer.
    """
    core = col("core")
    span = col("span")
    block = col("block")
    longest = lines.agg(F.max(F.length(core))).first()[0] or 0
    spans = array(F.length(core), F.length(core) - 1).cast("array<long>")
    cores = lines.withColumn("span", explode(spans))
    finished = []
    while longest > MAX_VARIANT_CORE_LENGTH:
        finished.append(cores.filter(span <= MAX_VARIANT_CORE_LENGTH))
        start, stop = (
            floor(span * edge / BLOCKS_PER_CORE) for edge in (block, block + 1)
        )
        extra = col("extra")
        around = left(core, start), substr(core, stop + extra + 1)
        blocks = (
            cores.filter(span > MAX_VARIANT_CORE_LENGTH)
            .withColumn("extra", F.length(core) - span)
            .withColumn("block", explode(lit(list(range(BLOCKS_PER_CORE)))))
            .select(
                "position",
                "extra",
                xxhash64("context", span, block, *around).alias("context"),
                substr(core, start + 1, stop - start + extra).alias("core"),
                (stop - start).alias("span"),
            )
        )
        cores = stored(_filter_shared_contexts(blocks, needed=extra == 0).drop("extra"))
        longest = ceil(longest / BLOCKS_PER_CORE)
    return union_all([*finished, cores])


def _find_near_duplicate_cores(cores: DataFrame, max_edits: int) -> DataFrame:
    """The positions of the cores that are within the bound of an earlier one in their context."""
    variants = cores.select("position", "context", "core", col("core").alias("variant"))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "variant", explode(_expand_gap_variants(col("variant")))
        )
    keyed = variants.select(
        xxhash64("context", "variant").alias("key"), "position", "core"
    )

    measures = alias_columns(
        earliest=F.min(struct("position", "core")), members=count("*")
    )
    groups = keyed.groupBy("key").agg(*measures).filter("members > 1")
    is_later = col("earliest.position") < col("position")
    is_close = levenshtein("core", "earliest.core", max_edits) >= 0
    return (
        lookup_join(keyed, groups, ["key"], "inner")
        .filter(is_later & is_close)
        .select("position")
    )


def _expand_gap_variants(variant: Column) -> Column:
    """All ways to put one more gap after the last: between characters, or in place of one."""
    length = F.length(variant)
    first = length - F.length(substring_index(variant, LINE_BREAK, -1))

    def gaps(place: Column) -> Column:
        before = concat(left(variant, place), lit(LINE_BREAK))
        return array(
            *(concat(before, substr(variant, place + skip)) for skip in (1, 2))
        )

    return array_distinct(flatten(transform(sequence(first, length), gaps)))
