"""Remove each run of three lines that has occurred before, anywhere in the corpus.

Every three consecutive lines form a window. Windows are compared by hash, so only hashes and
positions are shuffled to find the repeated ones, and then only the texts that have any. Only built-in
functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    col,
    collect_set,
    count,
    flatten,
    get,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filedocket.llm.documents import (
    ROW_KEY,
    bind_once,
    releasing_shuffles,
    row_key,
    split_by_findings,
)
from filedocket.llm.texts import WHITE_SPACE, text_or_empty
from filedocket.operators.keyed import lookup, union_by_name
from filedocket.session import materialize

WINDOW_LINES = 3


def find_repeated_lines(
    docs: DataFrame, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the ``ROW_KEY`` of each document that repeats a window, and the ``cuts`` that would remove them.

    A cut has the ``first`` and ``last`` of some consecutive lines, counted from 0. Windows that overlap
    or touch are merged into one cut.
    """
    if window_lines < 1:
        raise ValueError(f"a window needs at least one line, got {window_lines}")
    windows = materialize(_hash_line_windows(docs, window_lines))
    occurrence = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY, "first")
    repeated = (
        windows.groupBy("hash", "check")
        .agg(F.min(occurrence).alias("earliest"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        lookup(windows, repeated, ["hash", "check"], "inner")
        .filter(occurrence > col("earliest"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(struct("first", "last"))).alias("covered"))
        .select(*ROW_KEY, _merge_windows(col("covered")).alias("cuts"))
    )


def deduplicate_lines(
    docs: DataFrame, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``n_lines`` before, and ``n_removed`` of them.

    Lines end at line feeds and are compared without the ASCII white space around them. Blank lines
    do not count towards a window, but go with one that spans them. A window stays where it occurs
    first: in the document with the lowest id, null last, and there at the earliest line. Different
    texts under one id are ordered by their hash. Rows with the same id and text are one document, and
    get the same result. A text without a window, such as a null or empty one, stays as it is.
    Texts of any length are read whole. No rows give no rows, and further columns are ignored.
    """
    lengths = transform(
        ifnull("cuts", array()), lambda cut: cut["last"] - cut["first"] + 1
    )
    return _apply_line_removals(docs.select("doc_id", "text"), window_lines).select(
        "row.doc_id",
        "text",
        size(split(ifnull("row.text", lit("")), "\n")).cast("long").alias("n_lines"),
        aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        ).alias("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """The documents with the text that :func:`deduplicate_lines` leaves, and all their other columns.

    Where a text is cut, an ``n_chars`` column is brought up to date. A document that has no word left
    after its cuts is dropped; one that had none to begin with stays.
    """
    was_cut = isnotnull("cuts")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(was_cut, length).otherwise(col("row.n_chars"))
        )
    remaining = _apply_line_removals(docs, window_lines).filter(
        ~was_cut | col("text").rlike(r"\S")
    )
    return remaining.select(row.alias("row")).select("row.*")


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """One row per window: its document, its ``first`` and ``last`` line, and two independent 64-bit hashes."""

    def hashed(line: Column, place: Column) -> Column:
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias("check")
        return when(line != "", struct(place.alias("place"), *hashes))

    trimmed = transform(
        split(text_or_empty(), "\n"),
        lambda line: btrim(line, lit(WHITE_SPACE.decode())),
    )
    names = [f"line_{shift}" for shift in range(width)]
    shifted = [
        F.slice("lines", shift + 1, size("lines")).alias(name)
        for shift, name in enumerate(names)
    ]
    return (
        docs.select(
            *row_key(), array_compact(transform(trimmed, hashed)).alias("lines")
        )
        .select(*ROW_KEY, inline(arrays_zip(*shifted)))
        .filter(isnotnull(names[-1]))
        .select(
            *ROW_KEY,
            col(names[0])["place"].alias("first"),
            col(names[-1])["place"].alias("last"),
            *[
                xxhash64(*[col(name)[part] for name in names]).alias(part)
                for part in ("hash", "check")
            ],
        )
    )


def _merge_windows(covered: Column) -> Column:
    """Merge sorted windows into cuts. A window that starts later also ends later, so neighbours decide."""

    def apart(earlier: Column, later: Column) -> Column:
        return ifnull(later["first"] > earlier["last"] + 1, lit(True))

    opening = F.filter(
        covered, lambda window, place: apart(get(covered, place - 1), window)
    )
    closing = F.filter(
        covered, lambda window, place: apart(window, get(covered, place + 1))
    )
    return zip_with(
        opening,
        closing,
        lambda opens, closes: struct(
            opens["first"].alias("first"), closes["last"].alias("last")
        ),
    )


def _apply_line_removals(docs: DataFrame, window_lines: int) -> DataFrame:
    """Each packed ``row`` with its ``cuts``, if any, and the ``text`` that they leave."""

    def between_cuts(lines: Column) -> Column:
        afters = array_prepend("cuts.last", -1)
        befores = array_append("cuts.first", size(lines))
        stretches = zip_with(
            afters,
            befores,
            lambda after, before: F.slice(lines, after + 2, before - after - 1),
        )
        return array_join(flatten(stretches), "\n")

    with releasing_shuffles(docs.sparkSession):
        cuts = materialize(find_repeated_lines(docs, window_lines=window_lines))
    uncut, others = split_by_findings(docs, cuts)
    text = when(isnull("cuts"), col("row.text")).otherwise(
        bind_once(split("row.text", "\n"), between_cuts)
    )
    # A hash join spares the texts a sort.
    return union_by_name(
        [uncut, lookup(others, cuts.hint("shuffle_hash"), ROW_KEY)]
    ).withColumn("text", text)
