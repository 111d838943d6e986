"""Line deduplication by overlapping three-line windows.

Every three consecutive lines with text are hashed. Of windows that occur
more than once anywhere, the first occurrence (smallest doc_id, then
position) stays; the lines that later ones cover are removed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.joins import id_filter, join_with_hot_keys, may_hold
from visitlens.llm.tables import documents, saved

WINDOW_LINES = 3
# More than any text has lines: a document's id and a place in its text make one number.
_PLACES = 1 << 32


def window_positions(docs: DataFrame) -> DataFrame:
    """``a, b, doc_id, nth, start, end`` of each window: two hashes of its text and where it stands.

    ``nth`` numbers the lines that have text; start and end number all lines,
    from 0. Lines count without white space at their ends. Blank lines are
    skipped: they neither break a window nor fill it.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    bare = lambda line: F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))
    trimmed = F.transform(lines, lambda line, i: F.struct(bare(line).alias("line"), i.alias("at")))
    # Two independent hashes: 64 bits alone would make different windows meet in very large collections.
    hashed = F.transform(
        F.filter(trimmed, lambda x: x["line"] != ""),
        lambda x: F.struct(F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit(7), x["line"]).alias("b"), x["at"].alias("at")),
    )
    held = docs.select("doc_id", F.inline(F.array(F.struct(hashed.alias("lines")))))
    held = held.where(F.size("lines") >= WINDOW_LINES)
    first = F.slice("lines", 1, F.size("lines") - (WINDOW_LINES - 1))
    line = lambda i, k: F.get("lines", i + k)
    windows = F.transform(
        first,
        lambda x, i: F.struct(
            F.xxhash64(*[line(i, k)["a"] for k in range(WINDOW_LINES)]).alias("a"),
            F.xxhash64(*[line(i, k)["b"] for k in range(WINDOW_LINES)]).alias("b"),
            i.alias("nth"),
            x["at"].alias("start"),
            line(i, WINDOW_LINES - 1)["at"].alias("end"),
        ),
    )
    return held.select("doc_id", F.inline(windows)).select("a", "b", "doc_id", "nth", "start", "end")


def repeated_lines(windows: DataFrame) -> DataFrame:
    """``doc_id, lines``: the line numbers that later occurrences of repeated windows cover, where there are any.

    Lines of a window's first occurrence are never among them. An occurrence
    that overlaps the first one of the same window is no repeat of its own.
    """
    # One number, so that the smallest place is found without sorting.
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(_PLACES) + F.col("nth")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    occurrences = join_with_hot_keys(windows, saved(repeated, "repeated-windows"), ["a", "b"], windows.count())
    occurrences = occurrences.select("doc_id", F.sequence("start", "end").alias("lines"), (place - F.col("first")).alias("after"))
    of = lambda condition: F.array_distinct(F.flatten(F.collect_list(F.when(condition, F.col("lines")))))
    covered = occurrences.groupBy("doc_id").agg(
        of(F.col("after") >= WINDOW_LINES).alias("later"), of(F.col("after") == 0).alias("first")
    )
    return covered.select("doc_id", F.array_except("later", "first").alias("lines")).where(F.size("lines") > 0)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated windows cut out of ``text``, plus ``removed_lines`` (bigint).

    A document keeps its row even if no line is left; its text is then empty.
    Null and empty texts, and those with fewer than three lines, stay as they
    are. doc_id must be unique and not null: rows that share one would be cut
    alike. Other columns stay unchanged; one that is named removed_lines
    already is replaced.

    Texts without such lines never leave their task, as long as a filter of
    bounded size can tell them from the others.
    """
    covered = saved(repeated_lines(saved(window_positions(docs), "line-windows")), "covered-lines")
    suspects = saved(id_filter(covered, "doc_id"), "cut-documents")
    # Columns are named through their table, as other columns of docs may have any name.
    kept = [c for c in docs.columns if c != "removed_lines"]
    whole = may_hold(docs, suspects, "doc_id", False).select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("bigint").alias("removed_lines"))
    mixed = may_hold(docs, suspects, "doc_id", True)
    marked, original = covered["lines"], mixed["text"]
    lines = F.split(original, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), marked)
    text = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    columns = [F.when(marked.isNull(), original).otherwise(text).alias("text") if c == "text" else mixed[f"`{c}`"] for c in kept]
    removed = F.coalesce(F.size(marked), F.lit(0)).cast("bigint").alias("removed_lines")
    return whole.union(mixed.join(covered, mixed["doc_id"] == covered["doc_id"], "left").select(*columns, removed))


def run_documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later occurrences of repeated three-line windows removed."""
    return without_repeated_lines(documents(spark, tables_dir))
