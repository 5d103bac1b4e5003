"""Deduplicate sequences of lines across the corpus, such as menus, footers and copied articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from boxclock.llm.documents import (
    DOCUMENT_KEY,
    index_range,
    select_key_and_text,
    bind_once,
    unpack_rows,
    join_document_results,
)
from boxclock.llm.joins import filter_duplicate_keys

_TRIM_CHARS = " \t\r\v\f"


def find_duplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return ``removed_lines``, as sorted 0-based line numbers, for each document that `dedup_lines` changes.

    Only 128-bit window hashes are shuffled. Partial aggregation finds each first occurrence, so a
    hot key, such as a footer on every page, costs no more than any other window.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    windows = select_key_and_text(docs).select(
        *DOCUMENT_KEY, inline(_hash_line_windows(split("text", "\n"), window_size))
    )
    position = struct(*DOCUMENT_KEY, "first_line")
    duplicates = filter_duplicate_keys(
        windows, ["hash", "second_hash"], F.min(position).alias("first_place")
    )
    covered_lines = flatten(collect_set(sequence("first_line", "last_line")))
    later_occurrences = duplicates.filter(position > col("first_place"))
    return later_occurrences.groupBy(*DOCUMENT_KEY).agg(
        sort_array(array_distinct(covered_lines)).alias("removed_lines")
    )


def dedup_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line covered by a repeat occurrence of ``window_size`` consecutive lines.

    Occurrences are ordered by ``doc_id``, then by position, so duplicates within a document are also removed.
    Lines are compared after trimming whitespace. Blank lines do not count towards a window,
    and are dropped only if they fall inside a removed one.

    Every input row is returned with the deduplicated ``text`` and ``removed_lines``, which overwrites any
    column of that name. Null texts and texts shorter than one window are unchanged; a text with all its
    lines removed becomes empty. Duplicate rows count as one document and get the same result.
    """
    joined_df = join_document_results(docs, find_duplicate_lines(docs, window_size))
    text = col("row.text")
    removed_lines = col("removed_lines")

    def drop_removed_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), removed_lines),
            lambda line_number: lines[line_number],
        )

    return unpack_rows(
        joined_df,
        text=when(isnull(removed_lines), text).otherwise(
            array_join(bind_once(split(text, "\n"), drop_removed_lines), "\n")
        ),
        removed_lines=coalesce(removed_lines, array()),
    )


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return two hashes and the first and last line numbers for each sliding window of ``window_size`` non-blank lines."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(_TRIM_CHARS)).alias("content"), line_number.alias("number")
        )

    def hash_window(non_blank_lines: Column, start: Column) -> Column:
        contents = [
            non_blank_lines[start + offset]["content"] for offset in range(window_size)
        ]
        return struct(
            xxhash64(*contents).alias("hash"),
            xxhash64(lit(1), *contents).alias("second_hash"),
            non_blank_lines[start]["number"].alias("first_line"),
            non_blank_lines[start + window_size - 1]["number"].alias("last_line"),
        )

    return bind_once(
        F.filter(
            transform(lines, build_line_struct), lambda line: line["content"] != ""
        ),
        lambda non_blank_lines: transform(
            index_range(size(non_blank_lines) - window_size + 1),
            lambda start: hash_window(non_blank_lines, start),
        ),
    )
