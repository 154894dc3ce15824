"""Line-first quality rules: judge each line, drop the lines that fail, then judge the document
by how much text it lost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.textarrays import (
    hash_spans,
    mix,
    repeated,
    slices,
    sums_by_text,
    text_bytes,
    text_column,
    tidy,
    word_spans,
    word_windows,
)

#: Phrases of web-page furniture.
BOILERPLATE = (
    r"all rights reserved|cookie (?:policy|settings|preferences)|we use cookies|accept (?:all )?cookies"
    r"|privacy policy|terms of (?:use|service)|sign up for our newsletter|subscribe to our newsletter"
    r"|enable javascript|javascript is disabled|click here to|skip to (?:main )?content|back to top"
    r"|share (?:this )?on (?:facebook|twitter)|lorem ipsum"
)
#: A line is boilerplate when such phrases hold at least this share of its characters. Prose that
#: only mentions one stays.
BOILERPLATE_SHARE = 0.25

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bad_lines"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[list(b"|<>")] = True
#: ASCII characters other than letters, digits and white space.
_PUNCTUATION = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    max_lost: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Judge the lines and then the whole of every document.

    Returns ``document`` (a struct with the input row, whatever its columns are called),
    ``clean_text`` (the text without the lines that failed; null stays null), the counts

    - ``n_words`` (runs without white space), ``word_chars`` (code points in them), ``n_symbols``
      (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
      ``n_repeat_words`` (words in five-word windows that occur twice or more in the text),
      ``n_bad_lines`` (lines removed),

    and ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    the words in repeated windows) and ``kept``. A line fails as navigation (at least three
    separators ``|<>``, one to three words or fewer), as punctuation (over 40 % of its characters) or as
    boilerplate (a quarter or more of its characters in phrases of :data:`BOILERPLATE`). A document is kept unless ``base_failed`` or its removed
    lines hold more than ``max_lost`` of its word characters. Null and empty texts have no words
    and are not kept. Each document is judged alone, so nothing is shuffled.
    """
    schema = T.StructType(
        [T.StructField("document", docs.select(F.struct("*").alias("d")).schema[0].dataType)]
        + [T.StructField("clean_text", T.StringType())]
        + [T.StructField(name, T.LongType()) for name in MEASURES]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = text_column(batch, ["document", text])
            for start, stop in slices(column):
                clean, counts, lost = _measure(column[start:stop])
                words = counts["n_words"]
                failed = (words < min_words) | (
                    100 * counts["n_repeat_words"] > max_repeat_percent * words
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document")[start:stop], clean]
                    + [pa.array(counts[name], pa.int64()) for name in MEASURES]
                    + [pa.array(failed), pa.array(~failed & (lost <= max_lost))],
                    names=schema.names,
                )

    return docs.select(F.struct("*").alias("document")).mapInArrow(tidy(judge), schema)


def _measure(column: pa.Array) -> tuple[pa.Array, dict[str, np.ndarray], np.ndarray]:
    """Texts without their bad lines, the counts per text, and the share of characters lost."""
    data, offsets = text_bytes(column)
    n = len(column)
    starts, ends = word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    words = hash_spans(data, starts, ends)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    word_char = (np.cumsum(in_word[:-1]) > 0) & (data & 0xC0 != 0x80)

    # Words covered by a five-word window that occurs at least twice in its text.
    first, text_of = word_windows(words, word_offsets, 5)
    windows = hash_spans(words, first, first + 5)
    more, _ = repeated(mix(windows + text_of.astype(np.uint64)))
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, first[more], 1)
    np.add.at(cover, first[more] + 5, -1)
    covered = np.cumsum(cover[:-1]) > 0

    # Lines: every text has one more line than line feeds.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    line_text = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)
    line_bounds = np.append(line_starts, len(data))
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    filled = line_words > 0
    lines = hash_spans(data, line_starts[filled], line_ends[filled])
    _, again = repeated(mix(lines + line_text[filled].astype(np.uint64)))

    chars = sums_by_text(word_char, line_bounds)
    separators = sums_by_text(_SEPARATOR[data], line_bounds)
    bad = filled & (
        ((separators >= 3) & (4 * separators >= line_words))
        | (sums_by_text(_PUNCTUATION[data], line_bounds) > 0.4 * chars)
        | _boilerplate(data, line_bounds)
    )
    lost = np.bincount(line_text, weights=chars * bad, minlength=n)
    total = sums_by_text(word_char, offsets)
    counts = {
        "n_words": np.diff(word_offsets),
        "word_chars": total,
        "n_symbols": sums_by_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[filled][again], minlength=n),
        "n_repeat_words": sums_by_text(covered, word_offsets),
        "n_bad_lines": np.bincount(line_text[bad], minlength=n),
    }
    return _without(column, data, offsets, line_bounds, bad), counts, lost / np.maximum(total, 1)


def _boilerplate(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which lines consist of phrases of :data:`BOILERPLATE` for :data:`BOILERPLATE_SHARE` or more."""
    lines = pa.Array.from_buffers(
        pa.large_utf8(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )
    result = pc.match_substring_regex(lines, BOILERPLATE, ignore_case=True).to_numpy(zero_copy_only=False).copy()
    holding = lines.filter(pa.array(result))
    others = pc.replace_substring_regex(holding, f"(?i:{BOILERPLATE})", "")
    size, rest = (
        pc.utf8_length(pc.replace_substring_regex(x, r"[ \t-\r]+", "")).to_numpy(zero_copy_only=False)
        for x in (holding, others)
    )
    result[result] = size - rest >= BOILERPLATE_SHARE * size
    return result


def _without(
    column: pa.Array, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, bad: np.ndarray
) -> pa.Array:
    """The texts without their bad lines (each with its line feed)."""
    if not bad.any():
        return column.cast(pa.string())
    keep = np.repeat(~bad, np.diff(bounds))
    new = np.zeros(len(offsets), dtype=np.int64)
    np.cumsum(sums_by_text(keep, offsets), out=new[1:])
    texts = pa.Array.from_buffers(
        pa.large_utf8(), len(column), [None, pa.py_buffer(new), pa.py_buffer(data[keep])]
    )
    return pc.if_else(pc.is_null(column), None, texts).cast(pa.string())
