"""Counts that describe the form of whole texts."""

from __future__ import annotations

import numpy as np

from marketlens.llm.words import SPACE, Texts, windows

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NO_LINE_END = np.zeros(256, bool)
_NO_LINE_END[10] = True
_UPPER = np.array([65 <= i <= 90 for i in range(256)])
_LETTER = np.array([i >= 192 or chr(i).isalpha() and i < 128 for i in range(256)])
_DIGIT = np.array([48 <= i <= 57 for i in range(256)])
_MARK = np.array([i < 128 and chr(i).isprintable() and not chr(i).isalnum() and i != 32 for i in range(256)])
_REPEAT_WINDOW = 5


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _again(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs earlier in its text, and whether it occurs anywhere else in it."""
    order = np.lexsort((values, text))  # stable: equal values stay in order
    same = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    earlier, other = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_lines (with a word),
    n_dup_lines (equal to an earlier line of the text), n_repeat_words (words in five-word windows that the text
    holds twice or more), n_adjacent (words equal to the one before), n_upper, n_letters, n_digits, n_marks.
    """
    data, offsets = texts.data, texts.offsets
    start, end, bounds = texts.word_bounds()
    words = texts.hashes(start, end)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), n_words)

    line_start, line_end, line_bounds = texts.word_bounds(_NO_LINE_END)
    first = np.searchsorted(start, line_start)
    full = np.flatnonzero((first < len(start)) & (np.append(start, len(data))[first] < line_end))
    of = np.searchsorted(line_bounds, full, "right") - 1
    repeated = _again(texts.hashes(line_start[full], line_end[full]), of)[0]

    runs, at = windows(words, bounds, _REPEAT_WINDOW)
    where = np.repeat(np.arange(len(texts)), np.diff(at))
    begin = np.arange(len(runs)) - at[where] + bounds[where]
    twice = begin[_again(runs, where)[1]]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + _REPEAT_WINDOW, -1)

    adjacent = np.zeros(len(words), bool)
    adjacent[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    points = (data & 0xC0) != 0x80
    return {
        "n_words": n_words,
        "word_chars": _per_text(points & ~SPACE[data], offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_lines": np.bincount(of, minlength=len(texts)),
        "n_dup_lines": np.bincount(of[repeated], minlength=len(texts)),
        "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, bounds),
        "n_adjacent": _per_text(adjacent, bounds),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_letters": _per_text(_LETTER[data], offsets),
        "n_digits": _per_text(_DIGIT[data], offsets),
        "n_marks": _per_text(_MARK[data], offsets),
    }
