"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

import sys
import unicodedata
from functools import cache

import numpy as np

LOWER, UPPER, DIGIT, SPACE, STOP, MARK, SYMBOL = KINDS = range(7)
# Sentence and clause delimiters, and punctuation that can end a line of prose, respectively.
STOP_PUNCTUATION = ".,;:、。，"
TERMINAL_PUNCTUATION = tuple(".!?\"'”’»。")
# Worst-window features catch localized noise that averaging over a long text would hide.
WINDOW_CHARS = 256
WINDOW_WORDS = 48

FEATURE_NAMES = (
    "chars",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "stop_share",
    "other_punctuation_share",
    "symbol_share",
    "worst_window_noise_share",
    "noisy_window_share",
    "mean_word_length",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "worst_window_stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def extract_features(text: str) -> list[float]:
    """Return the text's feature values in ``FEATURE_NAMES`` order, or zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    return [
        *_character_features(text),
        *_word_features(words),
        *_line_features(text, len(words)),
    ]


def _character_features(text: str) -> list[float]:
    char_classes = _character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    noise = _window_means(
        (char_classes == UPPER) | (char_classes >= MARK), WINDOW_CHARS
    )
    class_shares = np.bincount(char_classes, minlength=len(KINDS)) / len(text)
    return [
        len(text),
        *class_shares,
        noise.max(),
        np.count_nonzero(noise > 0.08) / len(noise),
    ]


def _word_features(words: list[str]) -> list[float]:
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    sorted_hashes = np.sort(hashes)
    run_offsets = np.flatnonzero(
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
    )
    adjacent_repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    trigrams = np.sort((hashes[:-2] * 31 + hashes[1:-1]) * 31 + hashes[2:])
    return [
        len("".join(words)) / len(words),
        (len(run_offsets) - 1) / len(words),
        (run_offsets[1:] - run_offsets[:-1]).max() / len(words),
        np.count_nonzero(adjacent_repeats) / len(words),
        _window_means(adjacent_repeats, WINDOW_WORDS).max(),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(words),
    ]


def _line_features(text: str, num_words: int) -> list[float]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    num_terminated = sum(line.endswith(TERMINAL_PUNCTUATION) for line in lines)
    return [
        num_words / len(lines),
        1 - len(set(lines)) / len(lines),
        num_terminated / len(lines),
    ]


def _window_means(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Split ``flags`` into near-equal windows and return the fraction of flags set in each."""
    num_windows = max(1, len(flags) // window_size)
    bounds = np.arange(num_windows + 1) * len(flags) // num_windows
    return np.add.reduceat(flags, bounds[:-1], dtype=np.int32) / (
        bounds[1:] - bounds[:-1]
    )


@cache
def _character_class_table() -> np.ndarray:
    """Map every code point to its character class. Outside the BMP, only ideographs are letters."""
    char_classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    char_classes[:0x10000] = [
        _classify_character(chr(code_point)) for code_point in range(0x10000)
    ]
    char_classes[0x20000:0x40000] = LOWER
    return char_classes


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in STOP_PUNCTUATION:
        return STOP
    if character.isupper():
        return UPPER
    class_by_category = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": MARK}
    return class_by_category.get(unicodedata.category(character)[0], SYMBOL)
