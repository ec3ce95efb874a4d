"""Apply line-level quality filters to documents, then reject documents that lose too much content."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillsight.llm.arrays import sizes_to_offsets, lists, factorize_values, run_sums
from tillsight.llm.tasks import with_text_metrics
from tillsight.llm.words import Words

# A line consisting only of one of these entries is treated as a navigation link.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "contact us",
    "about us",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "share",
)
# Phrases found in legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "follow us on",
    "share this",
    "click here",
    "powered by",
    "licensed under",
)
# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)

_LINE_RULES = ("punctuation", "navigation", "boilerplate", "abuse")
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"[.!?:…][\p{Pe}\p{Pf}\"']*$|[。！？।؟]"
_SEPARATOR = r"^[|»›>•·/]+$"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_insults",
    "removed_chars",
)


@dataclass(frozen=True)
class LineRules:
    """Word lists and thresholds for line cleaning. The ``*_share`` fields are fractions between 0 and 1."""

    menu_entries: tuple[str, ...] = MENU_ENTRIES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    insults: tuple[str, ...] = INSULTS
    max_noisy_share: float = 0.3
    max_boilerplate_words: int = 30
    min_words: int = 50
    max_repeated_share: float = 0.5
    max_lost_share: float = 0.35
    max_insults: int = 1


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text`` (the text with failing lines removed), a ``kept`` flag and a ``reject_reason``.

    A line fails ``punctuation`` if it has no sentence-ending punctuation or too many words containing symbols;
    ``navigation`` if it is a menu entry or a row of short, delimited entries; ``boilerplate`` if it is short and
    contains a boilerplate phrase; and ``abuse`` if it contains an insult. ``n_<rule>_lines`` counts failures per rule.

    ``base_failed`` flags texts with too few words or too many words in repeated trigrams. Other texts are rejected if
    the removed lines account for too large a fraction of ``word_chars`` or contain too many insults. All counts are
    computed on the original text.

    Lines without words are kept and exempt from the rules. Null text is treated as empty and rejected as too short.
    Each row is evaluated on its text alone, regardless of its id.
    """
    count_fields = ", ".join(
        f"{name} long"
        for name in (*_COUNT_COLUMNS, *(f"n_{rule}_lines" for rule in _LINE_RULES))
    )
    with_metrics = with_text_metrics(
        documents,
        lambda texts: _compute_text_metrics(texts, rules),
        f"{count_fields}, clean_text string",
    )
    too_short = col("n_words") < rules.min_words
    repetitive = col("n_repeat_words") > rules.max_repeated_share * col("n_words")
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("n_insults") > rules.max_insults, "abusive")
        .when(
            col("removed_chars") > rules.max_lost_share * col("word_chars"),
            "lost_too_much",
        )
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "reject_reason": reason,
        "kept": reason.isNull(),
    }
    return with_metrics.withColumns(result_columns)


def _compute_text_metrics(texts: pa.Array, rules: LineRules) -> dict:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    line_offsets = sizes_to_offsets(split_texts.value_lengths().to_numpy())
    line_words = Words.of(lines)
    text_words = Words(
        line_words.ids, line_words.distinct, line_words.bounds[line_offsets]
    )
    line_chars = line_words.totals(
        pc.utf8_length(line_words.distinct).to_numpy()[line_words.ids]
    )
    is_insult = line_words.matching(
        rf"(?i)^\PL*{_build_phrase_pattern(rules.insults)}s?\PL*$"
    )

    failures = _find_rule_failures(lines, line_words, rules) | {
        "abuse": line_words.totals(is_insult) > 0
    }
    is_valid = ~np.any(list(failures.values()), axis=0)
    valid_lines = lists(
        lines.filter(is_valid), sizes_to_offsets(is_valid)[line_offsets]
    )
    return {
        "n_words": text_words.counts,
        "word_chars": run_sums(line_chars, line_offsets),
        "n_symbols": text_words.totals(
            pc.count_substring_regex(text_words.distinct, _SYMBOL).to_numpy()[
                text_words.ids
            ]
        ),
        "n_dup_lines": run_sums(
            _flag_duplicate_lines(lines, line_offsets) & (line_words.counts > 0),
            line_offsets,
        ),
        "n_repeat_words": text_words.totals(text_words.in_repeated_window(3)),
        "n_insults": text_words.totals(is_insult),
        "removed_chars": run_sums(line_chars * ~is_valid, line_offsets),
        **{
            f"n_{rule}_lines": run_sums(failed, line_offsets)
            for rule, failed in failures.items()
        },
        "clean_text": pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    }


def _find_rule_failures(
    lines: pa.Array, words: Words, rules: LineRules
) -> dict[str, np.ndarray]:
    def contains_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    lacks_sentence_end = (words.counts > 0) & (
        words.totals(words.matching(_SENTENCE_END)) == 0
    )
    n_noisy_words = words.totals(words.matching(rf"{_SYMBOL}|[!?]{{2}}"))
    n_separators = words.totals(words.matching(_SEPARATOR))
    is_menu_row = (n_separators >= 2) & (
        words.counts - n_separators <= 3 * (n_separators + 1)
    )
    is_short = words.counts <= rules.max_boilerplate_words
    return {
        "punctuation": lacks_sentence_end
        | (n_noisy_words > rules.max_noisy_share * words.counts),
        "navigation": is_menu_row
        | contains_pattern(rf"^\PL*{_build_phrase_pattern(rules.menu_entries)}\PL*$"),
        "boilerplate": is_short
        & contains_pattern(rf"\b{_build_phrase_pattern(rules.boilerplate_phrases)}\b"),
    }


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of the phrases, or never matches if ``phrases`` is empty."""
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            text_indices * len(lines) + factorize_values(lines), return_index=True
        )[1]
    ] = False
    return is_duplicate
