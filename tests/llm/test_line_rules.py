"""Tests for the line rules. All texts, including the insults, are synthetic."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal
from tillsight.llm.line_rules import LineRules, clean_lines

BODY = generate_prose(1, 120)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(4)
    fragments = ["a", "A", "b#", "é<>", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "".join(rng.choices(fragments, k=n))) for n in range(400)],
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = clean_lines(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", *columns),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_removes_only_matching_lines(spark):
    flags_by_line = {
        "Posted in Travel and Food": (1, 0, 0, 0),
        "Win$$$ big### today!! now.": (1, 0, 0, 0),
        "World » Sport » Local news.": (0, 1, 0, 0),
        "Back to top.": (0, 1, 0, 0),
        "© 2025 Example. ALL RIGHTS RESERVED.": (0, 0, 1, 0),
        "Only Idiots, they said.": (0, 0, 0, 1),
        "": (0, 0, 0, 0),
        'She asked: "Is it $5 or less?" and left for home': (0, 0, 0, 0),
        "The privacy policy was debated. " + generate_prose(2, 30): (0, 0, 0, 0),
    }
    rows = [
        (doc_id, f"{BODY}\n{line}\nThe end.")
        for doc_id, line in enumerate(flags_by_line)
    ]
    count_columns = [
        f"n_{rule}_lines"
        for rule in ("punctuation", "navigation", "boilerplate", "abuse")
    ]
    expected = [
        (doc_id, *flags, f"{BODY}\nThe end." if any(flags) else text, True)
        for (doc_id, text), flags in zip(rows, flags_by_line.values())
    ]
    assert_rows_equal(
        clean_lines(create_documents_df(spark, rows)).select(
            "doc_id", *count_columns, "clean_text", "kept"
        ),
        expected,
    )


def test_rejects_documents_just_past_each_threshold(spark):
    def make_sentence(start: int, stop: int) -> str:
        return " ".join(f"w{i:03d}" for i in range(start, stop))[:-1] + "."

    reason_by_text = {
        make_sentence(0, 50): None,
        make_sentence(0, 49): "too_short",
        f"{make_sentence(0, 15)} {make_sentence(20, 50)} {make_sentence(0, 15)}": None,
        f"{make_sentence(0, 15)} {make_sentence(20, 49)} {make_sentence(0, 15)}": "repetitive",
        f"{make_sentence(0, 75)}\n{make_sentence(100, 125)[:-1]}x": None,
        f"{make_sentence(0, 74)}\n{make_sentence(100, 126)[:-1]}x": "lost_too_much",
        f"{BODY}\nYou fool. You utter fool.": "abusive",
    }
    result_df = clean_lines(
        create_documents_df(spark, list(enumerate(reason_by_text))),
        LineRules(max_lost_share=0.25, insults=("fool",)),
    )
    assert_rows_equal(
        result_df.select("text", "reject_reason", "kept"),
        [(*entry, not entry[1]) for entry in reason_by_text.items()],
    )


def test_empty_word_list_disables_rule(spark):
    text = f"{BODY}\nHome.\nClick here, idiot."
    rules = LineRules(menu_entries=(), boilerplate_phrases=(), insults=())
    assert (
        clean_lines(create_documents_df(spark, [(1, text)]), rules).first().clean_text
        == text
    )
