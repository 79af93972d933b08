"""Which lines the quality rules take out, and their counts against plain Python, on made-up texts."""

import random

from comanda.llm import quality_rules

PROSE = "\n".join(f"Sentence number {i} tells of a walk along the river bank with dog {i * 7}." for i in range(8))


def cleaned(spark, text):
    row = quality_rules.measured(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.lines_cut == len(text.split("\n")) - len(row.clean_text.split("\n"))
    return row.clean_text


def test_menus_with_one_entry_a_line_go(spark):
    menu = "Home\nNews\nLog in\n Über uns \nप्रवेश\n"
    assert cleaned(spark, menu + PROSE + "\n" + menu.strip()) == PROSE


def test_titles_and_short_prose_stay(spark):
    for text in ("A walk\nPart one\n" + PROSE, PROSE + "\nYes.\nNo.\nWhy?\nSo it is.", "Title\n\n" + PROSE + "\n\nThe end",
                 PROSE + "\n" + "\n".join(["A line of verse that is longer than an entry"] * 4)):
        assert cleaned(spark, text) == text


def test_boilerplate_goes_in_four_languages(spark):
    for line in ("© Example. All rights reserved.", "Todos los derechos reservados.", "Tous droits réservés.", "Alle Rechte vorbehalten.",
                 "Lea nuestra política de privacidad.", "Mentions légales.", "Unsere Datenschutzerklärung."):
        assert cleaned(spark, f"{line}\n{PROSE}") == PROSE
    long_line = "The court asked what the words all rights reserved mean " + "in a book of this kind, " * 8 + "and went home."
    assert cleaned(spark, f"{long_line}\n{PROSE}") == f"{long_line}\n{PROSE}"


def test_symbols_and_repeated_lines_are_counted(spark):
    dice = random.Random(3)
    texts = ["\n".join(dice.choice(["a", " a", "b#", "$*|", "", " ", "c <&>", "d%"]) for _ in range(dice.randint(0, 12))) for _ in range(60)]
    rows = quality_rules.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row.rest.doc_id]
        worded = [line for line in text.split("\n") if line.strip()]
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(worded) - len(set(worded)))
        assert row.base_failed and not row.kept
