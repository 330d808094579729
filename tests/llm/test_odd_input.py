"""Rows that once stopped a job or lost text: very long numbers, clashing columns, formulas, broken nesting."""

from __future__ import annotations

import time

import pytest

from starloom.llm import pages, personal


@pytest.mark.parametrize("number", ["7" * 5000, "0" * 5000 + "1"])
def test_very_long_numbers_are_no_addresses(number):
    for text in (f"ann at 1.2.3.{number}", f"1.2.3.{number}", f"1 2 3 {number}"):
        for span in personal.propose_spans(text) + personal.exact_spans(text):
            assert len(personal.describe(text, span)) == 25
    assert personal.exact_spans(f"1.2.3.{number}") == ([("ip", 0, 5007)] if number[0] == "0" else [])


def test_written_out_addresses_are_whole():
    local = "made.up." * 20 + "x"  # an address invented for this test
    (span,) = personal.propose_spans(f"to {local} (at) host dot org")
    assert span == ("email", 3, 3 + len(local) + len(" (at) host dot org"))


def page_text(source):
    return "\n".join(words for _, words, _ in pages.parse(source).blocks)


def test_formulas_are_text():
    assert page_text("<p>Let <math><mi>x</mi><mo>=</mo><mn>5</mn></math> be a number.</p>") == "Let x=5 be a number."
    formula = "<math><semantics><mrow><mi>a</mi></mrow><annotation encoding='tex'>\\a</annotation></semantics></math>"
    assert page_text(f"<p>With {formula} it ends.</p>") == "With a it ends."


@pytest.mark.parametrize("source", ["<div>" * 60_000 + "</p>" * 60_000, "<x-y>" * 60_000 + "<li>a" * 2, "<div>" * 60_000 + "</div>" * 60_000])
def test_deep_nesting_ends_quickly(source):
    started = time.monotonic()
    pages.parse(source)
    assert time.monotonic() - started < 5
