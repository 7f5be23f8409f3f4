"""Nested, truncated and malformed markup gives exact fields and never an error.

All pages are made up for the tests.
"""

from __future__ import annotations

from casaflow.__main__ import parameter
from casaflow.sources.html_fields import parse_page


def test_nested_notes_keep_document_order():
    assert parse_page('<p class="tva">a<b class="tva">b</b>c</p>')["vat_notes"] == ["abc", "b"]


def test_nested_equal_notes_on_a_truncated_page():
    assert parse_page('<p class="tva"><b class="tva">same')["vat_notes"] == ["same", "same"]


def test_unknown_section_is_a_comment():
    page = '<p class="identificator-oferta">X1</p><![foo bar]><ul class="lista-tabelara"><li>Etaj:<span>2</span></li></ul>'
    fields = parse_page(page)
    assert fields["offer_ids"] == ["X1"]
    assert fields["items"] == [("main", "Etaj", "2")]


def test_items_of_a_nested_list_count():
    page = '<ul class="lista-tabelara"><li>a:1<ul><li>b:2</li></ul></li><li>c:3</li></ul>'
    assert [item[1] for item in parse_page(page)["items"]] == ["a", "b", "c"]


def test_command_line_parameters_have_types():
    assert parameter("5") == 5
    assert parameter('["X1", "X2"]') == ["X1", "X2"]
    assert parameter("2020-09-29") == "2020-09-29"
