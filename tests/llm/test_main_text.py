import time

import pytest

from hoopstack.llm import main_text


@pytest.fixture(scope="module")
def trees():
    return main_text.fit_extractor()


def article(inner):
    return f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Some words to begin with.</p>{inner}<p>And an end.</p></article></body></html>"


def test_scripts_with_unquoted_addresses_leave_nothing(trees):
    page = article("<script src=//cdn.x/a/>var leaked=1;</script><svg width='5'/><p>Kept.</p>")
    assert main_text.extract([page], trees, {}) == ["Title\n\nSome words to begin with.\n\nKept.\n\nAnd an end."]


def test_adverts_in_paragraphs_go_and_link_lists_stay(trees):
    words = "Buy the best shoes now, cheaper than ever before."
    for name in ("ad", "advertisement", "sponsored"):
        found = main_text.extract([article(f'<p class="{name}">{words}</p>')], trees, {})
        assert found == ["Title\n\nSome words to begin with.\n\nAnd an end."], name
    links = '<ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul>'
    expected = "Title\n\nSome words to begin with.\n\nFirst source\n\nSecond source\n\nAnd an end."
    assert main_text.extract([article(links)], trees, {}) == [expected]


def test_a_tag_that_never_ends_takes_the_rest(trees):
    page = article("") + "<p>cut off <a href='/x"
    assert "href" not in main_text.extract([page], trees, {})[0]


@pytest.mark.parametrize("part", ["<a ", "<div>", "</div>", "<div></p>", "<a '", '<p title="', "<!-- ", "<script>", "< ", "<a href=\"x>\" "])
def test_broken_pages_take_time_in_proportion(part):
    page = part * (1_000_000 // len(part)) + '">'
    start = time.process_time()
    main_text.read_page(page)
    assert time.process_time() - start < 10
