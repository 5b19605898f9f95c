"""Pages with tags that never end take time in proportion to their length."""

import time

import pytest

from roomlens.llm import page_text


@pytest.mark.parametrize("broken", ["<a", '<a "', "<a '", "<", "<script", "<!", "<a b=", "<!--"])
def test_a_megabyte_of_broken_tags(broken):
    html = broken * (1_000_000 // len(broken))
    start = time.process_time()
    assert "".join(match[0] for match in page_text.TOKEN.finditer(html)) == html
    # Quadratic time would be minutes.
    assert time.process_time() - start < 10


def test_quoted_signs_do_not_end_a_tag():
    html = "<a title=\"1 > 0 < 2\" rel='>'>x</a><script data-x=\"<b>\">a<b>c</script>y"
    assert [match[0] for match in page_text.TOKEN.finditer(html)] == [
        "<a title=\"1 > 0 < 2\" rel='>'>",
        "x",
        "</a>",
        '<script data-x="<b>">a<b>c</script>',
        "y",
    ]
