"""Pages without a main or article element, hidden text and deep markup; all pages are made up for the tests."""

import time

import pytest

from tidemark.llm.extraction import extract_main_text, main_text

PARAGRAPHS = [f"Part {i} of the article tells at some length what happened, who was there and why it matters to readers. " * 2
              for i in range(3)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n".join(p.strip() for p in PARAGRAPHS)


def test_short_notices_beside_the_article_go():
    page = ('<body><div class="top-line">Get ten percent off your first order.</div>'
            f'<div class="content">{BODY}</div><div class="legal">Copyright, all rights reserved.</div>')
    assert main_text(page) == TEXT


def test_title_lead_and_full_parts_beside_the_container_stay():
    page = (f'<body><div class="top-line">Ten percent off.</div><h1>Title</h1><div class="lead">Lead.</div>'
            f'<div class="content">{BODY}</div><div class="outlook"><p>{PARAGRAPHS[0]}</p></div><div class="legal">Copyright.</div>')
    assert main_text(page) == f"Title\nLead.\n{TEXT}\n{PARAGRAPHS[0].strip()}"


def test_hidden_text_goes_and_headings_in_an_article_header_stay():
    page = ('<body style="display:none"><article><header class="entry-header"><h1>Title</h1><p>By them</p></header>'
            '<p>One <span style="display: none">not <span>this</span> one</span>two.</p>'
            '<div style="color:red;display:none"><p>Gone.</p></div><p>Three <b hidden>never closed</p><p>Four.</p></article>')
    assert main_text(page) == "Title\nOne two.\nThree\nFour."


@pytest.mark.parametrize("piece", ["<div>some text ", '<div class="a1">text</section>', '<div class="widget"><b>x</b>'])
def test_unclosed_elements_take_linear_time(piece):
    started = time.monotonic()
    main_text(piece * 50_000)
    assert time.monotonic() - started < 20


def test_a_host_tells_which_parts_never_change(spark):
    notice = "This long notice stands on every page of the host and is worded like an article, so its length can't give it away. " * 2
    rows = [(i, f"https://a.example/{i}", f'<body><div class="t">Title {i}</div><div class="post-{i}"><p>Page {i}. {PARAGRAPHS[0]}</p>{BODY}</div>'
             f'<div class="legal"><p>{notice}</p></div><div class="more"><p>More on {i}. {PARAGRAPHS[1]}</p></div>') for i in range(12)]
    # Copies of one page say nothing about its parts; a null URL and a null page are a host and a page of their own.
    rows += [(100 + i, "https://b.example/", rows[0][2]) for i in range(3)] + [(200, None, None), (201, None, "<p>Short.</p>")]
    got = {r.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows) and got[200] == "" and got[201] == "Short."
    for i in range(12):
        assert got[i] == f"Page {i}. {PARAGRAPHS[0].strip()}\n{TEXT}\nMore on {i}. {PARAGRAPHS[1].strip()}"
    assert all(notice.strip() in got[100 + i] for i in range(3))


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
