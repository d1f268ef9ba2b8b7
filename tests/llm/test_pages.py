"""Page extraction and packaged archives on small pages built here."""

from __future__ import annotations

import hashlib
import io
import os
import time
import tracemalloc
import zipfile

import pytest

from quayside.llm import extraction, web_archive
from quayside.session import new_run_dir

# Made up for the tests: an article among everything that is not part of it.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>x";</script></head><body class="page-12">
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>gone</p> -->
<div class="content-7"><h1>Head&amp;line</h1><p>First <b>bo</b>ld&nbsp;text.<br>Next<p>Second one, long enough to count.
<form><input name=a>Ask</form><ul><li>one<li>two</ul></div>
<aside>Side</aside><div id="comments"><article>I say</article></div><footer>&copy; F</footer></body></html>"""


def test_article_alone_is_left():
    text = "Head&line First bold text. Next Second one, long enough to count. one two"
    assert extraction.main_text(PAGE) == text
    assert extraction.main_text(PAGE, ">body.page>div.content") == text
    assert extraction.main_text(PAGE, ">body>div.elsewhere") == text
    assert extraction.main_text(None) == "" and extraction.main_text("plain  text") == "plain text"


@pytest.mark.parametrize("opening", [
    '<div class="content no-sidebar">', '<div class="site has-header">', '<form action="/x">', '<div id="sidebar">',
    '<form><div class="site-header">', '<head><title>T</title>'])
def test_wrappers_keep_the_article(opening):
    article = "A sentence of the article. " * 5
    marked = '<div class="cookie-notice">We use cookies</div><div id="siteSidebar">Side</div><nav>Menu</nav>'
    comments = '<div class="comments-list">' + "I say so, too. " * 30 + "</div>"
    assert extraction.main_text(f"<html>{opening}{marked}<div><p>{article}</div>{comments}") == article.strip()


@pytest.mark.parametrize("tag", ["article", "main", "div class=post", "div"])
def test_headline_lead_and_blocks_stay_together(tag):
    page = (f"<body><nav>Menu</nav><{tag}><h1>Head</h1><p>A lead.</p><div class=body>{'Long text. ' * 50}</div>"
            f"<div class=tail>The end.</div></{tag.split()[0]}>")
    text = f"Head A lead. {'Long text. ' * 50}The end."
    assert extraction.main_text(page) == text
    assert extraction.main_text(page + "<div class=teaser>One word</div>", ">body>div.teaser").startswith(text)


@pytest.mark.parametrize("page, text", [
    ("<div>x" * 20_000, "x " * 20_000), ("<div class=a><span>x" * 10_000, "x " * 10_000), ("gone <a " * 200_000, "gone"),
    ('gone <a "' * 200_000, "gone")])
def test_deep_and_unclosed_elements_take_linear_time(page, text):
    tracemalloc.start()
    began = time.process_time()
    assert extraction.main_text(page) == text.strip()
    assert time.process_time() - began < 20 and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_headline_inside_the_article_header():
    page = "<body><header>Site</header><article><header><h1>Head</h1></header><p>" + "Some text. " * 20 + "</article>"
    assert extraction.main_text(page) == ("Some text. " * 20).strip()  # headers go, also those of an article


def test_host_decides_for_its_pages(spark):
    long = "<body><div class=text><p>" + "words " * 30 + "</div><div class=more>x</div>"
    odd = "<body><div class=text>short</div><div class=more>" + "words " * 30 + "</div>"
    rows = [(k, "http://a.b/x", long) for k in range(3)] + [(3, "HTTPS://me@A.b:80/y", odd), (4, None, odd), (5, "http://a.b", None)]
    both = "<body><div class=text>" + "words " * 30 + "</div><div class=more>" + "others " * 20 + "</div>"
    rows += [(6, "http://a.b/z", both), (7, None, both)]
    found = {r.page_id: r for r in extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[6].text == ("words " * 30).strip() and found[7].text.endswith("others")
    assert found[3].text == found[4].text == ("words " * 30).strip() and (found[5].text, found[5].n_chars) == ("", 0)


def test_archive_round_trip(spark):
    rows = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://ü/", "ü" * 9000), (4, "u", None), (5, "u", ""), (6, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = os.path.join(new_run_dir(spark, "test_archive"), "packages")
    packages = web_archive.write_packages(pages, folder, package_bytes=500)
    found = {r.page_id: r for r in web_archive.read_packages(packages, folder, pages.schema["page_id"].dataType).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None)}
    for k, _, html in rows:
        payload = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), web_archive.digest_of(payload))
    assert len(web_archive.digest_of(b"")) == 32 == len(hashlib.sha1().digest()) * 8 // 5


class Sized(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


def test_zip64_members_are_read_in_place(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # small files get the directory of large ones
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    sink = Sized()
    with zipfile.ZipFile(sink, "w") as package:
        package.writestr("a.txt", b"0123456789abcdef")
        package.writestr("b/c.txt", b"second member")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    found = web_archive.ZipPackage(sink)
    assert found.read("a.txt", 10, 3) == b"abc" and found.read("b/c.txt") == b"second member"
    assert list(found.ranges("a.txt", [(0, 2), (14, 2)])) == [b"01", b"ef"]
    with pytest.raises(ValueError):
        found.read("packed")
