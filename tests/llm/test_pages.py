"""Archives and main text of made-up pages."""

import hashlib
import tracemalloc

from oscilla.llm.html_text import Page, main_text
from oscilla.llm.warc import archive_round_trip

PAGES = "page_id long, url string, html string"


def test_archive_round_trip(spark):
    long, other = "é" * 600, "x" * 999
    rows = [(1, "http://a/b c", long), (2, None, long), (3, "http://a/", other), (4, "u", other), (5, "u", None), (-6, "u", long), (7, "u", "\r\n\r\n")]
    expected = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        again = html == long and page_id != 2
        expected[page_id] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 2 if again else None)
    found = archive_round_trip(spark.createDataFrame(rows, PAGES)).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    assert archive_round_trip(spark.createDataFrame([], PAGES)).collect() == []


def test_main_text_leaves_furniture_out(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><div>Menu</div></nav>
      <div class="post post-%d"><h1>Tom &amp; Ann</h1><p>First <b>li</b>ne<br>goes&nbsp;on.<p class="cookie-notice">Accept</p><script>var a = "</p>";</script>
      <ul><li>one<li>two</ul><div class="comments"><p>Reply</p></div></div><aside>More</aside><footer>&copy;</footer></body></html>"""
    rows = [(i, f"http://Host.example/{i}", page % i) for i in range(4)] + [(10, None, None), (11, "http://host.example/x", ""), (12, "bad", "just a < b text")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    text = "Tom & Ann First line goes on. one two"
    assert found == {**{i: (text, len(text)) for i in range(4)}, 10: ("", 0), 11: ("", 0), 12: ("just a < b text", 15)}


def test_main_text_keeps_title_and_lead_outside_the_body_container(spark):
    body = "A long body. " * 40
    inner = f'<h1>Title</h1><p>Lead</p><div class="entry-content">{body}</div>'
    links = '<div><a href="/a">One of many links</a></div>'
    rows = [(1, "http://a.example/1", f"<body>{links}<article>{inner}</article></body>"), (2, "http://b.example/1", f'<body>{links}<div class="post">{inner}</div></body>'),
            *((i, f"http://b.example/{i}", f'<body><div class="post"><div class="entry-content">{body}</div></div></body>') for i in (3, 4))]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "Title Lead " + body.strip(), 2: "Title Lead " + body.strip(), 3: body.strip(), 4: body.strip()}


def test_main_text_stays_in_layout_named_like_furniture(spark):
    part = "Some running text. " * 20
    side = '<div class="sidebar"><p>Latest news</p></div>'
    rows = [(1, "http://a.example/1", f'<body><div class="content has-sidebar"><p>{part}</p>{side}</div></body>'),
            (2, "http://b.example/1", "<body>" + f'<div class="widget-container"><p>{part}</p></div>' * 3 + "</body>"),
            (3, "http://c.example/1", f'<body><div class="ad">{part}</div><article><p>Short</p></article></body>'),
            (4, "http://d.example/1", f'<body><div class="has-sidebar"><article><p>{part}</p></article></div>{side}</body>'),
            (5, "http://e.example/1", f'<body><article><p>{part}</p><div class="comments"><p>{part * 3}</p></div></article></body>')]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: part.strip(), 2: " ".join([part.strip()] * 3), 3: "Short", 4: part.strip(), 5: part.strip()}


def test_words_that_look_like_furniture_stay_in_sentences(spark):
    part = "Some running text. " * 20
    kept = ['<section title="The hidden costs">A b.</section>', '<div class="hidden md:block">A b.</div>', '<p><span class="hljs-comment">A</span> b.</p>',
            '<p>A <em class="notice">b.</em></p>', '<p><span class="ad-free">A</span> b.</p>', '<p>A b.<span hidden>No</span><b aria-hidden=true>no</b></p>']
    rows = [(i, f"http://{i}.example/", f"<body><article><p>{part}</p>{more}</article></body>") for i, more in enumerate(kept)]
    found = main_text(spark.createDataFrame([*rows, rows[0]], PAGES)).collect()
    assert [r["text"] for r in found] == [part + "A b."] * (len(kept) + 1)


def test_deep_nesting_takes_memory_in_proportion():
    tracemalloc.start()
    assert Page("<div>" * 50_000 + "x").text(None) == "x"
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()
