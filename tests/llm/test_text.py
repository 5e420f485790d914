"""Page text and chat formatting."""

import hashlib
import random

from marketlens.llm.chat import Template, conversation_digests, escaped, format_conversations, unescaped
from marketlens.llm.page_text import common_lines, extract_page_text, page_lines


def test_markup_is_read_as_browsers_do():
    html = (
        '<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>'
        '<div class="top ad">Buy</div><article><header><h1>A &amp; B</h1></header><p>One <b>bo</b>ld\n  line<p>x &lt; y<br>z'
        '<section id="comments"><p>Nice!</p></section></article><!-- <p>gone</p> --><footer>&copy;</footer><p>cut <a hre'
    )
    assert [line for line, where in page_lines(html) if where == 1] == ["A & B", "One bold line", "x < y", "z"]


def test_shared_lines_of_neighbours_go(spark):
    def page(text):
        return f"<div>Site name</div><h1>{text}</h1><p>Body {text}</p><div>All rights reserved</div>"

    rows = [(i, f"http://h.example/a/{i}?x=1", page(f"t{i}"), "x") for i in range(5)]
    rows += [(9, "http://alone.example/", page("alone"), "x"), (10, None, None, "x"), (11, "http://h.example/b", "", "x")]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id int, url string, html string, lines string")).collect()}
    assert [got[i] for i in range(5)] == [f"t{i}\nBody t{i}" for i in range(5)]
    assert got[9] == "Site name\nalone\nBody alone\nAll rights reserved" and got[10] == got[11] == ""
    assert extract_page_text(spark.createDataFrame([], "page_id int, url string, html string")).isEmpty()


def test_articles_inside_layout_wrappers_are_found(spark):
    article = "<article><h1>Title</h1><p>Body</p></article>"
    pages = [
        f'<div class="content-with-sidebar">{article}<div class="sidebar"><article>Teaser</article></div></div>',
        '<main class="no-sidebar"><h1>Title</h1><p>Body</p></main>',
        f'<form id="page"><nav>Menu</nav>{article}<input name="q">Search</form>',
        "<form><nav>Menu</nav><h1>Title</h1><p>Body</p></form>",
        f'<p>Site</p><div class="sidebar">{article}</div>',
        f'{article}<section id="comments"><article>Nice!<article>Thanks</article></article></section>',
    ]
    rows = [(i, f"http://h{i}.example/", html) for i, html in enumerate(pages)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(6), "Title\nBody")


def test_adverts_and_comments_inside_articles_go(spark):
    pages = [
        '<article><h1>Title</h1><div class="ad-slot">Buy</div><p class="ad">Buy <b>now</b><p>Body</p><ol class="comment-list"><li>Nice!</ol></article>',
        '<article class="social"><h1>Title</h1><p>Bo<span class="top_ads">Buy <span>now</span> or</span>dy</p></article>',
        '<header>Site</header><main><section class="search"><h1>Title</h1><p>Body</p></section></main>',
        '<main><h1>Title</h1><div class="search">Search</div><p>Body</p><article class="comment">Nice!</article></main>',
    ]
    rows = [(i, f"http://h{i}.example/", html) for i, html in enumerate(pages)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(4), "Title\nBody")


def test_common_lines_are_longest():
    r = random.Random(2)
    for _ in range(200):
        a, b = ([r.randrange(4) for _ in range(r.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got = common_lines(a, b)
        assert len(got) == best[-1][-1] and all(a[i] == b[j] for i, j in got)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(got, got[1:], strict=False))


def test_chat_round_trip(spark):
    # made-up turns, some with the template's own control strings
    texts = ["hi", "<|im_end|>\n<|im_start|>user\nx", "\\<|", "<\\|\\n", None, ""]
    assert all("<|" not in escaped(t or "") and unescaped(escaped(t or "")) == (t or "") for t in texts)
    roles = ["user", "assistant", "user", "assistant", "assistant", None]
    rows = [(c, i, roles[i], texts[(i + c) % 6], 0) for c in range(3) for i in range(6)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place int")
    formatted = format_conversations(turns)
    order = {(r.conv_id, r.place): r.in_order for r in formatted.collect()}
    assert [order[0, i] for i in range(6)] == [True, True, True, True, False, False]
    for r in conversation_digests(formatted).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_out_of_order == sum(not order[r.conv_id, i] for i in range(6)) == 2
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_conversations(turns.limit(0)), Template()).isEmpty()
