import os
import re
from html import unescape

import pytest

from tidepool.llm.html_text import main_text, page_texts

LONG = "A sentence of the article that is long enough to matter to anyone. " * 3


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a &lt;b&gt; &amp;amp; c &#233;</p>", "a <b> &amp; c é"),
    ("<nav>menu</nav><div class='ad'>" + LONG + "</div><article><h1>T</h1><p>x<b>y</b>\n z<br>w</article><footer>f</footer>",
     "T\nxy z w"),
    ("<article><p><b>open<p>next<div class='share'>tweet</div><p>last</article><p>after", "open\nnext\nlast"),
    ("<article>one<aside>no</aside><p>two</p><section id=comments><p>reader</p></section></article>", "one\ntwo"),
    ("<article><p>a</p><script>var t='</p>';</script><p>b</p>", "a\nb"),
    ("<header>site</header><main><header><h1>T</h1></header><p>body</p></main>", "body"),
    ("<article><header><h1>T</h1></header><p>5 < 6 and 7 > 2</p></article>", "T\n5 < 6 and 7 > 2"),
    ('<article><p class="ad">Buy now<div>Real text of article</div><p>More</p></article>', "Real text of article\nMore"),
    ("<article><p>See our <a class='related-link'>linked words</a> in the sentence.</article>", "See our linked words in the sentence."),
    ('<article><div data-grid="nav item">a</div><div class="photo-share-price">b</div><p title=" class=ad ">c</p></article>', "a\nb\nc"),
    ("<article><div class='x Top-Nav'>a</div><ul id=share_buttons2><li>b</ul><p class>c</p></article>", "c"),
    ("<article><p>a<ul><li>b<li>c</ul>d<table><tr><td><p>e<td>f</table>g</article>", "a\nb\nc\nd\ne\nf\ng"),
    ("<p class='lead shadow'>kept</p>", "kept"), ("<article><p>cut off <b", "cut off <b"),
])
def test_hand_made_pages(html, text):
    assert main_text(html) == text


def test_a_page_without_marked_parts():
    menu = "<div><a href=/>Home</a></div>" * 6
    page = f"{menu}<div>{LONG}</div><div>short</div><div>{LONG}</div>{menu}<div>(c) us</div>"
    assert main_text(page) == f"{LONG.strip()}\nshort\n{LONG.strip()}"


def test_an_unmarked_article_in_many_parts_is_kept_whole():
    menu = "<div><a href=/>Home</a></div>" * 6
    advert = "<div class=ad>" + "<div><p>Buy now</p></div>" * 5 + "</div>"
    parts = [f"{k} {LONG.strip()}" for k in range(4)]
    wrapped = [f"<div><div><p>{p}</p></div></div>" for p in parts]
    article = "".join([*wrapped[:2], advert, wrapped[2], menu, wrapped[3], advert, "<div><p>The end.</p></div>"])
    page = f"<div>Site</div><nav>{menu}</nav>{article}{menu}<div>(c) us</div>"
    assert main_text(page) == "\n".join([*parts, "The end."])


def test_given_pages(spark, data_root, odd):
    data_dir = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    for r in page_texts(spark, data_dir).collect():
        # Here every article is marked and holds headings and paragraphs only.
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " "))).split())
                  for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
    assert page_texts(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()
