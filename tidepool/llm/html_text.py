"""The main text of web pages, found by the distribution of text over their lines.

Markup is stripped, one line per block element, and menus, adverts and other parts that their
element names or classes give away are emptied. The lengths of the lines are then summed over
a sliding window. Where the sum surges text starts, where it dives to nothing it ends, and all
text between such points is kept. In a page that marks its article, that element's lines are
the text, so a short article isn't lost to a long advert beside it.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidepool.sources.tables import load_table

#: Elements whose content isn't text for readers; dropped whole, up to the page's end if unclosed.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>|<[!?][^>]*>""",
    re.S | re.I,
)
#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one.
ITEMS = frozenset("li dt dd tr td th option".split())
#: An open paragraph outside of these isn't ended by a block inside.
SCOPES = frozenset("td th caption table button".split())
#: Elements, and words in a class, id or role, that mark what surrounds an article.
SIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer menu nav navbar navigation newsletter notice "
    "notices popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside those in a name such as ``top-nav`` without changing its meaning.
PLAIN_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container content form global group head "
    "header icons inner inline item items js left links list main mobile outer page panel posts primary right row "
    "secondary section signup site slot stories sub thread top unit wrap wrapper".split()
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def names_side(attributes: str) -> bool:
    """Whether a class, id or role says that an element isn't part of the article.

    The whole name counts: ``share-bar`` does, ``photo-share-price`` doesn't.
    """
    for attribute, *values in ATTRIBUTE.findall(attributes):
        if attribute.lower() in ("class", "id", "role"):
            for name in "".join(values).lower().split():
                words = set(re.split(r"[-_\d]+", name)) - {""}
                if words & SIDE_WORDS and words <= SIDE_WORDS | PLAIN_WORDS:
                    return True
    return False


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """Text, length outside links, and whether it is in an article, for each line of a page.

    Lines of side parts are returned as empty; lines without any text are left out.
    """
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = position = 0
    emptied = False
    open_: list[tuple[str, bool]] = []  # element, and whether it is a side part

    def add(piece: str) -> None:
        nonlocal linked, emptied
        if any(side for _, side in open_):
            emptied = emptied or bool(piece.strip())
        elif piece:
            text.append(piece)
            if any(name == "a" for name, _ in open_):
                linked += len(piece)

    def end_line() -> None:
        nonlocal linked, emptied
        words = " ".join(unescape("".join(text)).split())
        main = any(name in ("article", "main") for name, _ in open_)
        if words or emptied:
            lines.append((words, max(0, len(words) - linked), main))
        text.clear()
        linked, emptied = 0, False

    for token in TOKEN.finditer(html):
        add(html[position:token.start()])
        position = token.end()
        if not (name := (token[3] or "").lower()):
            continue
        if name in BLOCKS:
            end_line()
        elif name == "br":
            add(" ")
        names = [n for n, _ in open_]
        if name in BLOCKS and not token[2] and "p" in names:
            at = len(names) - 1 - names[::-1].index("p")
            if not SCOPES & set(names[at + 1:]):
                del open_[at:], names[at:]
        if token[2]:
            if name in names:
                del open_[len(names) - 1 - names[::-1].index(name):]
        elif name not in EMPTY:
            if name in ITEMS and name in names:
                at = len(names) - 1 - names[::-1].index(name)
                if not BLOCKS & set(names[at + 1:]):
                    del open_[at:]
            side = name in SIDE_ELEMENTS or name == "header" and "article" not in names
            # Inside a line a name says how words look, not whose they are.
            if name in BLOCKS - {"body", "article", "main"}:
                side = side or names_side(token[4])
            open_.append((name, side))
    add(html[position:])
    end_line()
    return lines


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The article of a page: its blocks in page order, one per line.

    Where the page has no ``article`` or ``main`` element, text starts at each line from which
    ``window`` lines hold ``surge`` characters outside links, and ends before the next
    ``window`` lines without any. Side parts keep text from starting before them but don't end
    it, as adverts stand inside articles too. All lines are taken if none surges.
    """
    lines = page_lines(html or "")
    if marked := [text for text, _, main in lines if main and text]:
        return "\n".join(marked)
    lengths = [length for _, length, _ in lines]
    filled = [i for i, (text, _, _) in enumerate(lines) if text]
    kept, inside = [], False
    for k, i in enumerate(filled):
        if inside:
            inside = any(lengths[j] for j in filled[k:k + window])
        else:
            inside = lengths[i] > 0 and sum(lengths[i:i + window]) >= surge
        if inside:
            kept.append(i)
    return "\n".join(lines[i][0] for i in kept or filled)


def extract(html: Column) -> Column:
    """The main text of each page; empty for NULL and for pages without any."""

    @pandas_udf("string")
    def html_main_text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return html_main_text(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, whatever its id or address; repeated rows stay repeated."""
    pages: DataFrame = load_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
