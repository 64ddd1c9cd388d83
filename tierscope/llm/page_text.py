"""Main text of web pages by a style tree for each site.

Pages of one host share a template.  Merged, they form a tree whose nodes are
named by their tags and classes.  A node that shows the same content on every
page carries no information about any of them; a node whose content or make-up
changes from page to page does.  The importance of a node is the entropy of
what it shows, relative to the entropy of the whole pages, so that a site full
of copies does not lose its articles.  Branches of low importance are removed
from each page, next to those whose markup says that they are not the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.tables import stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|
    <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+)>?""", re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end blocks.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that are no part of an article wherever they stand.
OTHER = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas", "object"} | RAW
# Words in a class, id or role that name something other than the article.
OTHER_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter
    notice notices pagination popup promo recommended related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget widgets""".split())
# The same for elements outside an article.
OUTER_NAMES = {"header", "masthead", "topbar"}
ARTICLE = {"article", "main"}
# An element of this kind ends an open one of the kinds after it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead", "select"}

LEAST_IMPORTANCE = 0.1


@dataclass
class Element:
    tag: str
    path: str
    other: bool
    article: bool
    inline: bool
    form: bool = False


def _open(tag: str, rest: str, above: Element) -> Element:
    names = " ".join("".join(m) for m in NAMES.findall(rest)).lower() if "=" in rest else ""
    words = set(re.split(r"[^a-z]+", names)) if names and tag not in ("html", "body") else set()
    other = tag in OTHER or tag == "label" and above.form or bool(words & OTHER_NAMES) or (
        not above.article and (tag == "header" or bool(words & OUTER_NAMES)))
    label = ".".join([tag, *sorted(re.sub(r"\d+", "0", names).split())])
    inline = tag in INLINE and not other
    return Element(tag, above.path if inline else f"{above.path}/{label}", above.other or other,
                   above.article or tag in ARTICLE, inline, above.form or tag == "form")


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """(style path, text) of the blocks that may belong to the article, in page order.

    Broken markup is read as browsers do: open paragraphs, items and cells end
    where the next one begins, and stray end tags are skipped.  If the page
    marks an article, only that is returned, without style paths: no rule of
    the site removes parts of it.  Forms are left out, but for one that holds
    most of the text, as some web frameworks wrap whole pages in a form.
    """
    html, blocks, parts, at = html or "", [], [], 0
    stack = [Element("", "", False, False, False)]

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1].article, stack[-1].form, stack[-1].path, text))
        parts.clear()

    while at < len(html):
        found = MARKUP.search(html, at)
        if not stack[-1].other:
            parts.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in EMPTY:
            if tag in INLINE:
                parts.append(" " if tag == "br" else "")
            else:
                flush()
            continue
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag
                          or tag in INLINE and not stack[i].inline), 0)
            if depth and stack[depth].tag == tag:
                if not all(e.inline for e in stack[depth:]):
                    flush()
                del stack[depth:]
            continue
        if tag not in INLINE:
            flush()
            ended = ENDS.get(tag, ("p",))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    del stack[i:]
                    break
                if stack[i].tag in HOLDERS or ended == ("p",) and not stack[i].inline:
                    break
        element = _open(tag, found["rest"], stack[-1])
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif not found["rest"].endswith("/") or tag not in ("path", "use", "circle", "rect"):
            if element.other and not stack[-1].other:
                flush()
            stack.append(element)
    flush()
    marked = any(article for article, *_ in blocks)
    blocks = [("" if article else path, text, form) for article, form, path, text in blocks if article or not marked]
    wrapped = sum(len(text) if form else -len(text) for _, text, form in blocks) > 0
    return [(path, text) for path, text, form in blocks if wrapped or not form]


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#:]+)", 1)), F.lit(""))


def _styles(html: pd.Series) -> pd.Series:
    """For each page, its style paths with hashes of their content, their make-up and the whole page."""
    out = []
    for page in html:
        by_path: dict[str, list[str]] = {}
        blocks = page_blocks(page)
        for path, text in blocks:
            by_path.setdefault(path, []).append(text)
        whole = xxhash.xxh3_64_intdigest("\n".join(t for _, t in blocks)) - 2**63
        out.append([{"path": path, "content": xxhash.xxh3_64_intdigest("\n".join(texts)) - 2**63,
                     "make_up": len(texts), "page": whole} for path, texts in by_path.items()])
    return pd.Series(out, dtype="object")


def unimportant_styles(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of the nodes that show much the same on all pages of a site.

    Two pages that differ are enough to tell; from one page, or copies of it,
    nothing can be told.  A node on fewer than half of the pages is no part of
    the template, even if it is the same on each of them.
    """
    styles = F.pandas_udf(_styles, "array<struct<path: string, content: bigint, make_up: bigint, page: bigint>>")
    nodes = stored(pages.select("host", F.inline(styles("html"))), "style-nodes")
    shown = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
                      for kind in ("content", "make_up", "page")])
    counts = nodes.select("host", "path", F.inline(shown)).groupBy("host", "path", "kind", "value").count()
    n = F.col("count")
    entropies = counts.groupBy("host", "path").pivot("kind", ["content", "make_up", "page"]).agg(
        F.count("value").alias("kinds"), (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("entropy"))
    importance = F.greatest("content_entropy", "make_up_entropy") / F.col("page_entropy")
    sites = nodes.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("site_pages"))
    return entropies.where((F.col("path") != "") & (F.col("page_kinds") > 1) & (importance < LEAST_IMPORTANCE)).join(
        sites, "host").where(2 * F.col("page_kinds") >= F.col("site_pages")).select("host", "path")


def _main_text(html: pd.Series, removed: pd.Series) -> pd.Series:
    out = []
    for page, paths in zip(html, removed):
        paths = set(paths) if paths is not None else ()
        out.append("\n".join(text for path, text in page_blocks(page) if path not in paths))
    return pd.Series(out, dtype="object")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks are joined by line ends, white space within them is one space.
    Pages without an article, also null ones, have an empty text.  Pages
    without a readable host are taken for one site.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", host_of("url"))
    removed = stored(unimportant_styles(pages), "site-styles").groupBy("host").agg(F.collect_list("path").alias("removed"))
    return (
        pages.join(removed, "host", "left")
        .select("page_id", "url", F.pandas_udf(_main_text, "string")("html", "removed").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
