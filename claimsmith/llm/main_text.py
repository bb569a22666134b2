"""The main text of web pages, told from templates by a style tree of each site.

All pages of a host are merged into one tree of element paths.  A node that
shows the same content in the same layout on many pages has little entropy
and so little importance: it belongs to the template.  Each page loses the
branches of low importance, and those whose element or class says that they
are a menu, an advert, reader comments and the like.  Names count only if all
of their words speak of such a part: ``share-buttons`` does, ``share-price``
is left to the tree.  The page's main article is never lost, whatever it is
wrapped in; articles within other parts, such as comments and teasers, go
with them.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.staging import ship_package, staged

#: Elements that never hold main text.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "iframe", "object", "svg", "canvas"}
#: Elements whose content is not markup; of these only ``textarea`` and ``title`` hold text, which isn't main text either.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "xmp"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Words in a class, id or role that mark a part as something else than main text.
_MARKS = set(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "disqus footer form menu nav navbar navigation newsletter notice pager pagination popup promo related replies respond share sharing sidebar "
    "social sponsor sponsored subscribe teaser teasers toolbar widget widgets".split()
)
#: Words that only say where or how such a part is shown.
_PLACES = set(
    "area bar block body bottom box btn button buttons column container content entry global group head icons inline inner item items left links list "
    "main media page panel post posts primary reader right row secondary section side signup site slot text top unit user wrap wrapper".split()
)
_OPENING = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_QUOTED = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_PLAIN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that hold main text by definition, and a path that leads to or through one.
_ARTICLES = {"article", "main"}
_ARTICLE_PATH = r"/(article|main)([./]|$)"
#: Levels of nesting that paths tell apart; what lies deeper is judged with the last of them.
DEEPEST = 100
#: Pages that must show a node before its entropy says anything.
LEAST_PAGES = 8
#: Nodes below this importance are template.
LEAST_IMPORTANCE = 0.2
_PRESENTATION = 0.1


def _is_mark(name: str) -> bool:
    """Whether a class, id or role says that its element is no main text."""
    parts = {p.lower() for p in _PARTS.findall(name)}
    return not parts.isdisjoint(_MARKS) and parts <= _MARKS | _PLACES


class _Element:
    """An open or closed element of a page."""

    __slots__ = ("name", "kind", "parent", "children", "depth", "aside", "asides", "article", "size", "spared", "inline", "path")

    def __init__(self, name: str, words: list[str], parent: _Element | None, inline: bool = False):
        # These two have a meaning in paths, and some class names hold them.
        self.name, self.kind, self.parent = name, ".".join([name, *words]).replace("/", "_").replace("!", "_"), parent
        self.children: list[str] = []
        self.depth = parent.depth + 1 if parent else 0
        #: The nearest article around this element, itself included.
        self.article = self if name in _ARTICLES else parent and parent.article
        self.aside = name in _ASIDE or name == "header" and self.article is None or name not in ("html", "body") and any(map(_is_mark, words))
        # Some sites wrap the whole page in a form, so a form alone doesn't count against an article.
        self.asides = (parent.asides if parent else 0) + (self.aside and name != "form")
        self.size, self.spared, self.inline = 0, False, inline
        self.path: str | None = None if parent else ""

    def full_path(self) -> str:
        """The kinds of all elements down to this one; only final once the page is read."""
        above, element = [], self
        while element.path is None:
            above.append(element)
            element = element.parent
        path = element.path
        for element in reversed(above):
            aside = element.aside and not element.spared
            if element.depth <= DEEPEST:
                path = f"{path}/{element.kind}{'!' if aside else ''}"
            elif aside and not path.endswith("!"):
                path += "!"
            element.path = path
        return path


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and stop of each tag, its slash, lower-case name and attributes.

    Comments, declarations and elements like scripts come whole and without a
    name.  Time is linear for any page: after a tag whose quotes never close,
    the tags of the page end at their first ``>``.
    """
    at, last, pattern = 0, page.rfind(">"), _QUOTED
    while opening := _OPENING.search(page, at):
        start, at = opening.span()
        if opening[0] == "<!--":
            stop = page.find("-->", at)
            at = stop + 3 if stop >= 0 else len(page)
            yield start, at, "", "", ""
        elif start > last:
            continue
        elif opening[0] in ("<!", "<?"):
            at = page.index(">", start) + 1
            yield start, at, "", "", ""
        else:
            tag = pattern.match(page, start)
            if tag is None:
                pattern = _PLAIN
                tag = pattern.match(page, start)
            at, name = tag.end(), tag[2].lower()
            if name in _RAW:
                if not tag[1]:
                    close = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
                    at = page.find(">", close.end()) + 1 if close else 0
                    at = at or len(page)
                name = ""
            yield start, at, tag[1], name, tag[3]


def _spare_main_article(articles: list[_Element]) -> None:
    """Mark the page's main article and all around it as main text: the longest of those in the fewest other parts."""
    element = min((a for a in articles if a.size), key=lambda a: (a.asides, -a.size), default=None)
    while element is not None:
        element.spared = True
        element = element.parent


def blocks(page: str, layouts: list[tuple[str, int]] | None = None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with the path of its element.

    A path names the open elements with their classes; parts that are no main
    text by name are marked with ``!``, unless they hold the page's main
    article.  Character references are decoded and white space is reduced to
    single spaces.  ``layouts`` receives the path of each element with a hash
    of the kinds of its children.
    """
    found: list[tuple[_Element, str]] = []
    text: list[str] = []
    stack, closed, articles = [_Element("", [], None)], [], []
    still_open: dict[str, int] = defaultdict(int)
    at = 0

    def block_at() -> int:
        """The place of the innermost open element that isn't inline."""
        return next(i for i in range(len(stack) - 1, -1, -1) if not stack[i].inline)

    def flush() -> None:
        block = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if block:
            element = stack[block_at()]
            found.append((element, block))
            if element.article and element.asides == element.article.asides:
                element.article.size += len(block)

    def close(depth: int) -> None:
        for element in reversed(stack[depth:]):
            still_open[element.name] -= 1
            if not element.inline:
                closed.append(element)
        del stack[depth:]

    def open_element(element: _Element) -> None:
        still_open[element.name] += 1
        stack.append(element)

    for start, stop, slash, name, attributes in _tags(page):
        # Inline elements are only kept track of where they are adverts and the like, whose text is left out.
        if not stack[-1].inline:
            text.append(page[at:start])
        at = stop
        if not name:
            continue
        if name in _INLINE:
            if slash:
                if stack[-1].inline and still_open[name]:
                    depth = next((i for i in range(len(stack) - 1, block_at(), -1) if stack[i].name == name), 0)
                    if depth:
                        close(depth)
            elif stack[-1].inline or _NAMES.search(attributes):
                element = _Element(name, _names(attributes), stack[-1], inline=True)
                if element.aside or stack[-1].inline:
                    open_element(element)
        elif name == "br":
            text.append(" ")
        elif slash:
            flush()
            if still_open[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
        else:
            flush()
            # Items end where the next begins; a paragraph ends at any other block.
            depth = block_at()
            if name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack[depth].name == name or stack[depth].name == "p":
                close(depth)
            if name in _VOID:
                continue
            element = _Element(name, _names(attributes), stack[-1])
            siblings = stack[-1].children
            if not siblings or siblings[-1] != element.kind:
                siblings.append(element.kind)
            if name in _ARTICLES:
                articles.append(element)
            open_element(element)
    if not stack[-1].inline:
        text.append(page[at:])
    flush()
    close(1)
    _spare_main_article(articles)
    if layouts is not None:
        layouts.extend((e.full_path(), zlib.crc32(" ".join(e.children).encode("utf-8", "surrogatepass"))) for e in closed)
    return [(element.full_path(), block) for element, block in found]


def _names(attributes: str) -> list[str]:
    """All words of the class, id and role attributes."""
    return [w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").split()]


def template_branches(pages: DataFrame, html_col: str = "html", host_col: str = "host") -> DataFrame:
    """One row (host, path) for each branch of a host's merged pages that is template.

    A text on n of a node's m pages has the importance 1 - log n / log m; a
    branch's content importance is the mean over its characters.  Its
    presentation importance is the entropy of its children's layouts.
    """
    ship_package(pages.sparkSession)

    def features(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                layouts: list[tuple[str, int]] = []
                seen = {(path, True, zlib.crc32(t.encode("utf-8", "surrogatepass")) << 20 | min(len(t), 0xFFFFF)): len(t) for path, t in blocks(page or "", layouts) if "!" not in path}
                seen |= {(path, False, layout): 1 for path, layout in layouts if "!" not in path}
                for (path, content, feature), size in seen.items():
                    count = counts[host, path, content, feature]
                    count[0] += 1
                    count[1] = size
            rows = [(*key, *value) for key, value in counts.items()]
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    names = ["host", "path", "content", "feature", "n", "size"]
    schema = pa.schema(zip(names, [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]))
    found = pages.select(host_col, html_col).mapInArrow(features, "host string, path string, content boolean, feature bigint, n bigint, size bigint")
    found = found.groupBy("host", "path", "content", "feature").agg(F.sum("n").alias("n"), F.max("size").alias("size"))
    # The sums that both kinds of importance need, so that one row per feature is all that moves.
    log_n = F.log(F.col("n").cast("double"))
    nodes = found.groupBy("host", "path", "content").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.col("size")).alias("weight"),
        F.sum(F.col("n") * F.col("size") * log_n).alias("shared"),
    )
    # Each node counts for all branches that hold it, but its layout only for its own.
    full = F.log(F.greatest("pages", F.lit(2)).cast("double"))
    steps, layout = F.split("path", "/"), ~F.col("content")
    depths = F.when(F.col("content"), F.sequence(F.lit(2), F.size(steps))).otherwise(F.array(F.size(steps)))
    branches = nodes.where("path <> ''").select("*", full.alias("full"), F.explode(depths).alias("depth"))
    branches = branches.groupBy("host", F.array_join(F.slice(steps, 1, F.col("depth")), "/").alias("path")).agg(
        F.sum(F.when(F.col("content"), F.col("weight") - F.col("shared") / F.col("full"))).alias("important"),
        F.sum(F.when(F.col("content"), F.col("weight"))).alias("weight"),
        F.coalesce(F.max(F.when(layout, F.col("pages"))), F.max("pages")).alias("pages"),
        F.coalesce(F.max(F.when(layout, 1 - F.col("shared") / F.greatest("weight", F.lit(1)) / F.col("full"))), F.lit(0.0)).alias("entropy"),
        # An article is main text even where many pages show the same one.
        F.max(F.col("content") & F.col("path").rlike(_ARTICLE_PATH)).alias("article"),
    )
    importance = _PRESENTATION * F.col("entropy") + (1 - _PRESENTATION) * F.col("important") / F.greatest("weight", F.lit(1))
    return branches.where(~F.col("article") & (F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "path")


def main_text(page: str | None, template: Collection[str] = ()) -> str:
    """The blocks of a page outside its site's template, one per line."""
    template, kept = frozenset(template), {}
    found = blocks(page or "")
    for path in {path for path, _ in found}:
        kept[path] = "!" not in path and template.isdisjoint(accumulate(path.split("/"), "{}/{}".format))
    return "\n".join(text for path, text in found if kept[path])


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` plus the main text of each whole page; empty if the html is null or holds none.

    Pages without a url count as one site.  Repeated rows are treated alike.
    Time is linear in a page's length, however broken its markup.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.withColumn("__host", host)
    templates = template_branches(hosted, html_col, "__host").groupBy(F.col("host").alias("__host")).agg(F.collect_list("path").alias("__template"))
    templates = staged(templates, "site-templates")

    @F.arrow_udf("string")
    def text_of(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(h, t or ()) for h, t in zip(html.to_pylist(), template.to_pylist())], pa.string())

    return hosted.join(templates, "__host", "left").withColumn(to, text_of(F.col(html_col), F.col("__template"))).drop("__host", "__template")
