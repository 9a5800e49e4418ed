"""Main text of web pages, without the templates of their sites.

Every element's subtree is hashed from its tags and text.  Spark counts, per host and
per section of a host, on how many pages each subtree occurs; subtrees that recur on
most pages of either are its template and are deleted.  Elements whose tag or class says that they are
no article text (menus, adverts, forms, comments) go as well, unless the article or
most of the page's text is in them, and where a page marks its article, only that is
read.  Within the article a recurring heading or paragraph, such as a byline, stays,
and so does a section that is merely called like a menu.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import scratch_path

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10
BROADCAST_SUBTREES = 2_000_000  # hashes of 8 bytes
#: Parameters of an address that follow visitors and do not choose a page.
TRACKING = r"(?:utm_\w+|gclid|gclsrc|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|twclid|mc_[ce]id|_ga|_gl|phpsessid|jsessionid)"

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
NEVER_TEXT = RAW | frozenset("head button select svg math object canvas audio video".split())
NAMED_PARTS = frozenset("nav header footer aside menu dialog".split())
NOT_TEXT = NEVER_TEXT | NAMED_PARTS - {"header"} | {"form"}
NOT_TEXT_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo promoted
    related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
NOT_TEXT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Elements that can be a part of their own within an article; others are its headings, paragraphs and phrases.
PARTS = frozenset("aside details div dl fieldset figure footer menu nav ol section table ul".split())
#: Class and id names say nothing on headings, code and phrases: sites derive them from the words there.
NAMELESS = frozenset("h1 h2 h3 h4 h5 h6 pre".split())
#: Parts with these ids consist of links.  An article's section may bear the same name and consist of prose.
LINK_LISTS = frozenset("breadcrumb breadcrumbs menu nav navbar navigation related share sharing social toolbar widget".split())
PART_WORDS = frozenset("area body bottom box container form list section slot thread top wrap wrapper".split())
#: An element of the first kind ends an open one of the second kind, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_text(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element may hold article text, by its tag, role, class and id; None if its text must tell."""
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return False
    return tag in ("html", "body", "article", "main") or _is_named_text(tag, attributes, in_article)


def _is_named_text(tag: str, attributes: str, in_article: bool = False) -> bool | None:
    if "=" not in attributes:
        return True
    verdict: bool | None = True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "role":
            if value in NOT_TEXT_ROLES:
                return False
        elif tag in BLOCKS and tag not in NAMELESS:
            words = set(re.split(r"[\s_-]+", value))
            if words.isdisjoint(NOT_TEXT_NAMES):
                continue
            others = {w for w in words - NOT_TEXT_NAMES - PART_WORDS if not w.isdigit()}
            if name == "class" or not in_article or not others and words.isdisjoint(LINK_LISTS):
                return False
            verdict = None
    return verdict


class Page:
    """What one pass over a page's markup finds.

    ``pieces`` are texts in page order with None where a block starts or ends;
    ``subtrees`` are ``(hash, first piece, end, tag)`` of elements with text;
    ``articles`` are the spans of elements that hold the article.  Where an element
    that would be hidden turns out to wrap the article, a second pass reads it.
    """

    def __init__(self, html: str):
        self._wrappers: frozenset[int] = frozenset()
        self._read(html)
        if wrappers := self._find_wrappers():
            self._wrappers = wrappers
            self._read(html)

    def _read(self, html: str) -> None:
        self.pieces: list[str | None] = []
        self.subtrees: list[tuple[int, int, int, str]] = []
        self.articles: list[tuple[int, int]] = []
        self._open: list[tuple[str, int, list[str]]] = []  # tag, first piece, contents for the hash
        self._hidden = 0  # depth of the outermost open element that holds no article text
        self._never = 0  # depth of the outermost open element that can't wrap an article
        self._links = 0  # open links
        self._chars = 0  # characters so far that are neither in links nor in elements that can't wrap an article
        self._linked = 0  # characters so far that are in links
        self._articles_open = 0
        # Open elements that look like no text: depth, number, characters and linked characters before, whether text must tell.
        self._suspects: list[tuple[int, int, int, int, bool]] = []
        self._n_suspects = 0
        # Closed ones, inner before outer: tag, number, characters, and linked characters if text must tell.
        self._measured: list[tuple[str, int, int, int | None]] = []
        self._around_article: set[int] = set()
        self._marked: set[str] = set()
        at, length = 0, len(html)
        while at < length:
            tag = MARKUP.search(html, at)
            self._text(html[at:tag.start() if tag else length])
            if tag is None:
                break
            at = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._end(name)
                continue
            self._start(name, tag[3] or "")
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(html, at)
                at = end.start() if end else length
        while self._open:
            self._close()

    def _find_wrappers(self) -> frozenset[int]:
        """Elements around the article, and those with more text of their own than the rest of the page has.

        Sections of the article that are only called like a list of links count too if most of their text is prose.
        Hidden parts inside an element are not its own text, so a list of comments stays hidden.
        Tags such as nav and footer say what they hold, however long it is.
        """
        wrappers, hidden = set(), []  # hidden: number and hidden characters of elements whose parent is not reached yet
        for tag, number, chars, linked in self._measured:
            inside = 0
            while hidden and hidden[-1][0] > number:
                inside += hidden.pop()[1]
            is_prose = linked is not None and chars - inside > linked
            if is_prose or number in self._around_article or tag not in NAMED_PARTS and chars - inside > self._chars - chars:
                wrappers.add(number)
                hidden.append((number, inside))
            else:
                hidden.append((number, chars))
        return frozenset(wrappers)

    def _note_article(self, tag: str, attributes: str) -> None:
        """Remember what is open around the page's main element, and around the first article, in it if there is one."""
        if tag in self._marked or tag == "article" and not _is_named_text(tag, attributes):
            return
        if tag == "main":
            self._around_article.clear()
            self._marked.discard("article")
        elif "main" in self._marked and not any(t == "main" for t, _, _ in self._open):
            return
        self._marked.add(tag)
        self._around_article.update(number for _, number, *_ in self._suspects)

    def _text(self, text: str) -> None:
        if not self._never and not text.isspace():
            if self._links:
                self._linked += len(text)
            else:
                self._chars += len(text)
        if text and not self._hidden:
            text = unescape(text)
            self.pieces.append(text)
            if self._open:
                self._open[-1][2].append(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text("\n")
            return
        if tag in BLOCKS:
            self._end_open({"p"}, BLOCKS - {"p"})
            self._break()
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in EMPTY:
            return
        in_article = self._articles_open > 0
        if tag in ("article", "main"):
            self._articles_open += 1
            if not self._never:
                self._note_article(tag, attributes)
        self._open.append((tag, len(self.pieces), []))
        self._links += tag == "a"
        is_text = self._never or _is_text(tag, attributes, in_article)
        if is_text:
            return
        if tag in NEVER_TEXT:
            self._never = len(self._open)
        else:
            self._n_suspects += 1
            self._suspects.append((len(self._open), self._n_suspects, self._chars, self._linked, is_text is None))
            if self._n_suspects in self._wrappers:
                return
        self._hidden = self._hidden or len(self._open)

    def _end(self, tag: str) -> None:
        if any(t == tag for t, _, _ in self._open):
            self._end_open({tag}, frozenset())
        elif tag in BLOCKS:
            self._break()

    def _end_open(self, tags, within) -> None:
        """Close the innermost open element among ``tags`` and all inside it, if no element of ``within`` is nearer."""
        for depth in range(len(self._open) - 1, -1, -1):
            tag = self._open[depth][0]
            if tag in tags:
                while len(self._open) > depth:
                    self._close()
                return
            if tag in within:
                return

    def _close(self) -> None:
        tag, first, contents = self._open.pop()
        self._links -= tag == "a"
        self._articles_open -= tag in ("article", "main")
        if self._never > len(self._open):
            self._never = 0
        if self._suspects and self._suspects[-1][0] > len(self._open):
            _, number, chars, linked, text_tells = self._suspects.pop()
            self._measured.append((tag, number, self._chars - chars, self._linked - linked if text_tells else None))
        if self._hidden > len(self._open):
            self._hidden = 0
            return
        if self._hidden:
            return
        if tag in ("article", "main"):
            self.articles.append((first, len(self.pieces)))
        if any(contents):
            subtree = xxhash.xxh64_intdigest("\x00".join([tag, *contents])) - (1 << 63)
            self.subtrees.append((subtree, first, len(self.pieces), tag))
            if self._open:
                self._open[-1][2].append(str(subtree))
        if tag in BLOCKS:
            self._break()

    def _break(self) -> None:
        if not self._hidden and self.pieces and self.pieces[-1] is not None:
            self.pieces.append(None)

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks of the article, or of the page if none is marked, without template subtrees.

        Of an article only whole parts can be template.
        """
        wanted = bytearray(len(self.pieces)) if self.articles else bytearray(b"\x01") * len(self.pieces)
        for start, end in self.articles:
            wanted[start:end] = b"\x01" * (end - start)
        for subtree, start, end, tag in self.subtrees:
            if subtree in template and (tag in PARTS or not self.articles):
                wanted[start:end] = bytes(end - start)
        blocks, block = [], []
        for piece, keep in zip([*self.pieces, None], [*wanted, 1]):
            if piece is None:
                if words := "".join(block).split():
                    blocks.append(" ".join(words))
                block = []
            elif keep:
                block.append(piece)
        return "\n".join(blocks)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def page_of(url: Column) -> Column:
    """The address without its fragment and tracking parameters."""
    tracked = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), rf"(?i)(?<=[?&]){TRACKING}(?:=[^&]*)?(?:&|$)", "")
    return F.regexp_replace(tracked, "[?&]+$", "")


def section_of(url: Column) -> Column:
    """The first folder of the address's path, empty for pages outside folders."""
    return F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/+([^/?#]+)/", 1), F.lit(""))


@F.pandas_udf(T.ArrayType(T.LongType()))
def subtrees_of(pages: pd.Series) -> pd.Series:
    return pd.Series([sorted({s for s, *_ in Page(html or "").subtrees}) for html in pages], dtype=object)


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``(host, templates)``: per section the subtrees on at least ``share`` of its pages and on ``min_pages`` of them.

    ``templates`` has pairs of ``section`` and ``subtrees``; a null section is the
    whole host.  A page is counted once however often it was fetched.  Pages
    without a host have no site and no template.
    """
    addresses = pages.select("html", host_of(F.col("url")).alias("host"), section_of(F.col("url")).alias("folder"),
                             F.xxhash64(page_of(F.col("url"))).alias("page")).where("host != ''")
    # A page lies in one folder, so the counts of a host's folders add up to the host's.
    scopes = F.explode(F.when(F.col("folder") == "", F.array(F.lit(None).cast("string")))
                       .otherwise(F.array(F.lit(None), "folder"))).alias("section")
    of_pages = (addresses.groupBy("host", "folder").agg(F.count_distinct("page").alias("n"))
                .select("host", scopes, "n").groupBy("host", "section").agg(F.sum("n").alias("of_pages")))
    recurring = (addresses.select("host", "folder", "page", F.explode(subtrees_of("html")).alias("subtree")).distinct()
                 .groupBy("host", "folder", "subtree").agg(F.count("*").alias("n"))
                 .select("host", scopes, "subtree", "n").groupBy("host", "section", "subtree")
                 .agg(F.sum("n").alias("n_pages")).where(F.col("n_pages") >= min_pages)).alias("found")
    same_scope = (F.col("found.host") == F.col("all.host")) & F.col("found.section").eqNullSafe(F.col("all.section"))
    return (recurring.join(of_pages.alias("all"), same_scope).where(F.col("n_pages") >= share * F.col("of_pages"))
            .groupBy("found.host", "found.section").agg(F.collect_set("subtree").alias("subtrees"))
            .groupBy("host").agg(F.collect_list(F.struct("section", "subtrees")).alias("templates")))


def main_text(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``pages`` with the new column ``text``: blocks in page order, one per line, empty if there are none.

    Null html counts as empty.  Character references are decoded and white space
    within a block becomes one space.  A column ``text`` of ``pages`` is replaced.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "site_templates")
    site_templates(pages, share, min_pages).write.parquet(path)
    templates = spark.read.parquet(path)
    hashes_of = lambda of_section: F.flatten(F.transform(of_section, lambda t: t["subtrees"]))
    if (templates.agg(F.sum(F.size(hashes_of(F.col("templates"))))).first()[0] or 0) <= BROADCAST_SUBTREES:
        templates = F.broadcast(templates)

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(html or "").text(frozenset() if t is None else frozenset(t.tolist()))
                          for html, t in zip(htmls, templates)], dtype=object)

    of_page = F.filter(templates["templates"], lambda t: t["section"].isNull() | (t["section"] == section_of(pages["url"])))
    columns = {name: pages[f"`{name}`"] for name in pages.columns}
    return (pages.join(templates, host_of(pages["url"]) == templates["host"], "left")
            .select(*(columns | {"text": text_of(pages["html"], hashes_of(of_page)).alias("text")}).values()))
