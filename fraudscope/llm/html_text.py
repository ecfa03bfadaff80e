"""Main text of web pages by host-wide consensus on the article's place.

Each page scores its containers and votes for the path of the best one, written
as tags and classes with digits generalised.  Spark counts the votes per host,
and every page is read again at its host's winning path.  A page without that
path uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S
)
NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = frozenset("script style textarea noscript template iframe svg".split())
DROPPED = frozenset("head nav footer aside form button select dialog".split())
CONTAINERS = frozenset("html body main article section div td table ul ol li header figure details blockquote dl".split()) | DROPPED
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre tr th dt dd hr address figcaption summary caption tbody thead".split())
# Words in a class, id or role that mark a part as no article text.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|comments?|disqus|repl(?:y|ies)"
    r"|side-?bar|menu|nav\w*|breadcrumbs?|footer|site-header|masthead|related|shar(?:e|ing)(?=$|\s|[_-](?:bar|box|buttons?|icons?|links?|tools?|widget|wrap\w*))|social|newsletter|subscribe|signup|login)(?:$|[\s_-])",
    re.I,
)
# Says what a container has or lacks, not what it is.
TRAIT = re.compile(r"(?<![^\s])(?:has|have|no|with|without)[_-]\S*", re.I)
# Why a container counts as boilerplate: for being a form, for its name, or for its tag.
FORM, NAMED, TAGGED = 1, 2, 3
# Characters from which a line is taken for a sentence, not for a label or a title.
SENTENCE = 80
# Elements whose text belongs to the article even if it is short.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
# Containers that can be the place of an article without an article or main element.
PLACES = frozenset("html body div section form".split())
NEARLY_ALL = 0.9

# A text block: the path of its containers, its text, and whether it is a heading, a paragraph or a sentence.
Block = tuple[tuple[str, ...], str, bool]


def lift_marks(parents: list[int], tags: list[str], marks: list[int], lines: list[tuple[int, str]]) -> list[bool]:
    """Whether each container is boilerplate, once the marks of those around the page's text are lifted.

    From the outermost marked containers inwards, a mark is lifted if the container
    holds an article longer than all text outside marks, or most of the page's text.
    Comments, notices and menus can be longer than a short article: once an article
    has text outside marks, nothing beside it is lifted, and for its length a named
    container is lifted only if there are no more than a few labels outside.
    """
    held, bare, article = ([0] * len(tags) for _ in range(3))
    fixed, in_article, in_main = ([False] * len(tags) for _ in range(3))
    for i, up in enumerate(parents):
        fixed[i] = marks[i] == TAGGED or (up >= 0 and fixed[up])
        in_article[i] = tags[i] == "article" or (up >= 0 and in_article[up])
        in_main[i] = tags[i] in ("article", "main") or (up >= 0 and in_main[up])
    for i, line in lines:
        if i >= 0:
            held[i] += len(line)
            bare[i] += 0 if fixed[i] else len(line)
    total = sum(len(line) for i, line in lines if i < 0 or not fixed[i])
    for i in range(len(tags) - 1, -1, -1):
        if tags[i] in ("article", "main"):
            article[i] = held[i]
        if (up := parents[i]) >= 0:
            held[up] += held[i]
            bare[up] += bare[i]
            article[up] = max(article[up], article[i])
    while True:
        dropped: list[bool] = []
        for i, up in enumerate(parents):
            dropped.append(marks[i] > 0 or (up >= 0 and dropped[up]))
        outside = [(i, len(line)) for i, line in lines if i < 0 or not dropped[i]]
        length = sum(n for _, n in outside)
        sentences = any(n >= SENTENCE for _, n in outside)
        has_article = any(i >= 0 and in_article[i] for i, _ in outside)
        has_main = any(i >= 0 and in_main[i] for i, _ in outside)
        lifted = [
            i
            for i, up in enumerate(parents)
            if marks[i]
            and not (up >= 0 and dropped[up])
            and (
                (article[i] > length and not has_article)
                or (
                    marks[i] != TAGGED
                    and 2 * bare[i] > total
                    and (in_main[i] or not has_main)
                    and (marks[i] == FORM or (not sentences and bare[i] > 9 * length))
                )
            )
        ]
        if not lifted:
            return dropped
        for i in lifted:
            marks[i] = 0


def is_boilerplate(names: dict[str, str]) -> bool:
    """Whether a class, id or role names something other than article text."""
    return any(BOILERPLATE.search(TRAIT.sub("", v)) for v in names.values())


def article_blocks(page: str) -> list[Block]:
    """Text blocks outside boilerplate, in page order."""
    text: list[str] = []
    lines: list[tuple[int, str]] = []  # number of the container, text
    prose: list[bool] = []
    block = ""
    parents: list[int] = []
    tags: list[str] = []
    paths: list[tuple[str, ...]] = []  # generalised names
    marks: list[int] = []
    stack: list[int] = []
    named = -1  # a paragraph or the like whose name marks it, held as a container of its own

    def close_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((named if named >= 0 else stack[-1] if stack else -1, line))
            prose.append(block in PROSE or len(line) >= SENTENCE)

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        text.append(page[at : found.start()] if found else page[at:])
        if not found:
            break
        at = found.end()
        closing, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        named = -1
        block = "" if closing else tag
        names = {} if closing else {k.lower(): a or b or c for k, a, b, c in NAME.findall(rest or "")}
        if tag not in CONTAINERS:
            if is_boilerplate(names):
                parents.append(stack[-1] if stack else -1)
                paths.append(paths[stack[-1]] if stack else ())
                tags.append(tag)
                marks.append(NAMED)
                named = len(tags) - 1
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if tags[stack[i]] == tag:
                    del stack[i:]
                    break
            continue
        mark = 0
        if tag in DROPPED:
            mark = FORM if tag == "form" else TAGGED
        elif tag == "header" and not any(tags[i] in ("article", "main") for i in stack):
            mark = TAGGED
        if mark in (0, FORM) and tag not in ("html", "body", "article", "main"):
            if is_boilerplate(names):
                mark = NAMED
        label = ".".join([tag, *sorted(re.sub(r"\d+", "0", names.get("class", "")).split())])
        parents.append(stack[-1] if stack else -1)
        paths.append((*(paths[stack[-1]] if stack else ()), label))
        tags.append(tag)
        marks.append(mark)
        stack.append(len(tags) - 1)
    close_block()
    dropped = lift_marks(parents, tags, marks, lines)
    return [(paths[i] if i >= 0 else (), line, p) for (i, line), p in zip(lines, prose) if i < 0 or not dropped[i]]


def is_article(path: tuple[str, ...]) -> bool:
    return bool(path) and path[-1].split(".")[0] in ("article", "main")


def best_path(blocks: list[Block]) -> str:
    """The article or main element with most of the text, else the innermost container that leaves nothing of it out.

    Without such an element, the way leads from the page down to a child as long as
    it holds nearly all text, and only short labels stand beside it.
    """
    held: dict[tuple[str, ...], int] = defaultdict(int)
    prose: dict[tuple[str, ...], int] = defaultdict(int)
    for path, line, told in blocks:
        for depth in range(len(path) + 1):
            held[path[:depth]] += len(line)
            prose[path[:depth]] += told
    articles = [p for p in held if is_article(p) and 2 * held[p] >= held[()]]
    if articles:
        return ">".join(max(articles, key=lambda p: (held[p], len(p))))
    place: tuple[str, ...] = ()
    while True:
        inner = [
            p
            for p in held
            if len(p) == len(place) + 1
            and p[:-1] == place
            and p[-1].split(".")[0] in PLACES
            and held[p] >= NEARLY_ALL * held[place]
            and prose[p] == prose[place]
        ]
        if not inner:
            return ">".join(place)
        place = inner[0]


def text_at(blocks: list[Block], path: str) -> str:
    """Blocks below ``path``, one per line; below the page's own place if there are none.

    A path that ends at no article or main element may leave out a title or lead
    that this page has beside it; then the page's own, wider place counts.
    """
    own = tuple(filter(None, best_path(blocks).split(">")))
    wanted = tuple(filter(None, path.split(">")))
    if not wanted or (not is_article(wanted) and wanted[: len(own)] == own):
        wanted = own
    found = [line for at, line, _ in blocks if at[: len(wanted)] == wanted]
    return "\n".join(found or [line for at, line, _ in blocks if at[: len(own)] == own])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page; empty where a page has none or is null.

    Null urls form a host of their own. Repeated pages are extracted each; an
    empty table gives an empty result; other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [best_path(article_blocks(p)) for p in batch["html"]]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text_at(article_blocks(p), path) for p, path in zip(batch["html"], batch["path"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    votes = rows.select("host", "html").mapInPandas(vote, "host string, path string").where("path != ''")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = counted.groupBy("host").agg(F.max(F.struct("n", "path"))["path"].alias("path"))
    placed = rows.join(winners, "host", "left").select("page_id", "url", "html", F.coalesce("path", F.lit("")).alias("path"))
    texts = placed.mapInPandas(read, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
