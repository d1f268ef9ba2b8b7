"""Extract the main text of web pages by the container its host agrees on.

Every page's containers are scored by the running text they hold.  The whole
article around the best one gives a vote to its path: the tags and classes from
the body down, without numbers.  The votes are counted per host.  Each page is then
read again, and the text comes from the container at its host's winning path.  A
page that holds little of its text there, or has no host, falls back on its own
article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.columns import named, stored

# Comments, raw text elements and declarations count for nothing; then tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article body center div main section table tbody td".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
LEFT_OUT = set("aside audio button canvas dialog footer form head header iframe menu nav noscript object script "
               "select style svg template textarea title video".split())
# Words in a class, id or role that mark something other than the article.
MARKED_OUT = set("ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments "
                 "complementary consent cookie cookies disqus footer header masthead menu modal nav navbar navigation "
                 "newsletter notice notices popup promo promoted promotion related share sharing sidebar signup social "
                 "sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those in a name; any other word, as in "no-sidebar", makes it a name of something else.
PLACES = set("area articles bar block bottom box buttons col column container global icons inner item items left links "
             "list main outer page panel posts primary right secondary section site slot stories top unit wrap wrapper".split())
# Left out even where they outgrow the article: they have running text of their own.
OWN_TEXT = set("ad ads advert advertisement advertisements adverts aside comment comments complementary consent cookie "
               "cookies disqus footer promo promoted promotion related".split())
# Left out whatever they hold: no text of the page.
NO_TEXT = set("audio button canvas iframe noscript object script select style svg template textarea title video".split())
FAVOURED = set("article content entry main post story text".split())

NEARLY_ALL = 0.95  # of a page's running text
FAIR_SHARE = 0.5  # of the running text in a page's own article


def names_of(attributes: str) -> list[set[str]]:
    """The lower-case words of each name in an element's class, id and role."""
    found = " ".join("".join(m) for m in NAMES.findall(attributes))
    return [set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) for name in found.split()]


def marks_out(names: list[set[str]]) -> set[str]:
    """The words by which a name as a whole marks something other than the article."""
    return set().union(*(name & MARKED_OUT for name in names if name <= MARKED_OUT | PLACES))


def step(tag: str, attributes: str) -> str:
    """An element in a path: its tag and classes without numbers, in order of the alphabet."""
    classes = CLASS.search(attributes) if attributes else None
    names = {re.sub(r"[\d_>-]+", "", c) for c in next(filter(None, classes.groups()), "").lower().split()} if classes else ()
    return ".".join([tag, *sorted(filter(None, names))])


class Container:
    """An element that may hold the article: where it lies among the page's texts, their running length, and its score.

    ``key`` stands for the path, which only the element chosen needs to spell out.
    """

    __slots__ = ("step", "key", "favour", "around", "is_article", "start", "end", "running", "headlines", "score")

    def __init__(self, step: str, favour: float, around: Container | None = None, is_article: bool = False):
        self.step, self.favour, self.around, self.is_article = step, favour, around, is_article
        self.key = path_key([step], around.key) if around else 0
        self.start = self.end = self.running = self.headlines = 0
        self.score = 0.0

    @property
    def path(self) -> str:
        steps, c = [], self
        while c.around:
            steps.append(c.step)
            c = c.around
        return "".join(f">{s}" for s in reversed(steps))


def path_key(steps: list[str], key: int = 0) -> int:
    for s in steps:
        key = hash((key, s))
    return key


def containers(html: str) -> tuple[list[Container], list[str]]:
    """All containers of a page in order, and its texts but for parts left out; a container has a stretch of them.

    An element that would be left out but holds most of the page's running text
    is a wrapper: it stays, and only the marked parts inside it are left out.
    """
    kept: set[int] = set()
    while True:
        found, texts, held = read_containers(html, kept)
        wrapper = max(held, key=held.get, default=())
        if 2 * held.get(wrapper, 0) <= found[0].running + sum(held.values()):
            return found, texts
        kept.update(wrapper)


def read_containers(html: str, kept: set[int]) -> tuple[list[Container], list[str], dict[tuple[int, ...], int]]:
    """The containers and texts, and the length of the running text in each part left out that might be a wrapper.

    A part is given by where it and the parts around it begin; those in ``kept``
    stay.  A text counts in full for the container right around it and half as
    much for each one further up; links do not count.  Missing end tags end with
    the element around them.
    """
    root = Container("", 0.5)
    found, stack, open_ = [root], [], [root]  # stack: (tag, container or None, whether left out)
    out: list[int] = []  # where the parts left out around this place begin; -1 for one that is no wrapper
    held: dict[tuple[int, ...], int] = {}
    texts: list[str] = []
    depths: Counter[str] = Counter()  # open elements by tag
    links = at = running = headlines = 0
    size = len(html)
    if html.rfind("<") > html.rfind(">"):
        html += ">"  # ends a tag that the page leaves open, so that no search for an end runs on in vain

    def end(container: Container) -> None:
        container.end = len(texts)
        container.running, container.headlines = running - container.running, headlines - container.headlines
        if container.around:
            container.around.score += container.score / 2

    def close(depth: int) -> None:
        nonlocal links
        for tag, container, skipped in reversed(stack[depth:]):
            if skipped:
                out.pop()
            links -= tag == "a"
            depths[tag] -= 1
            if container:
                end(open_.pop())
        del stack[depth:]

    for m in MARKUP.finditer(html):
        if m.start() > at and not out:
            texts.append(unescape(html[at:m.start()]))
            if not links and (n := len(texts[-1].strip())):
                running += n
                open_[-1].score += n
        elif m.start() > at and not links and -1 not in out:
            held[tuple(out)] = held.get(tuple(out), 0) + len(html[at:m.start()].strip())
        at = m.end()
        tag = m[3] or m[6]
        if not tag:
            continue
        tag, attributes = tag.lower(), m[4] or m[7] or ""
        if tag not in INLINE and not out:
            texts.append(" ")
        if m[2] or m[5]:
            for depth in range(len(stack) - 1, -1, -1) if depths[tag] else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if stack[depth][0] in CONTAINERS and tag not in CONTAINERS and tag not in LEFT_OUT:
                    break  # a stray end tag does not reach out of its container
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in ("td", "tr", "li", "p", "a", "option", "dt", "dd"):
                # These end where the next of their kind begins.
                for depth in range(len(stack) - 1, -1, -1) if depths[tag] else ():
                    if stack[depth][0] == tag:
                        close(depth)
                        break
                    if stack[depth][0] not in INLINE and stack[depth][0] not in ("td", "p"):
                        break
            names = names_of(attributes) if attributes else []
            marks = marks_out(names) if tag not in ("html", "body") else set()
            skipped = (tag in LEFT_OUT or bool(marks)) and m.start() not in kept
            container = None
            if tag in CONTAINERS and not skipped and not out:
                is_article = tag in ("article", "main")
                container = Container(step(tag, attributes), 1.5 if is_article or FAVOURED & set().union(*names) else 1.0,
                                      open_[-1], is_article)
                container.start, container.running, container.headlines = len(texts), running, headlines  # so far
                found.append(container)
                open_.append(container)
            headlines += tag == "h1" and not out
            stack.append((tag, container, skipped))
            depths[tag] += 1
            if skipped:
                out.append(-1 if tag in NO_TEXT or OWN_TEXT & {tag, *marks} else m.start())
            links += tag == "a"
    if not out:
        texts.append(unescape(html[at:size]))
        root.score += len(html[at:size].strip())
        running += len(html[at:size].strip())
    close(0)
    end(root)
    return found, texts, held


def whole_article(found: list[Container]) -> Container:
    """The container with the whole article around the best-scored text.

    That is the nearest article or main element, if possible one with a headline,
    or else the smallest container with all headlines and nearly all running text.
    """
    page, c = found[0], max(found, key=lambda c: c.score * c.favour)
    around = [c]
    while c := c.around:
        around.append(c)
    if articles := [c for c in around if c.is_article]:
        return next((c for c in articles if c.headlines), articles[0])
    return next(c for c in around if c.headlines == page.headlines and c.running >= NEARLY_ALL * page.running)


def main_text(html: str | None, path: str | None = None) -> str:
    """The page's text at ``path`` if that is a fair share of it, else its own article."""
    found, texts = containers(html or "")
    own = whole_article(found)
    text_of = lambda chosen: " ".join(" ".join("".join(texts[c.start:c.end]) for c in chosen).split())
    key = path_key(path.split(">")[1:]) if path else None
    chosen = [c for c in found if c.key == key]
    fair = sum(c.running for c in chosen) >= FAIR_SHARE * own.running
    return fair and text_of(chosen) or text_of(c for c in found if c.key == own.key)


def host_of(url: Column) -> Column:
    """The host in lower case; null if the text has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """(site, path): the container path that most pages of a host hold their text in; ties by path."""
    @F.arrow_udf("string")
    def vote(htmls: pa.Array) -> pa.Array:
        return pa.array([whole_article(containers(h.as_py() or "")[0]).path for h in htmls], pa.string())

    votes = pages.where("host is not null").select("host", vote("html").alias("path")).groupBy("host", "path").count()
    return votes.groupBy(F.col("host").alias("site")).agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """page_id, url, main text and its length in characters, for every page.

    White space within and between blocks becomes one space.  A null or empty page
    has an empty text.  One row comes out for each row that goes in.
    """
    rows = pages.select(named(id_column).alias("page_id"), named(url_column).alias("url"), named(html_column).alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url")))
    winners = stored(winning_paths(rows), "extraction_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), path.as_py()) for html, path in zip(batch["html"], batch["path"])]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    known = rows.join(winners, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "path")
    return known.mapInArrow(extract, T.StructType([
        known.schema["page_id"], known.schema["url"], T.StructField("text", T.StringType()),
        T.StructField("n_chars", T.LongType())]))
