"""The main text of web pages, by a style tree per site.

The pages of a host are merged into one tree: a node is an element path (tags
with their classes), and it remembers how its content is spread over pages. A
node whose content hardly varies has a low entropy and is part of the site's
frame, whatever its tags are called, and so is a block that most pages repeat in
one node. Both go inside marked articles too. Tags, roles and class names are
added evidence: menus, adverts and the like always go, and where a page marks its
article, only that is searched. Copies of one article count as one page, so they
do not make it frame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.marts import BROADCAST_ROW_LIMIT
from mercato.session import cut_lineage

# What an element is: frame for sure, frame by its class names only, unknown, article.
FRAME, NAMED, PLAIN, ARTICLE = 0, 1, 2, 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s"'>]+)))?""")

# Elements without an end tag, inside a line, and with content that is no text.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_RAW = set("iframe math noembed noframes noscript object script select style svg template textarea title".split())
_FRAME_TAGS = set("aside button dialog footer form head header menu nav".split()) | _RAW
_ARTICLE_TAGS = {"article", "main"}
_FRAME_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class names that tell of frame, and words that go along with them. Other
# words tell of something else: `related-work` and `search-engines` are topics, and
# `has-sidebar` speaks of another element.
_FRAME_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|header|"
    r"masthead|cookies?|consent|notices?|popup|modal|newsletter|subscribe|comments?|disqus|respond|replies|share|"
    r"sharing|social|related|widget|toolbar|pagination|login|search",
    re.IGNORECASE,
)
_COMPANIONS = set(
    "area articles bar block bottom box button buttons container content count form icons inner item items left link "
    "links list main media outer page panel posts primary right row secondary section site slot stories thread top "
    "unit wrap wrapper".split()
)
_HEADINGS = {f"h{level}" for level in range(1, 7)}
# A start tag ends an open element of its own kind, up to the container.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}


def _names_frame(names: str) -> bool:
    """Whether a class or id consists of words for frame."""
    for name in names.split():
        words = [word for word in re.split(r"[_-]+|\d+", name) if word]
        frame = [bool(_FRAME_WORD.fullmatch(word)) for word in words]
        if any(frame) and all(known or word.lower() in _COMPANIONS for known, word in zip(frame, words, strict=True)):
            return True
    return False


def _label(tag: str, attributes: str) -> tuple[str, int | None]:
    """A node's name in the style tree, and the role that it names itself."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    names = " ".join(found.get(key, "") for key in ("class", "id"))
    is_article = tag in _ARTICLE_TAGS or found.get("role", "").lower() in _ARTICLE_TAGS
    if tag in _FRAME_TAGS or "hidden" in found or found.get("role", "").lower() in _FRAME_ROLES:
        role = FRAME
    elif tag not in ("html", "body") and _names_frame(names):
        role = NAMED
    else:
        role = ARTICLE if is_article else None
    return f"{tag}.{found['class']}" if found.get("class") else tag, role


def text_blocks(html: str) -> Iterator[tuple[int, str, str]]:
    """The text blocks of a page in order: role, element path, text.

    Character references are decoded and white space is single. Missing end
    tags are supplied as browsers do; what lies in frame elements is left out.
    An article inside an element that only its class names call frame counts,
    unless that element is part of an article itself, as comments are.
    """
    stack: list[tuple[str, str, int]] = [("", "", PLAIN)]
    pieces: list[str] = []
    place = stack[0]
    at = 0

    def block() -> Iterator[tuple[int, str, str]]:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield place[2], place[1], text

    def close(tags: set[str], limits: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in limits:
                return

    while match := _TOKEN.search(html, at):
        if match.start() > at and stack[-1][2] >= PLAIN:
            pieces.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in _INLINE:
            yield from block()
        elif tag == "br":
            pieces.append(" ")
        if match[1]:
            close({tag})
        elif tag not in _VOID:
            if tag not in _INLINE:
                close({"p"}, {"table", "td", "th", "button", "object"})
            if tag in _SIBLINGS:
                close(*_SIBLINGS[tag])
            label, role = _label(tag, match[3])
            above = stack[-1]
            if role is None or above[2] == FRAME or (above[2] == NAMED and role != ARTICLE):
                role = above[2]
            elif role == NAMED and any(entry[0] == "article" for entry in stack):
                role = FRAME
            stack.append((tag, f"{above[1]}/{label}" if tag not in _INLINE else above[1], role))
            if tag in _RAW and not match[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        if tag not in _INLINE:
            place = stack[-1]
    if stack[-1][2] >= PLAIN:
        pieces.append(html[at:])
    yield from block()


def _number(*parts: str) -> int:
    """A 64-bit fingerprint."""
    data = "\0".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _candidates(blocks: list[tuple[int, str, str]]) -> list[tuple[int, str, str]]:
    """The blocks of the article; all where a page marks none."""
    return [block for block in blocks if block[0] == ARTICLE] or blocks


def main_text(html: str | None, frame: set[int]) -> str:
    """The article's blocks, or all where a page marks no article, but for
    those that the site's frame holds: by their path, or by path and text.

    A heading in a marked article goes only with what it stands above: many
    articles of a site may well have the same one.
    """
    kept: list[str] = []
    below = False
    for role, path, text in reversed(_candidates(list(text_blocks(html or "")))):
        stays = not frame or (_number(path) not in frame and _number(path, text) not in frame)
        if role == ARTICLE and path.rpartition("/")[2].partition(".")[0] in _HEADINGS:
            stays = stays or below
        else:
            below = stays
        if stays:
            kept.append(text)
    return "\n".join(reversed(kept))


def _page_nodes(html: str | None) -> dict:
    """A page's article as a fingerprint, and the contents of its nodes: the
    whole content and each distinct block, which are one where a node has one."""
    blocks = list(text_blocks(html or ""))
    contents: dict[str, list[str]] = {}
    for _, path, text in blocks:
        contents.setdefault(path, []).append(text)
    nodes = []
    for path, texts in contents.items():
        node, whole = _number(path), _number(path, "\n".join(texts))
        parts = {_number(path, text) for text in texts}
        nodes.extend({"node": node, "content": part, "whole": int(part == whole), "part": 1} for part in parts)
        if whole not in parts:
            nodes.append({"node": node, "content": whole, "whole": 1, "part": 0})
    return {"article": _number(*(text for _, _, text in _candidates(blocks))), "nodes": nodes}


def site_frames(pages: DataFrame, least_importance: float, least_pages: int) -> DataFrame:
    """host, number: the low-importance nodes of each host's style tree, and
    the low-importance blocks of its other nodes, as fingerprints.

    A node's importance is the entropy of its content over the pages that have
    it, as a share of the largest possible. A block's importance is the share
    of those pages that lack it.
    """

    @F.pandas_udf("article long, nodes array<struct<node: long, content: long, whole: int, part: int>>")
    def tree(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_page_nodes(page) for page in html], columns=["article", "nodes"])

    distinct = pages.select("host", tree("html").alias("tree")).select("host", "tree.*").dropDuplicates(["host", "article"])
    held = cut_lineage(
        distinct.select("host", F.inline("nodes"))
        .groupBy("host", "node", "content")
        .agg(F.sum("whole").alias("whole"), F.sum("part").alias("part"))
    )
    n = F.col("whole")
    spread = held.where(n > 0).groupBy("host", "node").agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("sum"))
    spread = spread.where(F.col("pages") >= least_pages)
    importance = (F.log("pages") - F.col("sum") / F.col("pages")) / F.log("pages")
    repeated = held.where(F.col("part") >= least_pages).join(spread, ["host", "node"])
    return spread.where(importance < least_importance).select("host", F.col("node").alias("number")).union(
        repeated.where(1 - F.col("part") / F.col("pages") < least_importance).select("host", "content")
    )


def extract_main_text(pages: DataFrame, least_importance: float = 0.5, least_pages: int = 4) -> DataFrame:
    """One row per page: page_id, url, text.

    Null html gives an empty text; pages with a null url, or one without a
    host, share one tree. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    frames = cut_lineage(site_frames(hosted, least_importance, least_pages))
    by_host = frames.groupBy("host").agg(F.collect_set("number").alias("frame"))
    if frames.count() <= BROADCAST_ROW_LIMIT:
        by_host = F.broadcast(by_host)

    @F.pandas_udf("string")
    def extract(html: pd.Series, frame: pd.Series) -> pd.Series:
        return pd.Series([
            main_text(page, set(paths) if isinstance(paths, np.ndarray) else set())
            for page, paths in zip(html, frame, strict=True)
        ], dtype=object)

    return hosted.join(by_host, "host", "left").select("page_id", "url", extract("html", "frame").alias("text"))
