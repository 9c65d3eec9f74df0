"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive, tags that part
blocks of text negative, and the contiguous stretch with the largest sum is the article.
What stands beside articles is learnt from pages that mark theirs (an ``article`` or
``main`` element): the more of the words in elements of a name or class lie outside
articles, the more each word and tag in such an element costs.

Well-known names help where nothing was learnt, and inside the stretch.  Menus and forms
count for nothing unless an article lies in them.  Words in regions with a class name such
as sidebar or comments score less, unless the region holds an article or nearly all text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import shared_root

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL,
)
UNCLOSED = re.compile(r"<!(?:--|\[CDATA\[).*", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements whose content is text for programs, not for readers.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe"}
RAW_END = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*>", re.IGNORECASE) for name in RAW}
# Elements and names in class, id or role that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "header"}
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|modal|nav"
    r"|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "wbr",
}
ARTICLE = {"article", "main"}
# Elements whose closing tag may be left out: what a new one closes, and the parents it doesn't reach beyond.
SIBLINGS = {
    "li": (("li",), {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), {"dl"})),
    **dict.fromkeys(("td", "th"), (("td", "th"), {"table", "tr"})),
    "tr": (("tr",), {"table"}),
}
WORD = 1.0
TAG = -0.25
# So many words inside and outside articles are taken for granted of every label.
PRIOR_WORDS = 10.0


class Region:
    """An element with the words that stand in it.

    ``labels`` are its class, id and role names, or its element name if it has none.
    ``aside`` and ``named_aside`` tell whether its element name or one of the others is
    known for holding no article text.
    """

    def __init__(
        self, above: Region | None, labels: list[str], aside: bool = False, named_aside: bool = False, in_article: bool = False
    ) -> None:
        self.above, self.labels, self.aside, self.named_aside, self.in_article = above, labels, aside, named_aside, in_article
        self.words, self.has_article, self.weight, self.penalty = 0, False, 1.0, 0.0


def given_names(attributes: str) -> list[str]:
    """Values of an element's class, id and role."""
    return ["".join(m) for m in NAMES.findall(attributes)] if "=" in attributes else []


def weigh(regions: list[Region]) -> None:
    """Set the weight of a word in each region, from 0 to 1.

    An element that holds an article counts in full, and a menu or form without one not
    at all.  Class names say less: a region named like an aside loses weight the less of
    the page's words it holds, down to nothing at two thirds, and all of it if the page
    marks its article elsewhere.
    """
    page = regions[0]
    for region in regions[1:]:
        if not region.has_article and (region.aside or region.named_aside and page.has_article and not region.in_article):
            region.weight = 0.0
        region.weight = min(region.weight, region.above.weight)
    for region in reversed(regions[1:]):
        if region.weight:
            region.above.words += region.words
    for region in regions[1:]:
        if region.weight and region.named_aside and not region.has_article:
            region.weight = max(0.0, 3 * region.words / max(page.words, 1) - 2)
        region.weight = min(region.weight, region.above.weight)


def parse(page: str) -> tuple[list[tuple[str, str, Region]], list[Region]]:
    """A page's parts as (kind, value, region), and its regions from the outermost on.

    A part is a text, or the open or close tag of an element.
    """
    at, regions = 0, [Region(None, [])]
    found_parts: list[tuple[str, str, Region]] = []
    # open elements with the region they lie in or make, and how many of each name there are
    stack: list[tuple[str, Region]] = [("", regions[0])]
    opened = Counter()

    def add_text(text: str) -> None:
        if text:
            stack[-1][1].words += len(text.split())
            found_parts.append(("text", text, stack[-1][1]))

    def close(name: str, within: set[str] | None = None, parents: set[str] = frozenset()) -> Region | None:
        """Close the innermost such element and all in it, unless one of ``parents`` or outside ``within`` lies between."""
        if not opened[name]:
            return None
        place = len(stack) - 1
        while stack[place][0] != name:
            if stack[place][0] in parents or within is not None and stack[place][0] not in within:
                return None
            place -= 1
        region = stack[place][1]
        opened.subtract(n for n, _ in stack[place:])
        del stack[place:]
        return region

    # behind the last > only a comment can begin; anything else there is text
    last = page.rfind(">")
    while found := TOKEN.search(page, at) if at <= last else UNCLOSED.search(page, at):
        name = (found.groupdict().get("name") or "").lower()
        add_text(page[at : found.start()])
        at = found.end()
        if not name:
            continue
        if found["close"]:
            region = close(name, INLINE if name in INLINE else None)
            found_parts.append(("close", name, region or stack[-1][1]))
        elif name in RAW:
            # what looks like a tag in there is none, so only the closing tag is looked for
            if not found["rest"].endswith("/"):
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
        else:
            if name not in INLINE and name not in EMPTY or name == "hr":
                close("p", within=INLINE)
            siblings, parents = SIBLINGS.get(name, ((), frozenset()))
            for sibling in siblings:
                close(sibling, parents=parents)
            region = stack[-1][1]
            if name not in EMPTY:
                names = given_names(found["rest"])
                named_aside = any(map(ASIDE_NAME.search, names))
                if name not in INLINE or named_aside:
                    region = Region(
                        region,
                        sorted({"." + word for value in names for word in value.lower().split()}) or [name],
                        name in ASIDE,
                        named_aside and name not in ARTICLE | {"body", "html"},
                        opened["article"] + opened["main"] > 0,
                    )
                    regions.append(region)
                if name in ARTICLE and not named_aside:
                    above = region
                    while above and not above.has_article:
                        above.has_article, above = True, above.above
                stack.append((name, region))
                opened[name] += 1
            found_parts.append(("open", name, region))
    add_text(page[at:])
    return found_parts, regions


def label_places(page: str) -> Counter:
    """Words in elements of each label, inside and outside the article of a page that marks it; else nothing.

    Outside, only the outermost element without the article counts: the items of a menu
    say nothing about items elsewhere.
    """
    _, regions = parse(page)
    counts = Counter()
    if not regions[0].has_article:
        return counts
    for region in reversed(regions[1:]):
        region.above.words += region.words
    for region in regions[1:]:
        inside = region.in_article or region.has_article
        if inside or region.above.has_article:
            for label in region.labels:
                counts[label, inside] += region.words
    return counts


def learn_tag_weights(pages: DataFrame) -> dict[str, float]:
    """What an element of each label costs the words and tags in it, from all pages that mark their article.

    It is the logarithm of the words inside articles to those outside, and never positive.
    Labels with less than a hundred-thousandth of all words outside articles cost nothing,
    so at most that many weights are kept.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(label_places(page or ""))
        yield pd.DataFrame([(t, i, n) for (t, i), n in total.items()], columns=["label", "inside", "n"])

    shared_root(pages.sparkSession)
    words = lambda inside: F.coalesce(F.sum(F.when(F.col("inside") == inside, F.col("n"))), F.lit(0))
    counted = (
        pages.select("html")
        .mapInPandas(count, "label string, inside boolean, n long")
        .groupBy("label")
        .agg(words(True).alias("inside"), words(False).alias("outside"))
        .checkpoint()
    )
    least = (counted.agg(F.sum("outside")).first()[0] or 0) / 100_000
    rows = counted.where((F.col("outside") > F.col("inside")) & (F.col("outside") >= least)).collect()
    return {r["label"]: log((r["inside"] + PRIOR_WORDS) / (r["outside"] + PRIOR_WORDS)) for r in rows}


def best_stretch(scores: list[float], gaps: list[float]) -> tuple[int, int]:
    """First and last + 1 of the neighbouring blocks with the largest sum; of equal sums, one that ends last.

    ``gaps[i]`` counts if block i - 1 is in it too.
    """
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, score in enumerate(scores):
        joined = total + gaps[i]
        if i == start or joined < 0:
            joined, start = 0.0, i
        total = joined + score
        if total >= best and total > 0:
            best, best_range = total, (start, i + 1)
    return best_range


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch: its blocks in page order, parted by an empty line."""
    parts, regions = parse(page or "")
    weigh(regions)
    for region in regions[1:]:
        region.penalty = min(region.above.penalty, sum(weights.get(label, 0.0) for label in region.labels) / len(region.labels))

    blocks: list[str] = []
    scores: list[float] = []
    gaps: list[float] = [0.0]
    current: list[str] = []
    lowest = WORD

    def close_block() -> None:
        nonlocal lowest
        text = " ".join(unescape("".join(current)).split())
        if text:
            blocks.append(text)
            scores.append(lowest * len(text.split()))
            gaps.append(0.0)
        current.clear()
        lowest = WORD

    for kind, value, region in parts:
        if not region.weight:
            continue
        if kind == "text":
            current.append(value)
            if not value.isspace():
                lowest = min(lowest, WORD * region.weight + region.penalty)
            continue
        if value == "br":
            current.append(" ")
        if value not in INLINE:
            close_block()
            gaps[-1] += TAG + region.penalty
    close_block()
    return "\n\n".join(blocks[slice(*best_stretch(scores, gaps))])


def extract_text(html: Column, weights: dict[str, float]) -> Column:
    """Main text of each page.  A null or empty page, or one without words, gives an empty text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], index=pages.index, dtype=object)

    return text(html)
