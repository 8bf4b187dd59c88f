"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks.  Each block has its number of words and its share of
words inside links, the same for its neighbours, and whether it lies in an article or in a
part of the page that is named after page furniture.  A decision tree, trained on the table
below, tells text from furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled blocks: words and link share of the block, of the one before and of the one after;
# in an article; in page furniture; 1 for text of the page and 0 for anything else.
LABELLED = [
    (120, 0.0, 9, 0.0, 80, 0.0, 1, 0, 1), (3, 0.0, 90, 0.0, 60, 0.0, 1, 0, 1),
    (1, 0.0, 40, 0.0, 4, 0.0, 1, 0, 1), (10, 0.0, 8, 0.0, 150, 0.0, 1, 0, 1),
    (12, 0.0, 6, 1.0, 90, 0.0, 1, 0, 1), (60, 0.2, 30, 0.0, 45, 0.1, 1, 0, 1),
    (4, 1.0, 70, 0.0, 55, 0.0, 1, 0, 1), (9, 0.0, 200, 0.0, 12, 0.0, 1, 0, 1),
    (45, 0.0, 2, 0.0, 0, 0.0, 1, 0, 1), (7, 0.5, 35, 0.1, 80, 0.0, 1, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0), (3, 1.0, 1, 1.0, 4, 1.0, 1, 0, 0),
    (1, 1.0, 3, 1.0, 1, 1.0, 1, 0, 0), (4, 1.0, 4, 1.0, 3, 1.0, 1, 0, 0),
    (8, 0.0, 1, 1.0, 10, 0.0, 0, 1, 0), (14, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0),
    (90, 0.0, 70, 0.0, 12, 0.0, 0, 1, 0), (35, 0.0, 1, 1.0, 110, 0.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (25, 0.1, 120, 0.0, 30, 0.0, 1, 1, 0),
    (6, 0.0, 90, 0.0, 75, 0.0, 1, 1, 0), (55, 0.0, 80, 0.0, 65, 0.0, 1, 1, 0),
    (3, 1.0, 40, 0.0, 50, 0.0, 1, 1, 0), (12, 0.0, 10, 0.0, 20, 0.0, 0, 1, 0),
    (110, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1), (40, 0.1, 60, 0.0, 90, 0.0, 0, 0, 1),
    (6, 0.0, 80, 0.0, 95, 0.0, 0, 0, 1), (9, 0.0, 0, 0.0, 120, 0.0, 0, 0, 1),
    (25, 0.0, 12, 0.0, 30, 0.0, 0, 0, 1), (15, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0),
    (5, 1.0, 80, 0.0, 4, 1.0, 0, 0, 0), (8, 0.9, 6, 1.0, 7, 1.0, 0, 0, 0),
    # Links in an article: sentences are text wherever they are, a word or two only between texts.
    (8, 1.0, 3, 0.0, 60, 0.0, 1, 0, 1), (7, 1.0, 6, 1.0, 9, 1.0, 1, 0, 1), (12, 1.0, 2, 0.0, 8, 1.0, 1, 0, 1),
    (6, 1.0, 70, 0.0, 7, 1.0, 1, 0, 1), (2, 1.0, 30, 0.0, 40, 0.0, 1, 0, 1), (3, 1.0, 4, 0.0, 25, 0.0, 1, 0, 1),
    (1, 1.0, 2, 1.0, 60, 0.0, 1, 0, 0), (2, 1.0, 3, 1.0, 3, 0.0, 1, 0, 0), (3, 1.0, 2, 1.0, 0, 0.0, 1, 0, 0),
    # Text without links stays text beside links and at the end of a page.
    (40, 0.0, 6, 1.0, 0, 0.0, 1, 0, 1), (60, 0.0, 8, 1.0, 0, 0.0, 0, 0, 1), (5, 0.0, 9, 1.0, 12, 1.0, 1, 0, 1),
    (15, 0.0, 2, 1.0, 2, 1.0, 1, 0, 1), (3, 0.0, 6, 1.0, 40, 0.0, 1, 0, 1), (2, 0.0, 0, 0.0, 7, 1.0, 1, 0, 1),
    (30, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1), (4, 0.0, 5, 1.0, 6, 1.0, 1, 0, 1), (25, 0.2, 7, 1.0, 1, 0.0, 1, 0, 1),
    (9, 1.0, 8, 1.0, 0, 0.0, 1, 0, 1), (6, 1.0, 9, 1.0, 8, 1.0, 1, 0, 1), (10, 1.0, 7, 1.0, 30, 0.0, 1, 0, 1),
    (3, 1.0, 2, 1.0, 1, 1.0, 1, 0, 0), (1, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0),
    (2, 1.0, 4, 0.0, 3, 0.0, 1, 0, 1), (3, 1.0, 5, 0.0, 4, 0.0, 1, 0, 1), (2, 1.0, 8, 1.0, 9, 1.0, 1, 0, 0),
    (3, 1.0, 12, 1.0, 10, 1.0, 1, 0, 0), (1, 1.0, 7, 1.0, 6, 1.0, 1, 0, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 0, 0.0, 3, 1.0, 1, 0, 0), (1, 1.0, 40, 0.0, 1, 1.0, 1, 0, 0),
    (2, 1.0, 30, 0.0, 2, 1.0, 1, 0, 0), (1, 1.0, 60, 0.0, 2, 1.0, 0, 0, 0), (3, 1.0, 9, 0.0, 2, 1.0, 1, 0, 0),
]
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q"
                   " s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head button select option datalist canvas audio video object svg math"
                   " dialog".split())
FURNITURE = frozenset("nav aside footer form menu fieldset".split())
ARTICLE = frozenset(["article", "main"])
# Tags that may stay open, by the tags that close them when they begin.
_CELLS = frozenset(["td", "th", "p"])
_ROWS = _CELLS | {"tr"}
_PARTS = _ROWS | {"thead", "tbody", "tfoot"}
_TERMS = frozenset(["dt", "dd", "p"])
CLOSED_BY = {"option": frozenset(["option"]), "optgroup": frozenset(["option", "optgroup"]),
             "dt": _TERMS, "dd": _TERMS, "td": _CELLS, "th": _CELLS, "tr": _ROWS,
             "thead": _PARTS, "tbody": _PARTS, "tfoot": _PARTS}
# Words in a class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising promo promotion sponsor sponsored banner"
    " breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice notification pagination popup related reply"
    " replies respond share sharing sidebar signup social subscribe toolbar widget alert"
    " contentinfo complementary search login".split())
# Parts of the page that are no article even when built from articles, such as remarks of readers.
LASTING_NAMES = frozenset("comment comments disqus related replies reply respond".split())
# Beside a name of furniture, these say what a wrapper has or does, or that a header is the article's.
STATES = frozenset("has with without no not is open closed enabled disabled hidden layout".split())
HEADED = frozenset("entry post article story title".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def furniture_names(attributes: str) -> set[str]:
    """Words by which the class, id or role of an element names page furniture."""
    found = set()
    for value in _NAMES.findall(attributes):
        for name in value.lower().strip("\"'").split():
            words = set(re.split(r"[^a-z]+", name))
            if not words & STATES:
                found |= (words & FURNITURE_NAMES) - ({"header"} if words & HEADED else set())
    return found


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link share, in an article, in furniture) of each block of a page."""
    blocks, parts, linked = [], [], []
    open_tags = [("", 0, 0, 0)]  # name, in an article, in furniture, not read
    counts = Counter()  # open tags by name
    links = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words, inside = text.count(" ") + 1, len(html.unescape("".join(linked)).split())
            blocks.append((text, words, min(1.0, inside / words), open_tags[-1][1], int(open_tags[-1][2] > 0)))
        parts.clear()
        linked.clear()

    def read(text: str) -> None:
        if text and not open_tags[-1][3]:
            parts.append(text)
            if links:
                linked.append(text + " ")

    for token in _TOKEN.finditer(page):
        read(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            read(" ")
        elif name == "a":
            links = 0 if token[2] else 1
        if not name or name in INLINE or name in VOID:
            if name == "hr":
                close()
            continue
        close()
        if not token[2]:
            while open_tags[-1][0] in CLOSED_BY.get(name, ()):
                counts[open_tags.pop()[0]] -= 1
            _, article, furniture, unread = open_tags[-1]
            names = furniture_names(token[4]) if "=" in token[4] and name not in ("html", "body") else set()
            if name == "main" or name == "article" and furniture < 2:
                furniture = 0  # whatever the elements around it are called
            if name in FURNITURE or names & LASTING_NAMES:
                furniture = 2
            elif name == "header" and not article or name not in ARTICLE and names:
                furniture = max(furniture, 1)
            if name not in ("p", "li") or names:  # these are often left open
                open_tags.append((name, article | (name in ARTICLE), furniture, unread | (name in UNREAD)))
                counts[name] += 1
        elif counts[name]:
            closed = None
            while closed != name:
                closed = open_tags.pop()[0]
                counts[closed] -= 1
    read(page[at:])
    close()
    return blocks


def features(blocks: list[tuple]) -> list[tuple]:
    """Values of each block in the order of the labelled table."""
    sizes = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], b[3], b[4]) for i, b in enumerate(blocks)]


def train_tree(spark: SparkSession) -> tuple:
    """The decision tree as nested (feature, threshold, left, right), with labels as leaves."""
    names = [f"f{i}" for i in range(8)]
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED], [*names, "label"])
    model = DecisionTreeClassifier(maxDepth=5, seed=7).fit(
        table.coalesce(1).select(array_to_vector(F.array(*names)).alias("features"), "label"))

    def nested(node):
        if node.numDescendants() == 0:
            return node.prediction()
        split = node.split()
        return (split.featureIndex(), split.threshold(), nested(node.leftChild()),
                nested(node.rightChild()))
    return nested(model._call_java("rootNode"))


def is_text(tree: tuple | float, values: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if values[feature] <= threshold else right
    return tree == 1


def main_text(page: str | None, tree: tuple) -> str:
    blocks = text_blocks(page or "")
    return " ".join(b[0] for b, values in zip(blocks, features(blocks)) if is_text(tree, values))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with the main text instead of the markup.

    Returns page_id, url and text.  Blocks follow each other with one space between; a page
    without text, or a null one, has an empty text.  Repeated rows are returned again; other columns
    are not read.
    """
    tree = train_tree(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(p, tree) for p in batch["html"]])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kind}, url string, text string")
