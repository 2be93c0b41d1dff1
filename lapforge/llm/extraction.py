"""Main text of web pages by a graphical model over the element tree.

Every element and every run of text is a node that is part of the article or
not. Nodes lean by what they look like, and by the node they stand in. Messages
passed up the tree and down again give each run of text its probability. The
model's tables are counts over labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib.resources import files
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# elements whose text is never shown as text of the page
HIDDEN = set("annotation annotation-xml button canvas datalist head iframe noembed noframes noscript object option script select style svg template textarea title".split())
# all that a head can hold; anything else ends it, with or without its end tag
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# an element in the first column ends an open element of the second, but not beyond the third
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
P_STAYS = {"caption", "dd", "dt", "html", "body", "legend", "li", "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
LISTS = {"ul", "ol", "menu", "dir"}
# words in class, id and role of elements that frame an article, and of those that hold one
FRAME = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form gdpr header"
    " login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo recommended related reply search"
    " share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar topbar widget".split()
)
HOLD = set("article articlebody body content entry main post story text".split())
SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")


class PageTree(HTMLParser):
    """Nodes of a page in order: parent, features and text; labels where the page has them."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = [-1]
        self.looks: list[tuple[str, ...]] = [("root",)]
        self.texts: dict[int, list[str]] = {}
        self.linked: dict[int, int] = {}
        self.labels: list[bool | None] = [None]
        self._open: list[tuple[str, int, bool]] = []  # tag, nearest node and whether the text below is hidden
        self._text: int | None = None
        self._hidden = self._links = 0
        self.feed(html or "")
        self.close()
        lists = [0]  # the nearest list around each node, or 0
        for node, parent in enumerate(self.parents[1:], 1):
            lists.append(node if self.looks[node] and self.looks[node][0] in LISTS else lists[parent])
        sizes: dict[int, list[int]] = {}
        for node, parts in self.texts.items():
            text = " ".join("".join(parts).split())
            self.texts[node] = text
            if lists[node]:  # items are alike, so a list speaks once for all of them
                size = sizes.setdefault(lists[node], [0, 0])
                size[0] += len(text)
                size[1] += self.linked.get(node, 0)
                self.looks[node] = ("text", "text item")
                continue
            words, link = text.count(" ") + 1, self.linked.get(node, 0) / max(1, len(text))
            size = "short" if words < 4 else "phrase" if words < 10 else "sentence" if words < 40 else "long"
            self.looks[node] = ("text", f"text {size}", "text linked" if link > 0.5 else "text free", "text stops" if text[-1:] in ".!?:;\"'" else "text open")
        for node, (size, linked) in sizes.items():
            self.looks[node] += ("list linked" if linked > 0.5 * size else "list free",)

    def _node(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _add(self, looks: tuple[str, ...], label: bool | None) -> int:
        parent = self._node()
        self.parents.append(parent)
        self.looks.append(looks)
        self.labels.append(self.labels[parent] if label is None else label)
        return len(self.parents) - 1

    def _close(self, place: int) -> None:
        for tag, _, hides in self._open[place:]:
            self._hidden -= hides
            self._links -= tag == "a"
            if tag in BLOCKS:
                self._text = None
        del self._open[place:]

    def _hides(self, tag: str) -> bool:
        """Forms are hidden, but for one around the whole page, which the model judges."""
        return tag in HIDDEN or tag == "form" and any(outer not in ("html", "body") for outer, _, _ in self._open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open and self._open[-1][0] == "head" and tag not in HEAD:
            self._close(len(self._open) - 1)
        if tag in BLOCKS:
            self._text = None
            ended, limit = ENDS.get(tag, (set(), set()))
            if tag not in P_STAYS:
                ended, limit = ended | {"p"}, limit | {"td", "th", "table", "button", "body"}
            outermost = None
            for place in range(len(self._open) - 1, -1, -1):
                if self._open[place][0] in ended:
                    outermost = place
                elif self._open[place][0] in limit:
                    break
            if outermost is not None:
                self._close(outermost)
        if tag in VOID:
            if tag == "br":
                self.handle_data("\n")
            return
        node = self._node()
        if tag in BLOCKS:
            own = dict(attrs)
            names = {w.lower() for key in ("class", "id", "role") for w in SPLIT.split(own.get(key) or "")}
            hint = "frame" if names & FRAME else "hold" if names & HOLD else "plain"
            label = own.get("data-label")
            node = self._add((tag, f"name {hint}"), None if label is None else label == "yes")
        hides = self._hides(tag)
        self._open.append((tag, node, hides))
        self._hidden += hides
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                return self._close(place)
            if self._open[place][0] in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html"):
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._close(len(self._open) - 1)
        if self._hidden or self._text is None and not data.strip():
            return
        if self._text is None:
            self._text = self._add((), None)
            self.texts[self._text] = []
        self.texts[self._text].append(data)
        if self._links:
            self.linked[self._text] = self.linked.get(self._text, 0) + len(data)


class ArticleModel:
    """Log potentials from counts of (what, state of the parent, state)."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        looks: dict[str, list[float]] = {}
        steps: dict[str, list[list[float]]] = {"": [[1.0, 0.1], [0.1, 1.0]]}
        for (what, parent, state), n in counts.items():
            if what.startswith("in "):
                for kind in ("", what[3:]):
                    steps.setdefault(kind, [[1.0, 0.1], [0.1, 1.0]])[parent][state] += n
            else:
                looks.setdefault(what, [0.5, 0.5])[state] += n
        totals = [sum(n for (what, _, s), n in counts.items() if s == state and not what.startswith("in ")) + 1 for state in (0, 1)]
        self.looks = {what: (log(a / totals[0]), log(b / totals[1])) for what, (a, b) in looks.items()}
        self.steps = {kind: [[log(x / sum(row)) for x in row] for row in rows] for kind, rows in steps.items()}

    @staticmethod
    def _sum(a: float, b: float) -> float:
        return max(a, b) + log(1 + exp(-abs(a - b)))

    def article(self, page: PageTree) -> str:
        """The article's runs of text, one to a line."""
        size = len(page.parents)
        own = [[0.0, 0.0] for _ in range(size)]
        for node, looks in enumerate(page.looks):
            for what in looks:
                for state, value in enumerate(self.looks.get(what, (0.0, 0.0))):
                    own[node][state] += value
        steps = [self.steps.get(looks[0], self.steps[""]) for looks in page.looks]
        up: list[list[float]] = [[0.0, 0.0]] * size  # what a node tells its parent
        for node in range(size - 1, 0, -1):  # children come after their parents
            step, (a, b) = steps[node], own[node]
            up[node] = [self._sum(step[state][0] + a, step[state][1] + b) for state in (0, 1)]
            parent = own[page.parents[node]]
            parent[0] += up[node][0]
            parent[1] += up[node][1]
        for node in range(1, size):  # each node now hears all that lies outside its branch
            step, around = steps[node], own[page.parents[node]]
            down = [around[0] - up[node][0], around[1] - up[node][1]]
            for state in (0, 1):
                own[node][state] += self._sum(down[0] + step[0][state], down[1] + step[1][state])
        return "\n".join(text for node, text in page.texts.items() if text and own[node][1] > own[node][0])


def label_counts(html: str) -> dict[tuple[str, int, int], int]:
    """What the model counts in a page whose elements carry ``data-label``."""
    page, counts = PageTree(html), {}
    for node, looks in enumerate(page.looks):
        if page.labels[node] is not None:
            state, parent = int(page.labels[node]), int(bool(page.labels[page.parents[node]]) if node else 0)
            for what in (*looks, f"in {looks[0]}" if looks else ""):
                counts[what, parent, state] = counts.get((what, parent, state), 0) + 1
    return counts


def fit_article_model(labelled: DataFrame) -> ArticleModel:
    """Count over pages (``html``) whose elements carry ``data-label`` yes or no; it holds down to the next label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"what": w, "parent": p, "state": s, "n": n} for html in batch["html"].to_pylist() for (w, p, s), n in label_counts(html).items()]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("what", pa.string()), ("parent", pa.int32()), ("state", pa.int32()), ("n", pa.int64())]))

    found = labelled.select(F.col("html").cast("string")).mapInArrow(count, "what string, parent int, state int, n bigint")
    # as many rows as there are kinds of looks, whatever the number of pages
    rows = found.groupBy("what", "parent", "state").agg(F.sum("n").alias("n")).collect()
    return ArticleModel({(r["what"], r["parent"], r["state"]): r["n"] for r in rows})


def labelled_pages(spark: SparkSession) -> DataFrame:
    """The labelled pages that come with the library."""
    text = files("lapforge.llm").joinpath("labelled_pages.html").read_text("utf-8")
    return spark.createDataFrame([(page,) for page in text.split("<!-- page -->")], "html string")


def extract_articles(pages: DataFrame, model: ArticleModel) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    ``pages`` needs page_id, url and html; other columns are ignored. A run of
    text between two block elements becomes one line, its white space single
    spaces. A null or empty page, or one without an article, has an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sent.value.article(PageTree(html.as_py())) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, by a model of the library's labelled pages."""
    return extract_articles(table(spark, folder, "pages"), fit_article_model(labelled_pages(spark)))
