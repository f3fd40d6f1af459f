"""The main text of web pages, by boosted trees over the nodes of their document tree.

Every block element is a node with features of its subtree: how much text, how
much of it in links, depth, siblings, and what its tag and attributes are called.
The trees give each node the log odds that its subtree holds main text.  The
choice is made for the whole tree at once: a node can only be kept together with
its ancestors, and the kept nodes have the largest sum of log odds.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curata.llm.boosting import BoostedTrees, fit_trees
from curata.llm.chunks import slices

UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "select", "button", "svg", "iframe"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr input link meta".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of these, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
TAGS = "article main section div p h1 h2 h3 ul ol li table td blockquote pre nav header footer aside form body".split()
#: Attribute words that sites use for main text and for everything around it.
MAIN_WORDS = set("article content post entry main body text story page".split())
OTHER_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "copyright footer form header login menu modal nav navbar navigation newsletter notice pagination "
                  "popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())


class Page(HTMLParser):
    """Block elements of a page in order, and its visible text by block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents = ["root"], [set()], [-1]
        self.text: list[tuple[int, list[str]]] = [(0, [])]
        self.linked = [0]
        self.stack = [0]
        self.unseen: str | None = None
        self.in_link = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "td", "th") or tag in INLINE:
            self.text[-1][1].append(" " if tag == "br" else "")
        if tag in UNSEEN or tag in INLINE:
            return
        closes = CLOSES.get(tag, set()) | {"p"}
        while self.tags[self.stack[-1]] in closes:
            self.stack.pop()
        self._open(tag, attrs)
        if tag in VOID:
            self.stack.pop()
            self._new_block()

    def _open(self, tag, attrs):
        self.in_link = False
        self.tags.append(tag)
        self.words.append({w for k, v in attrs if v and k in ("class", "id", "role", "aria-label")
                           for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", v).lower())})
        self.parents.append(self.stack[-1])
        self.linked.append(0)
        self.stack.append(len(self.tags) - 1)
        self._new_block()

    def _new_block(self):
        self.text.append((self.stack[-1], []))

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == self.unseen:
                self.unseen = None
            return
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[depth]] == tag:
                del self.stack[depth:]
                self._new_block()
                break

    def handle_data(self, data):
        if not self.unseen:
            self.text[-1][1].append(data)
            if self.in_link:
                self.linked[self.stack[-1]] += len(data.strip())

    def blocks(self) -> list[tuple[int, str]]:
        """(node, text) of each block that has text, white space made single."""
        joined = ((node, " ".join("".join(parts).split())) for node, parts in self.text)
        return [(node, text) for node, text in joined if text]


def node_features(page: Page, blocks: list[tuple[int, str]]) -> np.ndarray:
    """One row of features per node."""
    n = len(page.tags)
    chars, stops, texts, nodes, linked = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n), np.array(page.linked, float)
    depth, place, siblings, nth = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    good, bad = np.zeros(n), np.zeros(n)
    done = 0
    for node, text in blocks:
        chars[node] += len(text)
        stops[node] += sum(map(text.count, ".,!?;"))
        texts[node] += 1
    own = chars.copy()
    seen: dict[tuple[int, str], int] = {}
    for i in range(n):
        up = page.parents[i]
        good[i], bad[i] = len(page.words[i] & MAIN_WORDS), len(page.words[i] & OTHER_WORDS)
        place[i] = done
        done += own[i]
        if up >= 0:
            depth[i] = depth[up] + 1
            bad[i] += page.tags[i] in ("nav", "footer", "aside", "form")
            nth[i] = seen[up, page.tags[i]] = seen.get((up, page.tags[i]), 0) + 1
    above_good, above_bad = good.copy(), bad.copy()
    for i in range(1, n):
        above_good[i] = max(good[i], above_good[page.parents[i]])
        above_bad[i] = max(bad[i], above_bad[page.parents[i]])
        siblings[i] = seen[page.parents[i], page.tags[i]]
    for i in range(n - 1, 0, -1):
        for total in (chars, stops, texts, nodes, linked):
            total[page.parents[i]] += total[i]
    up = np.maximum(page.parents, 0)
    kinds = np.array([[t == k for k in TAGS] for t in page.tags], float)
    total = max(chars[0], 1)
    return np.column_stack([
        np.log1p(chars), np.log1p(own), linked / np.maximum(chars, 1), chars / nodes, stops / np.maximum(chars, 1),
        chars / np.maximum(texts, 1), chars / total, chars / np.maximum(chars[up], 1), depth, place / total, siblings, nth,
        good, bad, above_good, above_bad, kinds, kinds[up]])


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """The nodes to keep: closed under ancestors, with the largest sum of log odds."""
    gain = odds.copy()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[page.parents[i]] += gain[i]
    keep = gain > 0
    for i in range(1, len(gain)):
        keep[i] &= keep[page.parents[i]]
    return keep


def practice_page(sentences: list[str], draw: random.Random) -> str:
    """A page of known layout, made up from given sentences; main text is marked by ``data-main``."""
    some = lambda a, b: " ".join(draw.choice(sentences) for _ in range(draw.randint(a, b)))
    short = lambda: " ".join(draw.choice(sentences).split()[:draw.randint(1, 4)])
    name = lambda words: draw.choice(["", f' class="{draw.choice(words)}"', f' id="{draw.choice(words)}"'])
    links = lambda a, b: "<ul>" + "".join(f'<li><a href="/">{short()}</a></li>' for _ in range(draw.randint(a, b))) + "</ul>"

    def block(tags, words, inner):
        tag = draw.choice(tags)
        label = f' class="{draw.choice(words)}"' if tag == "div" else name(words)
        return f"<{tag}{label}>{inner}</{tag}>"

    def main():
        parts = [f"<p data-main>{some(1, 8)}</p>" for _ in range(draw.randint(1, 9))]
        if draw.random() < 0.1:  # lists of words, tables of numbers and the like have no sentences
            parts = [re.sub(r"[.,!?;]", "", p) for p in parts]
        if draw.random() < 0.3:
            parts.insert(draw.randint(0, len(parts)), f"<ul data-main>{''.join(f'<li data-main>{some(1, 1)}</li>' for _ in range(3))}</ul>")
        if draw.random() < 0.3:
            parts.insert(draw.randint(0, len(parts)), f"<h2 data-main>{short()}</h2>")
        if draw.random() < 0.25:
            parts.insert(draw.randint(0, len(parts)), block(["div", "aside"], ["ad", "promo", "related", "share"], some(1, 2)))
        tag = draw.choice(["article", "article", "main", "div", "section"])
        label = f' class="{draw.choice(sorted(MAIN_WORDS))}"' if tag == "div" or draw.random() < 0.3 else ""
        return f"<{tag}{label} data-main><h1 data-main>{some(1, 1)}</h1>{''.join(parts)}</{tag}>"

    before = [lambda: block(["nav", "div", "header"], ["nav", "menu", "navbar"], links(3, 10)),
              lambda: block(["header", "div"], ["header", "banner"], f"<p>{short()}</p>"),
              lambda: block(["div", "aside"], ["ad", "ads", "advert", "sponsored", "promo"], some(1, 3)),
              lambda: block(["div"], ["cookie", "notice", "consent", "popup"], f"<p>{some(1, 2)}</p><button>OK</button>"),
              lambda: block(["form"], ["search", "login"], f"<label>{short()}</label><input>")]
    comment = lambda: block(["div", "li", "article"], ["comment"], f"<p>{some(1, 4)}</p>")
    after = [lambda: block(["div", "section"], ["comments"], "".join(comment() for _ in range(draw.randint(1, 6)))),
             lambda: block(["aside", "div"], ["sidebar", "widget", "related"], f"<h3>{short()}</h3>{links(2, 8)}<p>{some(0, 2)}</p>"),
             lambda: block(["form", "div"], ["newsletter", "subscribe"], f"<p>{some(1, 1)}</p><input>"),
             lambda: block(["footer", "div"], ["footer", "copyright"], f"&copy; {some(1, 2)}"), before[2]]
    parts = [p() for p in before if draw.random() < 0.5] + [main()] + [p() for p in after if draw.random() < 0.5]
    inner = "".join(parts)
    if draw.random() < 0.3:
        inner = f'<div class="{draw.choice(["wrapper", "container", "page"])}">{inner}</div>'
    end = "</body></html>" if draw.random() < 0.9 else ""
    return f"<html><head><title>{short()}</title></head><body>{inner}{end}"


class _Practice(Page):
    def _open(self, tag, attrs):
        super()._open(tag, attrs)
        if not hasattr(self, "main"):
            self.main = set()
        if any(k == "data-main" for k, _ in attrs):
            self.main.update(self.stack)


def train_main_text_model(pages: DataFrame, html: str = "html", sample: int = 200, practice: int = 600) -> BoostedTrees:
    """Fit the trees on practice pages whose sentences come from at most ``sample`` of the given pages."""
    full, place = pages.where(F.length(html) > 0), F.xxhash64(*pages.columns)
    # Thin out by hash first, so that each task sends few pages, however many tasks there are.
    share = min(1.0, 5 * sample / max(full.count(), 1))
    rows = (full.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20)).orderBy(place).select(html).limit(sample).collect())
    sentences = sorted({s for r in rows for _, text in Page(r[0]).blocks() for s in re.findall(r"[^.!?]+[.!?]+", text)})
    sentences = [s.strip() for s in sentences if s.strip()] or ["A line of text.", "Another one, a little longer than that."]
    sentences = [s.replace("<", "").replace("&", "") for s in sentences]
    draw = random.Random(11)
    features, labels = [], []
    for _ in range(practice):
        page = _Practice(practice_page(sentences, draw))
        features.append(node_features(page, page.blocks()))
        labels.append(np.isin(np.arange(len(page.tags)), list(page.main)))
    return fit_trees(np.concatenate(features), np.concatenate(labels).astype(float))


def main_text(html: Column, model: BoostedTrees) -> Column:
    """The main text of each page, one line per block; empty if there is none (also for null)."""
    @F.arrow_udf(StringType())
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for at, n in slices(column, 2 << 20):
            pages = [Page(html or "") for html in column.slice(at, n).to_pylist()]
            blocks = [page.blocks() for page in pages]
            features = [node_features(page, own) for page, own in zip(pages, blocks)]
            odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            for page, own, x in zip(pages, blocks, odds):
                keep = decode(page, x)
                out.append("\n".join(text for node, text in own if keep[node]))
        return pa.array(out, pa.string())

    return extract(html)
