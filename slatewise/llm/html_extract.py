"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Each block of a page is article or surroundings.  Its features are the elements, classes and ids around
it and its text's shape; neighbouring labels depend on each other.  The field is trained on labelled
pages and each page is decoded by the most likely sequence of labels (Viterbi), in its own task.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.html_blocks import Blocks

#: Most pages of the table that give text and labels for training, and pages composed from their text.
SAMPLE_PAGES, COMPOSED_PAGES = 100, 400

#: Elements around an article, and around what else a page shows (an empty name: no class).
MAIN = ("article", "main", "div.content", "div.post-body", "div.entry-content", "div.article-text", "div.story", "section.post",
        "td.content", "div.main", "div.text", "div.page-content")
OTHER = ("nav", "header", "footer", "aside", "form", "dialog", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner",
         "div.sponsored", "div.promo", "div.menu", "ul.menu", "div.navbar", "div.navigation", "div.breadcrumb", "div.header",
         "div.footer", "div.copyright", "div.legal", "div.sidebar", "div.widget", "div.related", "div.recommended",
         "div.share", "div.social", "div.tags", "div.cookie", "div.cookie-notice", "div.consent", "div.notice",
         "div.alert", "div.popup", "div.modal", "div.newsletter", "div.subscribe", "div.login", "div.search",
         "div.pagination", "div.pager", "div.comments", "section.comments", "div.comment", "ol.comment-list",
         "div.reply", "div.disqus", "section.reviews")
#: Surroundings that also stand inside an article's element.
NESTED = ("aside", "form", "nav", "div.ad", "div.advert", "div.share", "div.related", "div.newsletter", "div.notice",
          "div.promo", "div.comments", "section.comments", "footer")


def _element(name: str, inner: str) -> str:
    tag, _, label = name.partition(".")
    return f"<{tag} class='{label}'>{inner}</{tag}>" if label else f"<{tag}>{inner}</{tag}>"


def composed_page(rng: random.Random, words: Sequence[str]) -> tuple[str, set[str]]:
    """A page laid out at random from given words, and the texts of its article's blocks."""
    main: set[str] = set()

    def text(low: int, high: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(low, high))) + rng.choice(("", ".", "."))

    def article_part() -> str:
        body = text(3, 90) if rng.random() < 0.8 else text(1, 8)
        main.add(body)
        return f"<{(tag := rng.choice(('p', 'p', 'p', 'p', 'h2', 'li', 'blockquote', 'pre', 'div', 'td')))}>{body}</{tag}>"

    def other_part(names: Sequence[str]) -> str:
        links = "".join(f"<li><a href='/'>{text(1, 3)}</a></li>" for _ in range(rng.randint(1, 6)))
        body = rng.choice((f"<ul>{links}</ul>", text(2, 40), f"<p>{text(4, 60)}</p><p>{text(2, 30)}</p>", f"<h3>{text(1, 4)}</h3>{text(3, 20)}"))
        return _element(rng.choice(names), body)

    title = text(2, 12)
    main.add(title)
    parts = [f"<h1>{title}</h1>"]
    for _ in range(rng.randint(1, 9)):
        parts.append(other_part(NESTED) if rng.random() < 0.15 else article_part())
    around = lambda: "".join(other_part(OTHER) for _ in range(rng.randint(0, 4)))
    return f"<body>{around()}{_element(rng.choice(MAIN), ''.join(parts))}{around()}</body>", main


class BlockField:
    """Two-label conditional random field with one weight per feature and label and per label pair."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.weights = np.zeros((len(features) + 1, 2))
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: Sequence[Sequence[str]]) -> np.ndarray:
        known = self.features
        return np.array([self.weights[[0, *(known[f] for f in b if f in known)]].sum(0) for b in blocks])

    def train(self, pages: Sequence[tuple[list[list[str]], list[int]]], rng: random.Random, rounds: int = 12,
              rate: float = 0.3, shrink: float = 1e-4) -> None:
        """Gradient ascent on the pages' likelihood; a tenth of the features is left out at random."""
        squares, step_squares = np.full_like(self.weights, 1e-6), np.full((2, 2), 1e-6)
        for _ in range(rounds):
            for blocks, labels in rng.sample(pages, len(pages)):
                blocks = [[f for f in b if rng.random() > 0.1] for b in blocks]
                single, pairs = self.marginals(self.scores(blocks))
                single = -single
                single[np.arange(len(labels)), labels] += 1
                slope = -shrink * self.weights
                for b, change in zip(blocks, single):
                    slope[[0, *(self.features[f] for f in b if f in self.features)]] += change
                np.add.at(pairs := -pairs, (labels[:-1], labels[1:]), 1)
                squares += slope ** 2
                step_squares += pairs ** 2
                self.weights += rate * slope / np.sqrt(squares)
                self.steps += rate * pairs / np.sqrt(step_squares)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each block's labels, and expected number of each pair of labels."""
        n, steps = len(scores), np.exp(self.steps)
        local = np.exp(scores - scores.max(1, keepdims=True))
        ahead, back = np.empty((n, 2)), np.ones((n, 2))
        ahead[0] = local[0] / local[0].sum()
        for i in range(1, n):
            ahead[i] = (ahead[i - 1] @ steps) * local[i]
            ahead[i] /= ahead[i].sum()
        pairs = np.zeros((2, 2))
        for i in range(n - 1, 0, -1):
            both = ahead[i - 1][:, None] * steps * (local[i] * back[i])
            pairs += both / both.sum()
            back[i - 1] = steps @ (local[i] * back[i])
            back[i - 1] /= back[i - 1].sum()
        single = ahead * back
        return single / single.sum(1, keepdims=True), pairs

    def decoder(self) -> Callable[[Sequence[Sequence[str]]], list[int]]:
        """A function that gives the most likely labels of a page's blocks."""
        leaning = dict(zip(self.features, (self.weights[1:, 1] - self.weights[1:, 0]).tolist()))
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        start = float(self.weights[0, 1] - self.weights[0, 0])

        def decode(blocks: Sequence[Sequence[str]]) -> list[int]:
            zero = one = 0.0
            came = []
            for number, features in enumerate(blocks):
                lean = start + sum(leaning.get(f, 0.0) for f in features)
                if number:
                    from0, from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
                    came.append((from0, from1))
                    zero, one = (one + to0 if from0 else zero + stay0), (one + stay1 if from1 else zero + to1)
                one += lean
            labels = [int(one > zero)] if blocks else []
            for step in reversed(came):
                labels.append(int(step[labels[-1]]))
            return labels[::-1]

        return decode


def labelled(html: str, main: set[str] | None = None) -> tuple[list[list[str]], list[int]]:
    """Features and labels of a page; without given texts, the article element marks the main ones."""
    found = Blocks(html).found
    inside = lambda text, f: text in main if main is not None else "in article" in f and not {"in nav", "in aside", "in footer", "in form"} & set(f)
    return [f for _, f in found], [int(inside(text, f)) for text, f in found]


def trained_field(pages: DataFrame, seed: int = 1) -> BlockField:
    """Train on a bounded sample of the pages that mark their article, and on pages composed of their words."""
    rng = random.Random(seed)
    marked = pages.where(F.col("html").contains("<article")).select("html")
    sample = [r.html for r in marked.orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES).collect()]
    words = sorted({w for html in sample for text, _ in Blocks(html).found for w in text.split() if "<" not in w and "&" not in w})
    words = words if len(words) > 50 else [f"word{i}" for i in range(50)]
    examples = [labelled(html) for html in sample]
    examples += [labelled(*composed_page(rng, words)) for _ in range(COMPOSED_PAGES)]
    examples = [x for x in examples if x[0]]
    field = BlockField({f: i + 1 for i, f in enumerate(sorted({f for blocks, _ in examples for b in blocks for f in b}))})
    field.train(examples, rng)
    return field


def main_text(html: str | None, decode: Callable[[Sequence[Sequence[str]]], list[int]]) -> str:
    found = Blocks(html or "").found
    return "\n".join(text for (text, _), label in zip(found, decode([f for _, f in found])) if label)


def with_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """(page_id, url, text) of every page; null or empty html, and a page without an article, give ''."""
    field = field or trained_field(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = field.decoder()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                texts = [main_text(html, decode) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string())})

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:2]) + ", text string")
