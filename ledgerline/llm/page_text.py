"""Main text of web pages by inference over their block trees.

Each block either holds main text or not. What a block looks like (its element,
class names, amount of text and links) speaks for one or the other, and a block
tends to be what its parent is. Messages passed up and down the tree combine
both for the whole page, which gives every block's exact marginal probability.

Both kinds of potentials are learned by counting over labelled pages. Those are
made up here from common page layouts, with text that stands for nothing.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.dom import Block, Page, read_page
from ledgerline.llm.storage import ship_package

LABEL = "maintext"  # class name that marks the main text of a labelled page


def signs(block: Block) -> list[str]:
    """What can be seen of a block without its surroundings."""
    out = [f"tag {block.tag}", *(f"name {n}" for n in block.names if n != LABEL)]
    if block.chars:
        out.append(f"text {min(4, block.chars.bit_length() // 2)}")
        out.append(f"links {round(2 * block.link_chars / block.chars)}")
    return out


@dataclass
class BlockModel:
    """Log odds of main text for each sign, and the chances that a child is main text below either kind of parent."""

    sign: dict[str, float] = field(default_factory=dict)
    below_main: float = 0.95
    below_other: float = 0.1
    root: float = 0.1

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability of main text for each block, by the sum-product algorithm.

        Messages are odds. First every block hears from its children, then from its parent.
        """
        own = [math.exp(max(-30.0, min(30.0, sum(self.sign.get(s, 0.0) for s in signs(b))))) for b in blocks]
        main, other = self.below_main, self.below_other
        up = [1.0] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            odds = own[i]
            up[i] = (main * odds + 1 - main) / (other * odds + 1 - other)
            parent = blocks[i].parent
            own[parent] = min(1e30, max(1e-30, own[parent] * up[i]))
        belief = [0.0] * len(blocks)
        belief[0] = own[0] * self.root / (1 - self.root)
        for i in range(1, len(blocks)):
            above = belief[blocks[i].parent] / up[i]  # what the parent knows without this child
            belief[i] = own[i] * (main * above + other) / ((1 - main) * above + 1 - other)
        return [b / (1 + b) for b in belief]


def fit_blocks(pages: Iterable[tuple[list[Block], list[bool]]], smoothing: float = 0.5) -> BlockModel:
    """Count signs and parent-child pairs over pages with a label for each block."""
    seen: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    blocks: Counter[bool] = Counter()
    pairs: Counter[tuple[bool, bool]] = Counter()
    for tree, labels in pages:
        for block, label in zip(tree, labels):
            blocks[label] += 1
            seen[label].update(set(signs(block)))
            if block.parent >= 0:
                pairs[labels[block.parent], label] += 1

    def chance(s: str, label: bool) -> float:
        return (seen[label][s] + smoothing) / (blocks[label] + 2 * smoothing)

    below = [(pairs[p, True] + 1) / (pairs[p, True] + pairs[p, False] + 2) for p in (True, False)]
    # Signs of one block depend on each other, so each counts for a part of what it says alone.
    odds = {s: 0.7 * math.log(chance(s, True) / chance(s, False)) for s in {*seen[True], *seen[False]}}
    return BlockModel(odds, *below)


def labelled_pages(count: int = 400, seed: int = 5) -> Iterator[tuple[list[Block], list[bool]]]:
    """Made-up pages in common layouts. A block is labelled if it or a block around it has the class ``LABEL``, up to
    the next piece of page furniture inside it."""
    draw = random.Random(seed)
    furniture = [
        ("nav", "menu navigation navbar breadcrumb"), ("header", "header masthead banner top"),
        ("footer", "footer copyright legal bottom"), ("aside", "sidebar widget related side"),
        ("div", "ad ads advert advertisement sponsor promo banner"), ("div", "cookie notice consent alert popup modal"),
        ("form", "search login subscribe newsletter signup contact form"), ("section", "comments comment replies discussion"),
        ("div", "comments comment reply respond"), ("div", "share social tools"), ("ul", "menu nav links tags pagination"),
        ("div", "sidebar related recommended popular"), ("div", "footer header menu nav navigation"),
    ]

    def text(low: int, high: int) -> str:
        return " ".join("word" for _ in range(draw.randint(low, high))) + "."

    def piece() -> str:
        tag, names = draw.choice(furniture)
        name = f' class="{draw.choice(names.split())}"' if tag == "div" or draw.random() < 0.5 else ""
        kind = draw.random()
        if tag in ("nav", "ul") or kind < 0.3:
            items = "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(draw.randint(2, 8)))
            inner = items if tag == "ul" else f"<ul>{items}</ul>"
        elif kind < 0.6:
            inner = text(2, 25)
        else:
            inner = "".join(f"<p>{text(3, 60)}</p>" for _ in range(draw.randint(1, 4)))
        heading = f"<h3>{text(1, 4)}</h3>" if tag != "ul" and draw.random() < 0.4 else ""
        return f"<{tag}{name}>{heading}{inner}</{tag}>"

    def body() -> str:
        out = [f"<h1>{text(3, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            if kind < 0.75:
                out.append(f"<p>{text(1, 150)}</p>")
            elif kind < 0.83:
                out.append(f"<h{draw.randint(2, 4)}>{text(1, 8)}</h2>")
            elif kind < 0.88:
                out.append("<ul>" + "".join(f"<li>{text(3, 25)}</li>" for _ in range(4)) + "</ul>")
            elif kind < 0.92:
                out.append(f"<blockquote>{text(8, 40)}</blockquote>")
            elif kind < 0.95:
                out.append(f"<table><tr><td>{text(1, 9)}</td><td>{text(1, 9)}</td></tr></table>")
            else:
                out.append(piece())
        return "".join(out)

    for _ in range(count):
        tag = draw.choice(["article", "article", "article", "main", "div", "section"])
        name = draw.choice("article content post entry story body main text".split())
        names = f"{LABEL} {name}" if tag in ("div", "section") or draw.random() < 0.3 else LABEL
        around = [piece() for _ in range(draw.randint(2, 7))]
        middle = f'<{tag} class="{names}">{body()}</{tag}>'
        if draw.random() < 0.3:
            middle = f"<{draw.choice(['main', 'div'])}>{middle}{piece()}</div>"
        around.insert(draw.randint(1, len(around)), middle)
        page = read_page(f"<html><body>{''.join(around)}</body></html>")
        labels: list[bool] = []
        known = {(t, n) for t, names in furniture for n in names.split()}
        for block in page.blocks:
            inside = LABEL in block.names or (block.parent >= 0 and labels[block.parent])
            apart = block.tag in ("nav", "header", "footer", "aside", "form") or any(
                (block.tag, n) in known for n in block.names
            )
            labels.append(inside and (LABEL in block.names or not apart))
        yield page.blocks, labels


def main_text(page: Page, model: BlockModel, least: float = 0.5) -> str:
    """Text of the blocks that are main text with a probability of at least ``least``.

    White space inside a block becomes one space, and blocks are joined by one in page order.
    """
    chance = model.marginals(page.blocks)
    out: list[str] = []
    last = -1
    for block, text in page.pieces:
        if chance[block] >= least:
            out += [text] if block == last else [" ", text]
        last = block
    return " ".join("".join(out).split())


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row ``page_id``, ``url``, ``text`` and ``n_chars``.

    NULL, empty and unreadable pages have an empty text. Every row gives a row, repeated ones too; other columns are
    ignored.
    """
    ship_package(pages.sparkSession)
    model = fit_blocks(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_page(source), model) for source in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
