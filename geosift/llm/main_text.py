"""Main text of web pages by minimum-cut labelling of their blocks.

A linear classifier says how much each block of a page looks like article text. Its log-odds, and a
bounded part for what the markup says, become capacities to the two terminals of a graph. Neighbouring blocks, and blocks with the same
parent element, are tied by edges. The minimum cut then labels all blocks of the page at once:
a short line between paragraphs stays, a long sentence among links goes. Markup can mislead, so
text, links and neighbours together can outvote it.

The classifier learns from pages whose markup names their article: blocks inside it are
examples of content, blocks in menus, footers and the like examples of the rest."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.html_blocks import Block, blocks
from geosift.llm.minimum_cut import source_side

#: Capacities per unit of log-odds, as the cut works on whole numbers.
UNIT = 1000
#: Log-odds that each mark of a block gives. Text alone can outvote a part of a name and an article
#: tag; what surrounds an article by its whole name is outvoted by text and neighbours together.
MARKED = {1: 2.5, 0: 0.0, -1: -1.0, -2: -5.0}
#: Most log-odds that the text alone can give.
TEXT_LIMIT = 4.0
#: Edge between neighbours in page order, and between neighbours with the same parent element.
NEXT, SIBLING = 1, 1
#: Weights of the `features` where no markup gives examples: sentences and long text speak for an
#: article, links and list items against it.
USUAL = (-3.0, 4.0, -6.0, 1.5, 1.0, -1.0, 1.5)
#: How strongly the fitted weights are held to the usual ones. Pages of one site share a template,
#: which says little about other pages.
HOLD = 0.5


def features(block: Block) -> list[float]:
    """What the classifier sees of a block; nothing that tells whether the markup marks it."""
    n = len(block.text)
    return [
        1.0,
        math.log(n) / 5,
        block.link_chars / n,
        float(block.text[-1] in ".!?…。:;\"'”"),
        float(block.tag == "p"),
        float(block.tag in ("li", "td", "dd", "dt")),
        float(block.tag[0] == "h" and block.tag[1:].isdigit()),
    ]


def fit(pages: DataFrame, html: str = "html", sample_pages: int = 2000) -> np.ndarray:
    """Weights of the classifier, from the marked blocks of `sample_pages` pages.

    The sample is the different pages with the smallest hashes: a fixed number whatever the size of
    the table. Only hashes are sorted for it. Blocks that only a part of a name marks are no examples.
    Without examples of both kinds, the weights are the `USUAL` ones."""
    hashed = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("hash")).where("html IS NOT NULL")
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [b for page in batch.column(0).to_pylist() for b in blocks(page) if b.marked in (1, -2)]
            # Equal rows are counted together; lengths are rounded for that.
            rows = {}
            for b in marked:
                row = (*(round(x, 1) for x in features(b)), b.marked > 0)
                rows[row] = rows.get(row, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([[*map(float, r)] for r in rows], pa.list_(pa.float64())), pa.array(list(rows.values()), pa.int64())], ["row", "n"])

    counted = sample.mapInArrow(sums, "row array<double>, n long").groupBy("row").agg(F.sum("n").alias("n")).orderBy("row").collect()
    if len({r["row"][-1] for r in counted}) < 2:
        return np.array(USUAL)
    x, y = np.array([r["row"][:-1] for r in counted]), np.array([r["row"][-1] for r in counted])
    n = np.array([r["n"] for r in counted], float)
    n *= np.where(y > 0, 0.5 / n[y > 0].sum(), 0.5 / n[y == 0].sum())  # both kinds weigh the same
    weights = np.array(USUAL)
    for _ in range(25):  # Newton steps of a logistic regression with a penalty for leaving the usual weights
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (n * (p - y)) + HOLD * (weights - USUAL)
        weights -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + HOLD * np.eye(len(weights)), gradient)
    return weights


def main_blocks(found: list[Block], weights: np.ndarray) -> list[Block]:
    """The blocks that the minimum cut leaves on the content side, in page order."""
    leaning, edges, last = [], [], {}
    for i, block in enumerate(found):
        odds = sum(w * x for w, x in zip(weights, features(block)))
        leaning.append(round(UNIT * (MARKED[block.marked] + max(-TEXT_LIMIT, min(TEXT_LIMIT, odds)))))
        if i:
            edges.append((i - 1, i, UNIT * NEXT))
        if block.parent in last:
            edges.append((last[block.parent], i, UNIT * SIBLING))
        last[block.parent] = i
    return [b for b, content in zip(found, source_side(leaning, edges)) if content]


def extracted(pages: DataFrame, keep: list[str], html: str = "html", weights: np.ndarray | None = None) -> DataFrame:
    """Rows of `row` (the columns `keep`) and `text`, the main text of each page.

    Blocks are joined by an empty line. A null or empty page, and one without content, has the
    empty text; repeated rows stay repeated. Without `weights`, the classifier is fitted first."""
    weights = [float(w) for w in (fit(pages, html) if weights is None else weights)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(b.text for b in main_blocks(blocks(page or ""), weights)) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(html).alias("html"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, and its length in characters."""
    found = extracted(tables.read(spark, data_dir, "pages"), ["page_id", "url"])
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))
