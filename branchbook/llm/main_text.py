"""The main text of web pages, chosen by boosted trees over the page's elements.

Each block element gets the odds that it belongs to the article, from its place,
text density, links, siblings, name and class words.  The page is then decided as a
whole: from the root down, elements first frame the article, then belong to it,
then are cut from it, and never turn back.  Of all such choices, the likeliest wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.boosted_trees import BoostedTrees
from branchbook.llm.page_layouts import layouts
from branchbook.llm.page_tree import HIDDEN, Page, node_features, parsed
from branchbook.llm.tables import read_table

BEGIN, CUT = 2.0, 0.5  # log odds that it takes to begin an article, and to cut something from one


def fitted_trees(marked_pages: Iterable[str]) -> BoostedTrees:
    """Trees fitted to pages whose ``data-main`` attributes are 1 for the article and 0 for the rest."""
    pages = [parsed(source) for source in marked_pages]
    wanted = np.concatenate([[mark == "1" for mark in page.marks] for page in pages])
    return BoostedTrees().fit(np.concatenate([node_features(page) for page in pages]), wanted.astype(float))


@cache
def layout_trees() -> BoostedTrees:
    return fitted_trees(layouts())


def article_elements(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements belong to the article, by the likeliest consistent choice."""
    inside = -np.logaddexp(0, -odds)
    outside = -np.logaddexp(0, odds)
    for k, tag in enumerate(page.tags):
        if tag in HIDDEN:
            inside[k], outside[k] = -1e6, 0.0
    parent = [f[0] for f in page.figures]
    # The best sum over each element and all below it, as frame, article or cut.
    frame, article, cut = outside.tolist(), inside.tolist(), outside.tolist()
    for k in range(len(parent) - 1, 0, -1):
        up = parent[k]
        frame[up] += max(frame[k], article[k] - BEGIN, cut[k])
        article[up] += max(article[k], cut[k] - CUT)
        cut[up] += cut[k]
    state = [0] * len(parent)
    chosen = np.zeros(len(parent), bool)
    for k in range(1, len(parent)):
        above = state[parent[k]]
        if above == 0:
            options = (frame[k], article[k] - BEGIN, cut[k])
            state[k] = options.index(max(options))
        else:
            state[k] = 1 if above == 1 and article[k] >= cut[k] - CUT else 2
        chosen[k] = state[k] == 1
    return chosen


def main_text(trees: BoostedTrees):
    """A column function from html to main text; null, empty and unmarked pages without an article give empty text."""

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in parts:
            texts = []
            for start in range(0, len(sources), 256):
                pages = [parsed(source or "") for source in sources.iloc[start : start + 256]]
                odds = trees.margins(np.concatenate([node_features(page) for page in pages]))
                ends = np.cumsum([len(page.tags) for page in pages])
                for page, own in zip(pages, np.split(odds, ends[:-1]), strict=True):
                    chosen = article_elements(page, own)
                    texts.append("\n\n".join(text for element, text in page.blocks if chosen[element]))
            yield pd.Series(texts, dtype=object)

    return extract


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", main_text(layout_trees())("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
