"""Main text of web pages by a recurrent labeller of their blocks.

A page is a sequence of text blocks.  A bidirectional LSTM reads each block's tag path,
hashed words and form, in the context of the whole page, and tells article blocks from
menus, headers, footers, sidebars, notices, adverts, forms and comments.  It is
trained on pages in many layouts, filled with text from a bounded sample of the pages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .html_blocks import WIDTH, blocks, features
from .page_layouts import Maker
from .recurrent import Labeller
from .texts import map_batches, table

#: Pages of the corpus whose text fills the training pages, and number of those.
SAMPLED_PAGES = 200
#: Blocks of those pages that reach the driver at most.
SAMPLED_BLOCKS = 20_000
TRAINING_PAGES = 1500


def training_pages(passages: list[str], n: int, seed: int = 0) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and labels of the blocks of ``n`` pages in random layouts."""
    maker, rows, labels = Maker(passages, seed), [], []
    for _ in range(n):
        found = blocks(maker.page())
        labels.append(np.array([Maker.MARK in b.text for b in found], np.float32))
        for b in found:
            b.text = b.text.replace(Maker.MARK, "")
        rows.append(features(found))
    return rows, labels


def fit(passages: list[str], n: int = TRAINING_PAGES) -> Labeller:
    return Labeller(WIDTH).fit(*training_pages(passages or ["no text"], n))


def fit_on(pages: DataFrame, html: str = "html", at_most: int = SAMPLED_PAGES) -> Labeller:
    """Fit with text from the ``at_most`` different pages whose checksums come first.

    The tasks cut them into blocks, whole pages at a time; only blocks reach the driver.
    """
    summed = pages.select(F.xxhash64(html).alias("at"), F.col(html).alias("html")).where("html IS NOT NULL")
    chosen = [r.at for r in summed.select("at").distinct().orderBy("at").limit(at_most).collect()]

    def run(columns: dict[str, list]) -> dict[str, list]:
        texts = {b.text for page in columns["html"] for b in blocks(page) if len(b.text) > 40}
        return {"text": sorted(texts)}

    found = map_batches(summed.where(F.col("at").isin(chosen)).select("html"), run, "text string").distinct()
    return fit([r.text for r in found.orderBy(F.xxhash64("text"), "text").limit(SAMPLED_BLOCKS).collect()])


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    found = [blocks(p) for p in pages]
    scores = model.predict([features(f) for f in found])
    return [" ".join(b.text for b, s in zip(f, score) if s > 0) for f, score in zip(found, scores)]


def extract(pages: DataFrame, model: Labeller, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` (the article, blocks joined by a space) of every page.

    Null and empty pages, and pages with no article, have an empty text.  Markup that is
    never closed runs to the end of the page.  Repeated rows stay; other columns are ignored.
    """
    kind = pages.schema[key].dataType.simpleString()

    def run(columns: dict[str, list]) -> dict[str, list]:
        return {"key": columns["key"], "url": columns["url"], "text": main_texts(columns["html"], model)}

    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"))
    return map_batches(rows, run, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = table(spark, data_dir, "pages")
    return extract(pages, fit_on(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
