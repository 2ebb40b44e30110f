"""Landed page fetches: which copy of a url counts, and reading the markup of those that do.

Wherever `fetches` are asked for, a `snapshot` of them will do as well.
"""

from __future__ import annotations

import datetime
import operator
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from courtmart.functions import urls
from courtmart.functions.arrays import ensure_list
from courtmart.operators.winners import last_per_key
from courtmart.pages import markup
from courtmart.scratch import Scratch, checkpoint_eagerly

# The readers travel with each task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(markup)

_PAGES_PER_BATCH = 32
_MAX_BROADCAST_PAGES = 2_000_000
# Only a snapshot has this column.
_KIND_COLUMN = "page_kind"


def is_successful_fetch() -> Column:
    """True for the fetches that returned a page."""
    return F.col("http_status").eqNullSafe(200) & F.col("html").isNotNull()


def filter_successful_fetches(fetches: DataFrame, *kinds: urls.PageKind) -> DataFrame:
    """The successful fetches of pages of these kinds; of every url if no kind is given."""
    if _KIND_COLUMN in fetches.columns:
        return (
            fetches.where(F.col(_KIND_COLUMN).isin([kind.name for kind in kinds]))
            if kinds
            else fetches
        )
    if kinds:
        fetches = fetches.where(
            reduce(operator.or_, (kind.matches(F.col("url")) for kind in kinds))
        )
    return fetches.where(is_successful_fetch())


def filter_link_targets(fetches: DataFrame, kind: urls.PageKind) -> DataFrame:
    """The fetches that a link to a page of this kind may lead to."""
    return (
        filter_successful_fetches(fetches, kind)
        if _KIND_COLUMN in fetches.columns
        else fetches.where(F.col("url").contains(kind.folder))
    )


def get_current_urls(fetches: DataFrame) -> DataFrame:
    """`page_id` and `url` of each url's latest successful fetch. A later failed fetch hides nothing."""
    if _KIND_COLUMN in fetches.columns:
        return fetches.select("page_id", "url")
    copies = filter_successful_fetches(fetches).select("page_id", "url", "fetched_at")
    return last_per_key(copies, ["url"], ["fetched_at", "page_id"]).select(
        "page_id", "url"
    )


def repartition_by_page_id(pages: DataFrame) -> DataFrame:
    """Deal pages out evenly by id, whatever their site or url, since reading one costs far more than moving it."""
    return pages.repartition("page_id")


def join_page_content(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add `url` and `html` to narrow, checkpointed rows with distinct values of `page_id`.

    If those are few enough to broadcast, all other pages are dropped in the scan, before any HTML moves.
    """
    pages = fetches.select("page_id", "url", "html")
    if chosen.count() > _MAX_BROADCAST_PAGES:
        # The hint keeps the pages from being sorted, or from being broadcast because they compress so well.
        return pages.join(chosen.hint("shuffle_hash"), "page_id")
    pages = pages.join(F.broadcast(chosen), "page_id")
    return pages if _KIND_COLUMN in fetches.columns else repartition_by_page_id(pages)


def get_current_pages(fetches: DataFrame, *kinds: urls.PageKind) -> DataFrame:
    """`page_id`, `url` and `html` of the current page of every url of these kinds."""
    copies = filter_successful_fetches(fetches, *kinds)
    if _KIND_COLUMN in copies.columns:
        return copies.drop(_KIND_COLUMN)
    return join_page_content(
        copies, checkpoint_eagerly(get_current_urls(copies).select("page_id"))
    )


@contextmanager
def snapshot(fetches: DataFrame, *kinds: urls.PageKind) -> Iterator[DataFrame]:
    """The current pages of these kinds, stored by kind for the length of a `with` block that reads several of them.

    The landed HTML is scanned twice in all, and each later step then opens only the files of its own kind.
    """
    if _KIND_COLUMN in fetches.columns:
        yield fetches
        return
    with Scratch(fetches.sparkSession) as scratch:
        yield scratch.save(
            get_current_pages(fetches, *kinds).withColumn(
                _KIND_COLUMN, urls.classify_url(F.col("url"), kinds)
            ),
            _KIND_COLUMN,
        )


@dataclass(frozen=True)
class Only:
    """Narrows any dataset to one or several teams, seasons or dates, by url and so before anything is parsed.

    A page whose url names no such thing stays, as a league's ratings do for any team. A game's team is the home team.
    """

    teams: str | Collection[str] = ()
    seasons: int | Collection[int] = ()
    dates: datetime.date | Collection[datetime.date] = ()

    def of(self, fetches: DataFrame) -> DataFrame:
        url = F.col("url")
        for key, wanted in {
            "team": self.teams,
            "page_year": self.seasons,
            "page_date": self.dates,
        }.items():
            if wanted:
                named = urls.extract_url_keys(url, urls.classify_url(url))[key]
                fetches = fetches.where(
                    ~named.isin(ensure_list(wanted)).eqNullSafe(False)
                )
        return fetches


def parse(
    pages: DataFrame, **readers: markup.TableParser | markup.ElementParser
) -> DataFrame:
    """Replace the `html` column by one array column for each named reader."""
    kept = [column for column in pages.schema if column.name != "html"]
    parsed = [
        StructField(name, DataType.fromDDL(reader.data_type))
        for name, reader in readers.items()
    ]
    arrow_types = {column.name: to_arrow_type(column.dataType) for column in parsed}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                part = batch.slice(start, _PAGES_PER_BATCH)
                documents = part["html"].to_pylist()
                part = part.drop_columns(["html"])
                for name, reader in readers.items():
                    part = part.append_column(
                        name, pa.array(map(reader, documents), arrow_types[name])
                    )
                yield part

    return pages.mapInArrow(parse_batches, StructType(kept + parsed))
