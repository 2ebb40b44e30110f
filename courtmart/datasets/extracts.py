"""The result type for dataset jobs, with shared helpers for reading page tables and recording rejected input."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.urls import PageKind
from courtmart.pages.fetches import get_current_pages, parse
from courtmart.pages.markup import TableParser
from courtmart.scratch import checkpoint_eagerly
from courtmart.storage.tables import Area

log = logging.getLogger(__name__)


class ExtractResult(NamedTuple):
    """A dataset's extracted rows and its rejected inputs. Each reject has a `reason`."""

    rows: DataFrame
    rejects: DataFrame

    def quarantined(self, area: Area | None, name: str) -> DataFrame:
        """Write the rejects to the `<name>_rejects` table in `area` (a new area if None) and return the valid rows."""
        area = area or Area.empty(self.rows.sparkSession)
        if reject_count := area.keep(f"{name}_rejects", self.rejects):
            log.info(
                "%s skipped %d inputs; see %s_rejects in %s",
                name,
                reject_count,
                name,
                area.path,
            )
        return self.rows


def read_tables(
    fetches: DataFrame,
    kind: PageKind,
    id_pattern: str | None = None,
    first: int | None = None,
) -> DataFrame:
    """Return `page_id`, `url` and the matching `tables` of each current page, parsed once for both rows and rejects.

    `fetches` may also be a previously parsed result with more tables, so several datasets can share one parse.
    """
    if "tables" not in fetches.columns:
        return checkpoint_eagerly(
            parse(
                get_current_pages(fetches, kind), tables=TableParser(id_pattern, first)
            )
        )
    matching_tables = (
        F.filter(
            "tables", lambda table: table["table_id"].rlike(rf"\A(?:{id_pattern})\z")
        )
        if id_pattern
        else F.col("tables")
    )
    return fetches.withColumn(
        "tables", F.slice(matching_tables, 1, first) if first else matching_tables
    )


def build_rejects(
    pages: DataFrame, reason: str | Column, detail: Column | None = None
) -> DataFrame:
    """Project pages, or rows extracted from them, to the rejects schema: `page_id`, `url`, `reason` and `detail`."""
    return pages.select(
        "page_id",
        "url",
        F.lit(reason).alias("reason"),
        F.lit(detail).cast("string").alias("detail"),
    )


def get_missing_table_rejects(pages: DataFrame) -> DataFrame:
    """Return rejects for pages with no matching table or with a table that exceeds the size limit."""
    has_oversized_table = F.exists("tables", lambda table: table["rows"].isNull())
    reason = F.when(F.size("tables") == 0, "no_table").when(
        has_oversized_table, "table_too_large"
    )
    return build_rejects(pages.filter(reason.isNotNull()), reason)
