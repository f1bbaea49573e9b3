"""Paginate an ordered table at any offset without a global sort.

A histogram of the first sort column locates the bin where a page starts and that bin's row offset. Oversized bins
are refined recursively. A bin holding a single value, such as a stuck or missing counter, is refined on the next
sort column instead. The page is then fetched with a small top-k query from the start of its bin.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    lit,
    min_by,
    xxhash64,
)

from riglake.operators.numbering import take_top_n
from riglake.operators.rows import explode_matching_labels, union_all

MAX_PAGE_ROWS = 100

_BINS = 1000


@dataclass(frozen=True)
class Page:
    """A page request. A negative offset is treated as 0; the limit is clamped to 1..100 and defaults to 100."""

    offset: int = 0
    limit: int | None = None

    @property
    def first_row(self) -> int:
        return max(self.offset, 0) + 1

    @property
    def last_row(self) -> int:
        size = (
            MAX_PAGE_ROWS
            if self.limit is None
            else min(max(self.limit, 1), MAX_PAGE_ROWS)
        )
        return self.first_row + size - 1


def take_pages(
    rows: DataFrame,
    order: Sequence[str],
    requests: Mapping[str, Page],
    bin_rows: int = 8192,
) -> DataFrame:
    """Fetch several named pages together, returning ``request``, ``row_no`` and the input columns.

    The ``order`` columns sort ascending with nulls last. Each page sorts at most ``bin_rows`` rows besides its own.
    """
    full_range = _RowRange(rows, order, bin_rows)
    sort_cols = list(map(asc_nulls_last, order))
    # Pages that start in the same bin share one top-k query.
    pages_by_bin: dict[int, dict[str, Page]] = defaultdict(dict)
    for name, page in requests.items():
        pages_by_bin[full_range.around(page.first_row, page.last_row)[1]][name] = page

    def fetch_group(group: Mapping[str, Page]) -> DataFrame:
        last_row = max(page.last_row for page in group.values())
        candidates, offset = full_range.around(
            min(page.first_row for page in group.values()), last_row
        )
        row_no = col("_place") + offset
        request = explode_matching_labels(
            {
                name: row_no.between(page.first_row, page.last_row)
                for name, page in group.items()
            }
        )
        numbered_df = take_top_n(candidates, sort_cols, last_row - offset, "_place")
        return numbered_df.select(
            request.alias("request"), row_no.alias("row_no"), "*"
        ).drop("_place")

    pages = union_all(map(fetch_group, pages_by_bin.values()))
    return pages.orderBy("request", "row_no").limit(MAX_PAGE_ROWS * len(requests))


class _RowRange:
    """A contiguous range of rows in sort order. ``parent_bin`` is its bin in a coarser histogram of the same column."""

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        bin_rows: int,
        parent_bin: Row | None = None,
    ):
        self._rows = rows
        self._order = order
        self._bin_rows = bin_rows
        self._outer = parent_bin
        self._refined: dict[int, _RowRange] = {}

    def around(self, first: int, last: int) -> tuple[DataFrame, int]:
        """Return candidate rows from at or shortly before row ``first`` through at least ``last``, and their offset."""
        if not self._order:
            return self._rows.limit(last - first + 1), first - 1
        bins = [
            (offset, bin_)
            for offset, bin_ in self._histogram
            if offset < last and offset + bin_.size >= first
        ]
        if not bins:
            return self._rows.limit(0), first - 1
        offset, start_bin = bins[0]
        if first - offset <= self._bin_rows:
            return self._within([bin_ for _, bin_ in bins]), offset
        if offset not in self._refined:
            remaining_order, parent_bin = (
                (self._order[1:], None)
                if start_bin.is_tie
                else (self._order, start_bin)
            )
            self._refined[offset] = _RowRange(
                self._within([start_bin]), remaining_order, self._bin_rows, parent_bin
            )
        candidates, offset_in_bin = self._refined[offset].around(
            first - offset, min(last - offset, start_bin.size)
        )
        return (
            candidates.unionByName(self._within([bin_ for _, bin_ in bins[1:]])),
            offset + offset_in_bin,
        )

    def _within(self, bins: Sequence[Row]) -> DataFrame:
        value = col(self._order[0])
        non_null_bins = [bin_ for bin_ in bins if bin_.low is not None]
        in_range = (
            value.between(non_null_bins[0].low, non_null_bins[-1].high)
            if non_null_bins
            else lit(False)
        )
        return self._rows.filter(
            in_range | (value.isNull() & (len(non_null_bins) < len(bins)))
        )

    @cached_property
    def _histogram(self) -> list[tuple[int, Row]]:
        """Compute up to a thousand bins in sort order, each paired with its row offset."""
        value = col(self._order[0])
        bins_df = self._rows.groupBy(self._bin(value).alias("number")).agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.min(value).eqNullSafe(F.max(value)).alias("is_tie"),
            min_by(value, xxhash64(value)).alias("pivot"),
        )
        histogram, offset = [], 0
        for bin_ in sorted(bins_df.collect(), key=lambda bin_: bin_.number):
            histogram.append((offset, bin_))
            offset += bin_.size
        return histogram

    def _bin(self, value: Column) -> Column:
        """Assign integers to equal-width bins, and other values to bins below, at or above a hash-selected pivot."""
        if self._outer is None:
            return value.isNull()
        if isinstance(self._outer.low, int):
            width = (self._outer.high - self._outer.low) // _BINS + 1
            return call_function("div", value.cast("bigint"), lit(width))
        return (value > self._outer.pivot).cast("int") + (
            value >= self._outer.pivot
        ).cast("int")
