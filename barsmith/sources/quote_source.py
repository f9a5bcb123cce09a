"""Market-data providers as a Spark data source.

Register :class:`QuoteSource` and read ``quotes`` like any format. Each task asks the provider for the bars of
some tickers, and only for the days that the query's filters on ``trade_date`` leave::

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(QuoteSource)
    history = (spark.read.format("quotes").option("provider", "barsmith.sources.quote_source:FolderProvider")
               .option("path", "/folder/of/tickers").load().where("trade_date >= '2024-01-01'"))

The result has the columns that :func:`barsmith.sources.provider.quote_history_source` expects of a provider.
"""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from importlib import import_module

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition,
                                    LessThan, LessThanOrEqual)

BARS = pa.schema([("ticker", pa.string()), ("trade_date", pa.timestamp("us")), *((c, pa.float64()) for c in ("open", "high", "low", "close")),
                  ("volume", pa.int64()), *((c, pa.float64()) for c in ("dividends", "stock_splits", "capital_gains"))])


class QuoteProvider(ABC):
    """What a market-data provider has to offer. ``options`` are those of the read, in lower case."""

    def __init__(self, options: dict[str, str]):
        self.options = options

    @abstractmethod
    def tickers(self) -> list[str]:
        """All tickers it knows."""

    @abstractmethod
    def bars(self, ticker: str, first: dt.datetime, last: dt.datetime) -> Iterable[pa.RecordBatch]:
        """Daily bars of one ticker with ``first <= trade_date <= last``, with the columns of ``BARS``."""


class FolderProvider(QuoteProvider):
    """Bars from Parquet files in one folder ``ticker=<ticker>`` for each ticker under the option ``path``."""

    def tickers(self) -> list[str]:
        source, path = fs.FileSystem.from_uri(self.options["path"])
        return sorted(f.base_name.removeprefix("ticker=") for f in source.get_file_info(fs.FileSelector(path)) if f.base_name.startswith("ticker="))

    def bars(self, ticker: str, first: dt.datetime, last: dt.datetime) -> Iterable[pa.RecordBatch]:
        source, path = fs.FileSystem.from_uri(self.options["path"])
        day = ds.field("trade_date")
        table = ds.dataset(f"{path}/ticker={ticker}", BARS.remove(0), "parquet", source).to_table(filter=(day >= first) & (day <= last))
        return table.add_column(0, BARS.field(0), pa.array([ticker] * len(table), pa.string())).to_batches()


class TickerGroup(InputPartition):
    def __init__(self, tickers: list[str]):
        self.tickers = tickers


class QuoteReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        module, _, name = options["provider"].partition(":")
        self.provider: QuoteProvider = getattr(import_module(module), name)(options)
        self.size = int(options.get("tickers_per_task", 100))
        self.first, self.last = dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrows the days to fetch. All filters are returned, so Spark applies them to the fetched rows as well."""
        for f in filters:
            if getattr(f, "attribute", None) == ("trade_date",):
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    self.first = max(self.first, f.value.replace(tzinfo=None))
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    self.last = min(self.last, f.value.replace(tzinfo=None))
            yield f

    def partitions(self) -> list[InputPartition]:
        tickers = self.provider.tickers()
        return [TickerGroup(tickers[i:i + self.size]) for i in range(0, len(tickers), self.size)]

    def read(self, partition: TickerGroup) -> Iterator[pa.RecordBatch]:
        for ticker in partition.tickers:
            yield from self.provider.bars(ticker, self.first, self.last)


class QuoteSource(DataSource):
    """The data source ``quotes``. Options: ``provider`` (``module:Class``), ``tickers_per_task``, and the provider's own."""

    @classmethod
    def name(cls) -> str:
        return "quotes"

    def schema(self) -> str:
        return ("ticker string, trade_date timestamp_ntz, open double, high double, low double, close double, volume bigint, "
                "dividends double, stock_splits double, capital_gains double")

    def reader(self, schema) -> QuoteReader:
        return QuoteReader({key.lower(): value for key, value in self.options.items()})
