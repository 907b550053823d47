"""Offset-paged REST API as a Spark data source.

The API serves rows sorted by a field, ``limit`` rows per page at offsets
0, limit, 2*limit, ...; a page past the end is empty.  With ``P`` readers,
reader ``i`` fetches pages i, i+P, i+2P, ... until its first empty page, so
pages are fetched in parallel on executors and each row is read once.
There is no total count to plan with, so a reader learns the end by asking.

An API without paging answers one request with the whole list; such a read
sends neither ``limit`` nor ``offset`` and takes the answer as complete.

Pages are landed (written) before they are parsed further, so a scan's
result is fixed once read, even if the API changes afterwards.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


class ApiError(RuntimeError):
    """A page request failed; the scan fails with it."""


def http_fetch(url: str, params: dict, headers: dict, timeout: float = 30.0) -> list[dict]:
    """GET one page as a JSON array; any non-2xx status raises ``ApiError``."""
    query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
    request = urllib.request.Request(f"{url}?{query}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.loads(response.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        raise ApiError(f"{url}: HTTP {err.code}") from err


class _Stripe(InputPartition):
    def __init__(self, index: int):
        super().__init__(index)
        self.index = index


class _PagedReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict, fetch):
        self.schema = schema
        self.fetch = fetch
        self.url = options.get("url", "")
        self.readers = int(options.get("readers", "4"))
        self.limit = int(options.get("limit", "50"))
        self.paged = options.get("paged", "true") == "true"
        self.headers = json.loads(options.get("headers", "{}"))
        self.params = {"sort_field": options.get("sort_field", "delivery_ts"),
                       "sort_direction": options.get("sort_direction", "asc"),
                       "from": options.get("from"), "to": options.get("to")}

    def partitions(self):
        return [_Stripe(i) for i in range(self.readers if self.paged else 1)]

    def read(self, partition):
        names = self.schema.fieldNames()
        if not self.paged:
            for row in self.fetch(self.url, self.params, self.headers):
                yield tuple(row.get(n) for n in names)
            return
        page = partition.index
        while True:
            params = dict(self.params, limit=self.limit, offset=page * self.limit)
            rows = self.fetch(self.url, params, self.headers)
            if not rows:
                return
            for row in rows:
                yield tuple(row.get(n) for n in names)
            page += self.readers


def paged_api_source(fetch=http_fetch, name: str = "paged_api") -> type[DataSource]:
    """A data source class reading through ``fetch(url, params, headers)``.

    ``fetch`` returns one page as a list of dicts and raises on failure; the
    default is a plain HTTP GET.  Options: url, limit (page size, default
    50), readers (parallel stripes, default 4), paged (default true), sort_field, sort_direction,
    from, to, headers (a JSON object, e.g. API key headers) and schema.
    """

    class PagedApi(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return self.options["schema"]

        def reader(self, schema):
            return _PagedReader(schema, self.options, fetch)

    return PagedApi


def read_paged_api(spark: SparkSession, schema: StructType | str, fetch=http_fetch,
                   landing: str | None = None, **options) -> DataFrame:
    """Scan a paged API; with ``landing``, a folder that doesn't exist yet, the raw
    rows are written there first and the result is read back from the landed files."""
    source = paged_api_source(fetch)
    spark.dataSource.register(source)
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    reader = spark.read.format(source.name()).option("schema", ddl)
    for key, value in options.items():
        reader = reader.option(key, value if isinstance(value, str) else json.dumps(value)
                               if isinstance(value, dict) else str(value))
    df = reader.load()
    if landing is None:
        return df
    # Landed pages keep full microseconds (Spark's JSON default is milliseconds).
    formats = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    df.write.options(**formats).json(landing)
    return (spark.read.schema(schema if isinstance(schema, StructType) else ddl)
            .options(**formats).json(landing))


def read_unpaged_api(spark: SparkSession, schema: StructType | str, landing: str, fetch=http_fetch,
                     **options) -> DataFrame:
    """The whole list of an API without paging, by exactly one request.

    The answer is landed in the new folder ``landing``, and every later use reads
    it there.  A failed request fails the read; where Spark is set to retry a
    lost or failed task, the retry asks once more.
    """
    return read_paged_api(spark, schema, fetch, landing, paged="false", **options)
