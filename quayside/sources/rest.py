"""REST event source: a Spark data source that pages through the events service.

``spark.read.format("quayside_events")`` with options

* ``url``: service endpoint (``https://...``);
* ``token``: bearer token; ``datasets``, ``types``: comma-separated lists;
* ``start``, ``end``: date range (end exclusive), ``slice_days``: days per partition;
* ``limit``: page size; ``timeout``: seconds per request; ``method``: GET or POST.

Each partition is one date slice, fetched page by page on an executor until a
short page, so a long range is spread over the cluster.  Rows have the
delivered event layout (``event_id``, ``event_type``, ``vessel``, ``port``,
``start``, ``end``, ``duration_hours``) plus ``slice_start`` and ``page_offset``.
The statistics request (daily counts per confidence level) uses the same
transport with another body; see ``stats_request``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

EVENT_DDL = (
    "event_id string, event_type string, "
    "vessel struct<id:string,ssvid:string,name:string,flag:string,vessel_class:string>, "
    "port struct<id:string,name:string,country:string,coordinates:array<double>>, "
    "start string, `end` string, duration_hours double, slice_start string, page_offset int"
)


class DaySlice(InputPartition):
    def __init__(self, start: str, end: str):
        self.start = start
        self.end = end


def stats_request(datasets: list[str], confidences: list[int], start: str, end: str, interval: str = "DAY") -> dict:
    """Body of a statistics request: counts per interval for the given confidence levels."""
    return {
        "datasets": datasets,
        "confidences": [str(c) for c in confidences],
        "startDate": start,
        "endDate": end,
        "timeseriesInterval": interval,
    }


def _fetch(options: dict, slice_start: str, slice_end: str, offset: int) -> dict:
    url = options["url"]
    limit = int(options.get("limit", "1000"))
    timeout = float(options.get("timeout", "100"))
    params = {"start-date": slice_start, "end-date": slice_end, "limit": limit, "offset": offset}
    for i, name in enumerate(filter(None, options.get("datasets", "").split(","))):
        params[f"datasets[{i}]"] = name
    for i, name in enumerate(filter(None, options.get("types", "").split(","))):
        params[f"types[{i}]"] = name
    headers = {"Authorization": f"Bearer {options.get('token', '')}", "Accept": "application/json"}
    if options.get("method", "GET").upper() == "POST":
        body = json.dumps(params).encode()
        request = urllib.request.Request(url, data=body, headers={**headers, "Content-Type": "application/json"})
    else:
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


def _event_tuple(e: dict, slice_start: str, offset: int) -> tuple:
    vessel = e.get("vessel")
    port = e.get("port")
    return (
        e.get("event_id"),
        e.get("event_type"),
        None if vessel is None else tuple(vessel.get(k) for k in ("id", "ssvid", "name", "flag", "vessel_class")),
        None if port is None else (port.get("id"), port.get("name"), port.get("country"), port.get("coordinates")),
        e.get("start"),
        e.get("end"),
        e.get("duration_hours"),
        slice_start,
        offset,
    )


class EventsApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[DaySlice]:
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options["end"])
        step = dt.timedelta(days=int(self.options.get("slice_days", "1")))
        out, cur = [], start
        while cur < end:
            nxt = min(cur + step, end)
            out.append(DaySlice(cur.isoformat(), nxt.isoformat()))
            cur = nxt
        return out

    def read(self, partition: DaySlice) -> Iterator[tuple]:
        limit = int(self.options.get("limit", "1000"))
        offset = 0
        while True:
            page = _fetch(self.options, partition.start, partition.end, offset)
            entries = page.get("entries", page.get("events", [])) or []
            for e in entries:
                yield _event_tuple(e, partition.start, offset)
            if len(entries) < limit:
                return
            offset += limit


class EventsApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "quayside_events"

    def schema(self) -> str:
        return EVENT_DDL

    def reader(self, schema) -> DataSourceReader:
        return EventsApiReader(dict(self.options))


def register(spark) -> None:
    """Register the source (and ship this package to the executors' Python workers)."""
    from quayside.session import ship_package

    ship_package(spark)
    spark.dataSource.register(EventsApiSource)


def fetch_stats(spark, url: str, token: str, body: dict, schema, timeout: float = 100.0):
    """POST one statistics request from an executor and parse the reply with the caller's schema.

    Returns a DataFrame with the parsed reply in column ``stats`` (NULL when
    the reply does not match ``schema``) and the error text, if any, in ``error``.
    """
    import pandas as pd

    from quayside.session import ship_package

    ship_package(spark)
    payload = json.dumps(body)

    def call(batches):
        for _ in batches:
            request = urllib.request.Request(
                url,
                data=payload.encode(),
                headers={"Authorization": f"Bearer {token}", "Content-Type": "application/json"},
            )
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    yield pd.DataFrame({"reply": [response.read().decode("utf-8")], "error": [None]})
            except Exception as exc:  # the reply or the failure is the result
                yield pd.DataFrame({"reply": [None], "error": [f"{type(exc).__name__}: {exc}"]})

    raw = spark.range(1).mapInPandas(call, "reply string, error string")
    return raw.select(F.from_json("reply", schema).alias("stats"), "error")


REQUEST_DDL = "datasets array<string>, confidences array<string>, startDate string, endDate string, timeseriesInterval string"
STATS_DDL = "numEvents long, numVessels long, timeseries array<struct<date: string, value: long>>"


def recorded_stats(responses: DataFrame, body: dict) -> DataFrame:
    """The newest successful answer to the statistics request ``body`` among recorded ones, one row per interval.

    Requests are compared as values: neither the order of keys or list items nor spacing matters.
    """
    asked = F.from_json("request", REQUEST_DDL)
    same = F.lit(True)
    for key, value in body.items():
        if isinstance(value, list):
            same = same & (F.array_sort(asked[key]) == F.array(*map(F.lit, sorted(value))))
        else:
            same = same & (asked[key] == value)
    stats = F.from_json("body", STATS_DDL)
    answers = responses.filter((F.col("status") == 200) & same & stats["timeseries"].isNotNull())
    newest = answers.agg(F.max_by(F.struct("received_at", "body"), F.struct("received_at", "response_id")).alias("answer"))
    parsed = newest.select("answer.received_at", F.from_json("answer.body", STATS_DDL).alias("stats"))
    return parsed.select("received_at", "stats.numEvents", "stats.numVessels", F.explode("stats.timeseries").alias("point")).select(
        F.to_date(F.substring("point.date", 1, 10)).alias("date"), "point.value", "numEvents", "numVessels", "received_at"
    )


def recorded_events(feed: DataFrame, types: list[str], start: str, end: str, limit: int) -> DataFrame:
    """Recorded deliveries that answer a request for event types and start dates (``end`` exclusive), in pages of each day.

    The layout is that of the ``quayside_events`` source.
    """
    day = F.substring("start", 1, 10)
    wanted = F.lower("event_type").isin(types) & day.rlike(r"^\d{4}-\d{2}-\d{2}$") & (day >= start) & (day < end)
    rows = feed.filter(wanted).dropDuplicates(["file_name", "position"]).withColumn("slice_start", day)
    place = F.row_number().over(Window.partitionBy("slice_start").orderBy("file_name", "position")) - 1
    return rows.select(
        "event_id", "event_type", "vessel", "port", "start", "end", "duration_hours", "slice_start", (place - place % limit).alias("page_offset")
    )
