"""Calling the AQI web API once per request row.

The request table (``build_requests``) is split over as many tasks as it takes
to keep up the wanted rate.  All tasks together make at most one call every
``pause_s`` seconds: each waits that long for every task, and they start in
turn.  A failing call affects only its own row: HTTP errors keep their status
and body, transport failures get a NULL status and the failure text, with any
credential removed.

The transport is injectable: anything callable as ``transport(url)`` that
returns ``(status_code, body)`` or raises.  ``HttpTransport`` adds the API key
itself, so the key never appears in a column.  Fetching is a side effect:
land the result once (``plans.jobs.land_poll``) and read the landed table,
rather than running several actions over the lazy fetch.
"""

from __future__ import annotations

import math
import re
import time
import urllib.error
import urllib.request

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

import smogwatch.sources.fetch as _this

_KEY_VALUE = re.compile(r"key=[^&\s)]*")

# City endpoint of the AQI API; request URLs add city, state and country.
API_URL = "https://api.airfeed.invalid/v2/city"


def strip_credentials(text: str | None) -> str | None:
    """Replace the value of every ``key=`` parameter with ``***``."""
    return None if text is None else _KEY_VALUE.sub("key=***", text)


class HttpTransport:
    """HTTPS GET with the API key appended to the request URL."""

    def __init__(self, api_key: str | None = None, timeout_s: float = 30.0):
        self.api_key = api_key
        self.timeout_s = timeout_s

    def __call__(self, url: str) -> tuple[int, str]:
        if not self.api_key:
            raise ConnectionError("no API key configured for the AQI API")
        sep = "&" if "?" in url else "?"
        try:
            with urllib.request.urlopen(f"{url}{sep}key={self.api_key}", timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")


# Seconds that one call usually takes.
CALL_S = 2.0


def _fetch_partition(transport, pause_s: float, tasks: int):
    def run(batches):
        calls = 0
        for pdf in batches:
            status, body, error = [], [], []
            for url in pdf["url"]:
                time.sleep(pause_s * (tasks if calls else TaskContext.get().partitionId()))
                calls += 1
                try:
                    code, text = transport(url)
                    status.append(int(code))
                    body.append(text)
                    error.append(None)
                except Exception as exc:
                    status.append(None)
                    body.append(None)
                    error.append(strip_credentials(f"{type(exc).__name__}: {exc}"))
            out = pdf.copy()
            out["status_code"] = status
            out["status_code"] = out["status_code"].astype("Int32")
            out["body"] = body
            out["error"] = error
            yield out

    return run


def fetch_responses(requests: DataFrame, transport=None, pause_s: float = 15.0,
                    partitions: int | None = None) -> DataFrame:
    """Request columns plus ``status_code, body, error`` for every request row.

    ``pause_s`` is the least time between two calls of the whole job.
    ``partitions`` sets how many tasks call the API at once; the default is
    what that rate needs, and without a pause the input's partitioning.
    """
    transport = transport if transport is not None else HttpTransport()
    schema = T.StructType(
        requests.schema.fields
        + [T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType()),
           T.StructField("error", T.StringType())]
    )
    if pause_s and not partitions:
        partitions = math.ceil(CALL_S / pause_s)
    if partitions:
        requests = requests.repartition(partitions)
    return requests.mapInPandas(_fetch_partition(transport, pause_s, partitions or 1), schema)


# Executors need not have this package installed: the fetch code travels
# with the task.
cloudpickle.register_pickle_by_value(_this)
