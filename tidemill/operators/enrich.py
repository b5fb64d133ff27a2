"""Row enrichment from a remote service, with concurrent requests in each task."""

from __future__ import annotations

import asyncio
from collections.abc import AsyncIterator, Awaitable, Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractAsyncContextManager, AsyncExitStack, asynccontextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

Request = Callable[..., Awaitable[Any]]


@dataclass(frozen=True)
class ServiceConfig:
    """Configuration for calling a remote service.

    Attributes:
        connect: Opens the client for a task: an async function that maps a row's inputs to a response.
        answer_type: The Spark SQL type of a response.
        capacity: The maximum number of concurrent requests per task.
        timeout_s: The request timeout in seconds.
        on_timeout: Returns a fallback response given the inputs of a request that timed out. If unset,
            the task fails and Spark retries it.
    """

    connect: Callable[[], AbstractAsyncContextManager[Request]]
    answer_type: str
    capacity: int = 10
    timeout_s: float = 10.0
    on_timeout: Callable[..., Any] | None = None

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError(f"a capacity must be at least 1, not {self.capacity}")


def make_http_client(
    url_template: str, max_connections: int, timeout_s: float
) -> Callable[[], AbstractAsyncContextManager[Request]]:
    """Return a factory for a client that fills the URL's ``{}`` placeholders with a row's inputs and fetches it as text.

    If any input is null, no request is sent and the response is null.
    """

    def fetch(values: tuple) -> str | None:
        if None in values:
            return None
        with urlopen(
            url_template.format(*[quote(str(value), safe="") for value in values]),
            timeout=timeout_s,
        ) as response:
            return response.read().decode()

    @asynccontextmanager
    async def connect() -> AsyncIterator[Request]:
        with ThreadPoolExecutor(max_connections) as pool:
            yield lambda *values: asyncio.get_running_loop().run_in_executor(
                pool, fetch, values
            )

    return connect


def enrich(
    df: DataFrame, service: ServiceConfig, input_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the service's response to each row of a batch or streaming DataFrame, preserving row order.

    Requests are deduplicated within each Arrow batch, so a hot key does not overload the service.
    A retried task resends its requests, so they must be idempotent.
    """
    response_type = DataType.fromDDL(service.answer_type)
    arrow_type = to_arrow_type(response_type)

    def enrich_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with asyncio.Runner() as runner:
            exit_stack = AsyncExitStack()
            send_request = runner.run(exit_stack.enter_async_context(service.connect()))
            try:
                for batch in batches:
                    request_args = list(
                        zip(
                            *[batch[column].to_pylist() for column in input_cols],
                            strict=True,
                        )
                    )
                    responses = runner.run(
                        _fetch_responses(service, send_request, request_args)
                    )
                    yield batch.append_column(
                        output_col,
                        pa.array(
                            [responses[args] for args in request_args], arrow_type
                        ),
                    )
            finally:
                runner.run(exit_stack.aclose())

    return df.mapInArrow(
        enrich_batches,
        StructType([*df.schema.fields, StructField(output_col, response_type)]),
    )


async def _fetch_responses(
    service: ServiceConfig, send_request: Request, request_args: list[tuple]
) -> dict[tuple, Any]:
    responses: dict[tuple, Any] = {}
    pending_args = iter(dict.fromkeys(request_args))

    async def run_worker() -> None:
        for args in pending_args:
            try:
                responses[args] = await asyncio.wait_for(
                    send_request(*args), service.timeout_s
                )
            except TimeoutError:
                if service.on_timeout is None:
                    raise
                responses[args] = service.on_timeout(*args)

    async with asyncio.TaskGroup() as task_group:
        for _ in range(service.capacity):
            task_group.create_task(run_worker())
    return responses
