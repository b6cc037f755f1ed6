"""Parsers for the JSON response envelopes from the fetch proxy and the hosted model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, struct, when

from jobledger.functions.columns import built_once, let
from jobledger.functions.json_values import json_number, parse_document

BAD_ENVELOPE = "bad_envelope"

_FETCH_SCHEMA = "struct<status:string, message:string, solution:struct<status:variant, response:string>>"
_REPLY_SCHEMA = """struct<
    model:string,
    choices:array<struct<message:struct<content:string>>>,
    usage:struct<prompt_tokens:bigint, completion_tokens:bigint>,
    error:struct<type:string>>"""


@built_once
def fetch_result(body: Column | str) -> Column:
    """Parse a proxy response into `struct(html, error, http_status)`. Exactly one of html and error is null.

    The upstream HTTP status is informational only: an HTTP error page is still returned as html.
    """

    def extract_fields(envelope: Column) -> Column:
        is_ok = envelope["status"].eqNullSafe("ok")
        html = envelope["solution"]["response"]
        error = (
            when(envelope.isNull(), BAD_ENVELOPE)
            .when(~is_ok, coalesce(envelope["message"], lit("unknown")))
            .when(html.isNull(), BAD_ENVELOPE)
        )
        return struct(
            when(is_ok, html).alias("html"),
            error.alias("error"),
            json_number(envelope["solution"]["status"]).alias("http_status"),
        )

    return let(parse_document(body, _FETCH_SCHEMA), extract_fields)


@built_once
def model_reply(body: Column | str) -> Column:
    """Parse a chat completion into `struct(model, content, error, prompt_tokens, completion_tokens)`.

    `error` is null when the first choice has a message, regardless of its content.
    """

    def extract_fields(response: Column) -> Column:
        message = get(response["choices"], 0)["message"]
        error = when(response.isNull(), "bad_body").when(
            message.isNull(), coalesce(response["error"]["type"], lit("no_choice"))
        )
        return struct(
            coalesce(response["model"], lit("unknown")).alias("model"),
            message["content"].alias("content"),
            error.alias("error"),
            coalesce(response["usage"]["prompt_tokens"], lit(0)).alias("prompt_tokens"),
            coalesce(response["usage"]["completion_tokens"], lit(0)).alias(
                "completion_tokens"
            ),
        )

    return let(parse_document(body, _REPLY_SCHEMA), extract_fields)
