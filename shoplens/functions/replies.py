"""Reading raw replies of a chat-completion text model.

A reply is stored as the raw JSON text the model service returned. The text of the
first choice is the description; the usage block reports tokens for cost tracking.
The JSON is parsed against a declared schema, so a cut-off or otherwise invalid reply
yields NULL instead of a partial value, and an empty ``choices`` list, a NULL
``content`` or a missing field all yield NULL without failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLY_SCHEMA = (
    "struct<choices: array<struct<message: struct<content: string>, finish_reason: string>>, "
    "usage: struct<total_tokens: bigint>>"
)


def parse_reply(response: Column) -> Column:
    # As the only element of an array, a reply followed by more text is invalid as a whole.
    whole = F.concat(F.lit("["), response, F.lit("]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    found = F.from_json(whole, f"array<{REPLY_SCHEMA}>", options)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def reply_text(response: Column) -> Column:
    """``choices[0].message.content`` of a reply; NULL when absent or unreadable."""
    first = F.get(parse_reply(response).getField("choices"), 0)
    return first.getField("message").getField("content")


def finish_reason(response: Column) -> Column:
    """``choices[0].finish_reason`` of a reply, 'length' for a text that was cut off; NULL when absent or unreadable."""
    return F.get(parse_reply(response).getField("choices"), 0).getField("finish_reason")


def reply_tokens(response: Column) -> Column:
    """``usage.total_tokens`` of a reply; NULL when absent or unreadable."""
    return parse_reply(response).getField("usage").getField("total_tokens")
