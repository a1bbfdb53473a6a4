"""Fallback parser for JSON that exceeds the limits of Spark's parser.

Spark rejects values nested 1,000 levels deep, numbers of over 1,000 digits and field names of
over 50,000 characters, all of which are valid JSON.
"""

import json
import re
from collections.abc import Sequence
from itertools import chain

# Input shorter than this cannot hit any of Spark's parser limits.
SHORTEST_REFUSED = 1000

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"\[\]{}]+|.', re.DOTALL)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _parse_strict_json(text: str) -> object:
    return json.loads(text, parse_int=float, parse_constant=_reject_json_constant)


def _collapse_nested_values(text: str) -> str:
    """Validate each nested array or object, innermost first, and replace it with ``[]``."""
    stack = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse_strict_json("".join(stack.pop()))
            stack[-1].append("[]")
    return "".join(chain.from_iterable(stack[:3]))


def select_string_fields(text: str | None, names: Sequence[str]) -> str | None:
    """Return a JSON object containing only the top-level string fields listed in ``names``.

    Return None if ``text`` is not a valid JSON object.
    """
    try:
        parsed = _parse_strict_json(_collapse_nested_values(text)) if text else None
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return json.dumps(
        {name: parsed[name] for name in names if isinstance(parsed.get(name), str)}
    )
