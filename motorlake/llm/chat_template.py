r"""Chat template: each turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline.

A control token inside a role or text is escaped with a backslash after its first character, as in ``<\/s>``. An already
escaped token gets another backslash, so escaping round-trips exactly. All other text is left unchanged.
"""

import re

# Matches the first character of <s>, </s>, <|, |>, [INST] or [/INST], whether or not it is already escaped.
_CONTROL_PREFIX_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\|(?=\\*+>)|\[(?=\\*+/?INST\]))"
_UNESCAPED = re.compile(_CONTROL_PREFIX_PATTERN)
_ESCAPED = re.compile(_CONTROL_PREFIX_PATTERN + r"\\")
_TURN_PATTERN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

TURN_END = "</s>\n"


def escape(text: str) -> str:
    """Escape all control tokens in the text."""
    return _UNESCAPED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def format_turn_prefix(role: str) -> str:
    """Return the role header that precedes a turn's text."""
    return f"<|{escape(role)}|>\n"


def render_turn(role: str, text: str) -> str:
    """Render one turn with the chat template."""
    return format_turn_prefix(role) + escape(text) + TURN_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted string into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
