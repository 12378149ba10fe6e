"""Chat template: turn markers, attachment placeholders and reversible escaping."""

import re
from collections.abc import Iterator

# Opening and closing markers by role. For any other role, the name is written between [ROLE] and [/ROLE].
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
BOS_TOKEN = "<s>"

_SQUARE_MARKER_SUFFIX = (
    r"/?(?:SYSTEM|INST|ANSWER|ROLE|TURN|(?:IMAGE|AUDIO|DOCUMENT)_[0-9]+)\]"
)
_ANGLE_MARKER_SUFFIX = r"/?s>"
_TO_ESCAPE = re.compile(
    rf"\[(?=\\*{_SQUARE_MARKER_SUFFIX})|<(?=\\*{_ANGLE_MARKER_SUFFIX})"
)
_ESCAPED = re.compile(
    rf"\[\\(?=\\*{_SQUARE_MARKER_SUFFIX})|<\\(?=\\*{_ANGLE_MARKER_SUFFIX})"
)
_OPENING_MARKER = re.compile(
    r"\[(?:SYSTEM|INST|ANSWER)\]|\[ROLE\](.*?)\[/ROLE\]", re.DOTALL
)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    r"""Escape control strings with a backslash: `[INST]` becomes `[\INST]`, and `[\INST]` becomes `[\\INST]`."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda match: match[0][0], text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing turn markers for a role."""
    return MARKERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "[/TURN]")


def placeholder(part_type: str, number: int) -> str:
    """Return the text placeholder for an attachment, such as `[IMAGE_1]`."""
    return f"[{part_type.upper()}_{number}]"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text, leaving placeholders unchanged."""
    position = 0
    while opening := _OPENING_MARKER.search(formatted, position):
        role = _ROLE_BY_MARKER.get(opening[0]) or unescape(opening[1])
        position = formatted.index(get_role_markers(role)[1], opening.end())
        yield role, unescape(formatted[opening.end() : position])
