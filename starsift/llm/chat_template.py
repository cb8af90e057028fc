"""An ``[INST]``-style chat template that supports lossless round-trip parsing."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

BOS_TOKEN = "<s>"
# Prefix and suffix for each known role. Other roles are named explicitly in [ROLE] tags.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM] ", " [/SYSTEM]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
CONTROL_TOKEN_PATTERN = r"</?s>|\[/?(?:INST|ROLE|SYSTEM)\]|\[/TURN\]"

NEEDS_ESCAPE = re.compile(rf"\\|{CONTROL_TOKEN_PATTERN}")
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(
    "|".join(
        f"{re.escape(prefix)}(?P<{role}>.*?){re.escape(suffix)}"
        for role, (prefix, suffix) in ROLE_DELIMITERS.items()
    )
    + r"|\[ROLE\] (?P<role>.*?) \[/ROLE\] (?P<other>.*?) \[/TURN\]",
    re.DOTALL,
)


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string, escaping any control tokens in the input."""
    return BOS_TOKEN + "".join(map(_render_turn, turns))


def parse(formatted: str) -> Iterator[Turn]:
    """Parse the turns from a rendered conversation, or from a fragment made of complete turns."""
    position = len(BOS_TOKEN) if formatted.startswith(BOS_TOKEN) else 0
    while position < len(formatted):
        match = TURN.match(formatted, position)
        if not match:
            raise ValueError(f"No turn starts at character {position}")
        role = (
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup
        )
        yield Turn(role, unescape(match[match.lastgroup]))
        position = match.end()


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control token."""
    return NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPE.sub(r"\1", text)


def _render_turn(turn: Turn) -> str:
    prefix, suffix = ROLE_DELIMITERS.get(turn.role) or (
        f"[ROLE] {escape(turn.role)} [/ROLE] ",
        " [/TURN]",
    )
    return prefix + escape(turn.text) + suffix
