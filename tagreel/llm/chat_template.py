"""Chat template: render and parse turns, escaping message text to prevent delimiter injection.

A control string in the text is escaped by inserting a backslash after its first character, even if there are
already backslashes there. Escaped text therefore never contains a control string, and escaping is reversible.
"""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing delimiters for the standard roles. A custom role's name goes between ROLE and END_ROLE.
ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
END_ROLE = "[/ROLE]"
END_TURN = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    END_ROLE,
    END_TURN,
)

_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(rf"([<\[])(?:{_ESCAPE_POSITION_PATTERN})")
_ESCAPED = re.compile(rf"([<\[])(?:{_ESCAPE_POSITION_PATTERN})\\")


def escape(text: str) -> str:
    """Escape every control string in ``text``."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        f"{ROLE}{escape(role)}{END_ROLE}",
        END_TURN,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted)
    role = None
    for delimiter, text in zip(parts[1::2], parts[2::2], strict=True):
        if delimiter == ROLE:
            role = unescape(text)
        elif delimiter == END_ROLE or delimiter in _ROLE_BY_DELIMITER:
            yield _ROLE_BY_DELIMITER.get(delimiter, role), unescape(text)
