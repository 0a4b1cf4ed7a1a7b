"""Declarative chat templates that define allowed role transitions and turn markers."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A state in the conversation state machine.

    A turn's text is wrapped in ``opening`` and ``closing`` and contributes to the training loss if
    ``loss`` is set. ``then`` lists the allowed next roles, and ``final`` marks a role that may end
    a conversation.
    """

    opening: str
    closing: str
    then: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and role transitions used to format a conversation.

    A conversation starts with ``begin`` and one of the ``first`` roles. Unknown roles are written
    as name then text, delimited by the three ``other_role`` markers. If ``loss_on_closing`` is set,
    turns that contribute to the loss also include their closing marker in it.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    marker. This prevents marker injection, provided no marker is a prefix of another or contains
    any marker's first character after its own.
    """

    begin: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]
    loss_on_closing: bool = False

    def __post_init__(self):
        referenced = {
            *self.first,
            *(name for role in self.roles.values() for name in role.then),
        }
        if unknown := referenced - self.roles.keys():
            raise ValueError(f"the template has no roles {sorted(unknown)}")
        if len(self._openings()) <= len(self.roles):
            raise ValueError("every role needs an opening of its own")
        first_chars = {marker[:1] for marker in self.markers}
        for marker in self.markers:
            is_prefix = any(
                other.startswith(marker) for other in self.markers - {marker}
            )
            if (
                len(marker) < 2
                or ESCAPE in marker
                or first_chars & set(marker[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told from others in a text"
                )

    @property
    def markers(self) -> set[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return {self.begin, *self.other_role, *role_markers}

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and unescaped text of each turn."""
        tokens = re.split(
            f"({'|'.join(map(re.escape, sorted(self.markers)))})", formatted
        )
        openings, name = self._openings(), ""
        for marker, text in zip(tokens[1::2], tokens[2::2]):
            if marker == self.other_role[0]:
                name = unescape(text)
            elif marker in openings:
                yield name if openings[marker] is None else openings[marker], unescape(
                    text
                )

    def _openings(self) -> dict[str, str | None]:
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        return {self.other_role[1]: None} | role_by_opening


def unescape(text: str) -> str:
    return re.sub(f"{re.escape(ESCAPE)}(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    first=("system", "user"),
    roles={
        "system": Role("[SYS]", "[/SYS]", then=("user",)),
        "user": Role("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Role(
            "[REPLY]", "</s>", then=("user", "tool"), loss=True, final=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", then=("tool", "assistant")),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
