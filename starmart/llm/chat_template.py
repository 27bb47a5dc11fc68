"""Declarative chat templates that define role transitions, turn markers and escaping.

Text is escaped by inserting a backslash after the first character of every embedded marker and
after every backslash. This prevents marker injection, and removing those backslashes restores the
original text.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.columns import extract_matches
from starmart.operators.shaping import named, struct_array

# The state before the first turn. After a turn, the state is that turn's role.
START_STATE = None


@dataclass(frozen=True)
class Role:
    """Markers, transition rules and loss flags for a chat role.

    ``after`` lists the states the role may follow. A ``final`` role may end a conversation.
    """

    opening: str
    closing: str
    after: tuple[str | None, ...]
    final: bool = False
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Rules for formatting and parsing conversations.

    ``begin`` prefixes a conversation. ``unknown`` delimits the name and text of undeclared roles.
    """

    begin: str
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        openings = [
            self.begin,
            self.unknown[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening of its own")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        for a, b in product(self.markers, repeat=2):
            suffixes = (a[start:] for start in range(a == b, len(a)))
            if any(b.startswith(suffix) or suffix.startswith(b) for suffix in suffixes):
                raise ValueError(f"the markers {a!r} and {b!r} can overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            text
            for role in self.roles.values()
            for text in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.unknown, *role_markers})

    def allows(self, state: Column, role: Column) -> Column:
        transitions = (
            F.when((role == name) & state.eqNullSafe(previous_state), True)
            for name, spec in self.roles.items()
            for previous_state in spec.after
        )
        return F.coalesce(*transitions, F.lit(False))

    def may_end(self, state: Column) -> Column:
        return state.isin([name for name, role in self.roles.items() if role.final])

    def emit(self, state: Column, role: Column, text: Column) -> Column:
        """Render a turn in ``state`` as segments, each with a ``text`` and a ``loss`` flag."""

        def build_segments(*pairs: tuple[Column | str, bool]) -> Column:
            return struct_array(
                {"text": content, "loss": loss} for content, loss in pairs
            )

        escaped, (opening, separator, closing) = self.escape(text), self.unknown
        layouts = {
            name: [
                (spec.opening, False),
                (escaped, spec.loss),
                (spec.closing, spec.loss_on_closing),
            ]
            for name, spec in self.roles.items()
        }
        role_cases = (
            F.when(role == name, build_segments(*layout))
            for name, layout in layouts.items()
        )
        header = F.concat(F.lit(opening), self.escape(role), F.lit(separator))
        turn = F.coalesce(
            *role_cases,
            build_segments((header, False), (escaped, False), (closing, False)),
        )
        prefix = F.when(state.isNull(), build_segments((self.begin, False))).otherwise(
            F.array()
        )
        return F.concat(prefix, turn)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, each with its original ``role`` and ``text``."""
        role_markers = {
            name: (role.opening, role.closing) for name, role in self.roles.items()
        }
        patterns = {
            markers: "(?s:" + "(.*?)".join(map(re.escape, markers)) + ")"
            for markers in (*role_markers.values(), self.unknown)
        }

        def parse_turn(turn: Column) -> Column:
            def extract(markers: tuple[str, ...], group: int = 1) -> Column:
                return unescape(F.regexp_extract(turn, patterns[markers], group))

            def build_turn(role: Column | str, text: Column) -> Column:
                return F.struct(*named({"role": role, "text": text}))

            role_cases = (
                F.when(turn.startswith(m[0]), build_turn(n, extract(m)))
                for n, m in role_markers.items()
            )
            return F.coalesce(
                *role_cases, build_turn(extract(self.unknown), extract(self.unknown, 2))
            )

        return F.transform(
            extract_matches(formatted, "|".join(patterns.values())), parse_turn
        )

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.markers)
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", after=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", after=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", after=("user", "tool"), final=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", after=("assistant", "tool")),
    },
)
