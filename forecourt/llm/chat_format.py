"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations

from pyspark.sql import DataFrame

from forecourt.llm.chat_layouts import (
    ASSISTANT,
    LAYOUTS,
    TURNS_TYPE,
    Layouts,
    with_turns,
)
from forecourt.llm.tables import with_struct_fields
from forecourt.llm.tasks import apply_to_values
from forecourt.operators.frames import require_columns

_RENDERED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: long, length: long>>"
)
_PARSED_SCHEMA = f"turns {TURNS_TYPE}, loss_text string"
_ESCAPED_CHARACTER = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These markers and the ``reserved`` special tokens of other common tokenizers are escaped in
    roles and texts to prevent token injection: a backslash is inserted after their first character,
    and existing backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        *("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>"),
    )
    trained_roles: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in self._markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        suffix_chars = "".join(marker[1:] for marker in self._markers)
        pairs = permutations(self._markers, 2)
        if any(
            marker[0] in suffix_chars or marker.startswith(other)
            for marker, other in pairs
        ):
            raise ValueError(
                "The markers must be unable to overlap one another or a text's end."
            )

    def escape(self, text: str) -> str:
        """Escape all special tokens and backslashes in the text."""
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return _ESCAPED_CHARACTER.sub(r"\1", text)

    def render(self, turns: list[dict] | None) -> dict:
        """Return the ``formatted`` text and ``loss_spans`` for one conversation."""
        if turns is None:
            return {}
        rendered_turns, spans, offset = [], [], 0
        for turn in filter(None, turns):
            header = self.turn_start + self.escape(turn["role"] or "") + self.role_end
            body = self.escape(turn["text"] or "")
            if turn["role"] in self.trained_roles:
                spans.append({"start": offset + len(header), "length": len(body)})
            rendered_turns.append(header + body + self.turn_end)
            offset += len(rendered_turns[-1])
        return {"formatted": "".join(rendered_turns), "loss_spans": spans}

    def read(self, formatted: str | None, spans: list[dict] | None) -> dict:
        """Parse formatted text into ``turns`` and extract the ``loss_text`` its spans cover."""
        if formatted is None:
            return {}
        turns = []
        for rendered_turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = rendered_turn.removeprefix(self.turn_start).partition(
                self.role_end
            )
            turns.append({"role": self.unescape(role), "text": self.unescape(text)})
        span_texts = (
            formatted[s["start"] : s["start"] + s["length"]] for s in spans or ()
        )
        return {"turns": turns, "loss_text": "".join(map(self.unescape, span_texts))}

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end

    @cached_property
    def _control_start(self) -> re.Pattern:
        tokens = self._markers + self.reserved
        return re.compile(
            "|".join(f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in tokens)
        )


def format_chats(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Convert mixed-layout JSON records to training text via ``with_turns`` and :func:`render`."""
    return render(with_turns(records, layouts), template)


def render(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render each row's ``turns`` into ``formatted`` and ``loss_spans`` columns.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of one text from a
    trained role, excluding its markers. Null turns produce nulls and an empty list produces ''. A
    null role or text is treated as empty, and text is never truncated. Rows are rendered
    independently, so duplicates get identical output and empty input returns no rows. Existing
    columns with the output names are overwritten.
    """
    require_columns(chats, ["turns"], "the chats")
    rendered = apply_to_values(
        chats.sparkSession, template.render, _RENDERED_SCHEMA, "turns"
    )
    return with_struct_fields(chats, rendered)


def parse_rendered_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reverse :func:`render`: add ``turns`` and ``loss_text`` from the text and its spans."""
    input_columns = ["formatted", "loss_spans"]
    require_columns(chats, input_columns, "the formatted chats")
    parsed = apply_to_values(
        chats.sparkSession, template.read, _PARSED_SCHEMA, *input_columns
    )
    return with_struct_fields(chats, parsed)
