"""Chat formatting that can be read back exactly.

A turn is written as ``<s>``, the role, a line break, the text and ``</s>``.  Texts may hold
such marks themselves.  Each rendered turn is therefore parsed again; if the parser doesn't
recover the source, the conflicting strings get a backslash after their first character and
the turn is rendered and parsed anew, until both are identical.  Strings that are in no
conflict are left as they are.

Turns are formatted one by one, without a shuffle; a conversation is its turns in order.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
# Besides its own marks, strings that other chat templates give a meaning are kept out of the texts.
CONTROL = r"/?s>|/?INST\]|/?SYS>>"
PLAIN = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
ESCAPED = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")
TURN = re.compile(rf"{BEGIN}([^\n]*)\n(.*?){END}", re.DOTALL)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _role_out(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _role_in(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, begin, end) of each turn; begin and end bound the text in ``formatted``.

    Everything must belong to a turn, else ValueError.
    """
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m or CONFLICT.search(m[2]):
            raise ValueError(f"no turn at character {at}")
        turns.append((_role_in(m[1]), unescape(m[2]), *m.span(2)))
        at = m.end()
    return turns


CONFLICT = re.compile(rf"[<\[](?:{CONTROL})")


def render(role: str | None, text: str | None) -> str:
    """One formatted turn that ``parse`` reads back as the same role and text (null: empty)."""
    role, source = role or "", text or ""
    body = source
    while True:
        formatted = f"{BEGIN}{_role_out(role)}\n{body}{END}"
        try:
            if [t[:2] for t in parse(formatted)] == [(role, source)]:
                return formatted
        except ValueError:
            pass
        body = escape(body) if body == source else escape(source)


def format_turns(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conversations`` with ``formatted``, ``loss_begin`` and ``loss_end`` for each turn.

    The loss mask covers the characters from ``loss_begin`` up to ``loss_end`` of the formatted
    turn: the text, if ``learned_role`` speaks, else nothing.  Null roles and texts count as empty.
    """

    @F.pandas_udf("formatted string, loss_begin int, loss_end int")
    def of(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            formatted = render(role, text)
            begin = formatted.index("\n") + 1
            rows.append((formatted, begin, len(formatted) - len(END) if role == learned_role else begin))
        return pd.DataFrame(rows, columns=["formatted", "loss_begin", "loss_end"])

    made = ("formatted", "loss_begin", "loss_end")
    kept = [conversations[c] for c in conversations.columns if c not in made]
    return conversations.select(*kept, of("role", "text").alias("made")).select(
        *[c for c in conversations.columns if c not in made], "made.*"
    )


def read_back(turns: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted turns alone.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` the text under the loss mask, unescaped.  Turns follow
    by ``turn``; equal turn numbers by role and text.  A task reads a sorted conversation piece
    by piece, so a conversation of any length needs little memory.  Rows without a
    conversation id form one conversation.
    """

    def digest(batches):
        now, state = None, None

        def line():
            turns_sha, loss_sha, n, chars, loss = state
            return (now[0], n, turns_sha.hexdigest(), loss, loss_sha.hexdigest(), chars)

        for batch in batches:
            out = []
            for conv, formatted, begin, end in zip(batch["conv_id"], batch["formatted"], batch["loss_begin"], batch["loss_end"]):
                conv = None if pd.isna(conv) else int(conv)
                if now != (conv,):
                    if now:
                        out.append(line())
                    now, state = (conv,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                learned = unescape(formatted[begin:end])
                for role, text, *_ in parse(formatted):
                    state[0].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    state[2] += 1
                state[1].update(learned.encode("utf-8", "surrogatepass"))
                state[3] += len(formatted)
                state[4] += len(learned)
            yield _digests(out)
        if now:
            yield _digests([line()])

    ordered = turns.select("conv_id", "turn", "role", "formatted", "loss_begin", "loss_end").repartition("conv_id")
    return (
        ordered.sortWithinPartitions("conv_id", "turn", "role", "formatted")
        .select("conv_id", "formatted", "loss_begin", "loss_end")
        .mapInPandas(
            digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
        )
    )


def _digests(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
