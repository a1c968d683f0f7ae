"""Recovering the turns of chat transcripts and rendering them in one form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A short name in front of a line with a sign that sets it off: `User:`, `[BOT]`, `<|system|>`, `Kim>`.
_MARKER = re.compile(r"\s*(?P<open>[\[<#*|(]{0,4})\s*(?P<name>[^\W\d_][\w .-]{0,23}?)\s*(?P<close>[\]>*|):]{1,4})(?=\s|$)")
_NONE, _UNKNOWN = "", "?"
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _marked(line: str) -> tuple[str, int]:
    """The lower-case speaker name in front of a line and where it ends."""
    found = _MARKER.match(line)
    return (found["name"].lower(), found.end()) if found else (_NONE, 0)


def _features(lines: list[str]) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Each line's marker, and four traits of it as one number: its marker
    occurs again in the transcript, nothing follows the marker, the line
    before it is blank, and it is blank itself."""
    marked = [_marked(line) for line in lines]
    times = Counter(name for name, _ in marked)
    blank = [not line.strip() for line in lines]
    traits = [
        8 * (name != _NONE and times[name] > 1)
        + 4 * (name != _NONE and not line[end:].strip())
        + 2 * (at == 0 or blank[at - 1])
        + blank[at]
        for at, (line, (name, end)) in enumerate(zip(lines, marked))
    ]
    return marked, np.array(traits, np.int64)


@dataclass
class TranscriptModel:
    """A hidden Markov model over lines, all in log probabilities.

    State 2k is the first line of a turn of role k, state 2k + 1 any further
    line of it.
    """

    roles: list[str]
    first: np.ndarray
    moves: np.ndarray
    markers: dict[str, np.ndarray]
    traits: np.ndarray

    def states(self, names: list[str], traits: np.ndarray) -> np.ndarray:
        """The likeliest states of all lines together (Viterbi)."""
        unknown = self.markers[_UNKNOWN]
        seen = np.array([self.markers.get(n, unknown) for n in names]) + self.traits[traits]
        best, came = self.first + seen[0], np.zeros(seen.shape, np.int64)
        for at in range(1, len(seen)):
            through = best[:, None] + self.moves
            came[at] = through.argmax(axis=0)
            best = through.max(axis=0) + seen[at]
        path = np.empty(len(seen), np.int64)
        path[-1] = best.argmax()
        for at in range(len(seen) - 1, 0, -1):
            path[at - 1] = came[at, path[at]]
        return path

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """The turns of a transcript, without their markers."""
        lines = transcript.split("\n")
        if not transcript.strip():
            return []
        marked, traits = _features(lines)
        found: list[tuple[int, list[str]]] = []
        for line, (_, end), state in zip(lines, marked, self.states([n for n, _ in marked], traits)):
            if state % 2 == 0:
                found.append((state // 2, [line[end:]]))
            else:
                found[-1][1].append(line)
        return [{"role": self.roles[role], "text": "\n".join(part).strip()} for role, part in found]


def train_transcript_model(labelled: DataFrame, most: int = 5000, least_seen: int = 3, seed: int = 0) -> TranscriptModel:
    """A model from `labelled(turns)`, transcripts cut into their turns as they
    stand: an array of (role, raw), where `raw` still has its marker.

    About `most` transcripts are drawn and brought to the driver, whatever the
    size of the table. Speaker names seen less than `least_seen` times count as
    unknown names, so the model also learns what those look like. Turns
    without a role or a text are left out. Without any turn, every line
    counts as the user's.
    """
    rows = labelled.select(F.filter("turns", lambda t: t["role"].isNotNull() & (F.btrim(t["raw"]) != "")).alias("turns"))
    rows = rows.where(F.size("turns") > 0)
    share = most / max(most, rows.count())
    drawn = sorted([(t["role"], t["raw"]) for t in r["turns"]] for r in rows.where(F.rand(seed) < share).collect())
    roles = sorted({role for turns in drawn for role, _ in turns}) or ["user"]
    size = 2 * len(roles)
    first, moves, traits = np.zeros(size), np.zeros((size, size)), np.ones((16, size))
    counted: dict[str, np.ndarray] = {_NONE: np.zeros(size), _UNKNOWN: np.zeros(size)}
    for turns in drawn:
        lines, states = [], []
        for role, raw in turns:
            own = raw.split("\n")
            lines += own
            states += [2 * roles.index(role)] + [2 * roles.index(role) + 1] * (len(own) - 1)
        marked, seen = _features(lines)
        first[states[0]] += 1
        np.add.at(moves, (states[:-1], states[1:]), 1)
        np.add.at(traits, (seen, states), 1)
        for (name, _), state in zip(marked, states):
            counted.setdefault(name, np.zeros(size))[state] += 1
    for name in [n for n, c in counted.items() if n not in (_NONE, _UNKNOWN) and c.sum() < least_seen]:
        counted[_UNKNOWN] += counted.pop(name)
    # A further line belongs to the turn before it; all else may happen.
    into = np.arange(size)
    allowed = (into % 2 == 0) | (into[:, None] // 2 == into // 2)
    chance = np.where(allowed, moves + 0.5, 0)
    totals = sum(counted.values()) + 0.1 * len(counted)
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            roles,
            np.log(np.where(into % 2 == 0, first + 0.5, 0) / (first.sum() + size / 4)),
            np.log(chance / chance.sum(axis=1, keepdims=True)),
            {name: np.log((c + 0.1) / totals) for name, c in counted.items()},
            np.log(traits / traits.sum(axis=0)),
        )


def render_chat(turns: list[dict[str, str]]) -> str:
    """Turns in one canonical form, each closed by an end sign."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """(conv_id, turns, chat) per row of `transcripts(conv_id, text)`.

    `turns` is an array of (role, text) and `chat` their canonical rendering.
    A hidden Markov model reads speaker markers and the look of the lines, so
    unknown names and turns without a marker get the role that fits best with
    the turns around them. A missing or blank transcript has no turns. Repeated
    rows are parsed each by themselves; other columns are ignored.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [shared.value.turns(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(_TURN)), pa.array(map(render_chat, turns), pa.string())],
                ["conv_id", "turns", "chat"],
            )

    return transcripts.select(F.col("conv_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "conv_id bigint, turns array<struct<role string, text string>>, chat string"
    )
