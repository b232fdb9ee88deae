"""Chat turns from plain transcripts, by a hidden Markov model over their lines.

Each line is hidden in one of the states "first line" or "later line" of a role's turn. What
shows is the name at its start, if any, whether it asks, and how long it is. The chances of
all these and of one state after another are counted on transcripts with known roles. The
Viterbi path then gives every line the role that fits the transcript as a whole, so turns
whose speaker isn't named are found, too.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidepool.llm.columns import stored

#: A speaker's name at the start of a line: "User:", "[bot]", "**Q**:", "<|system|>".
NAME = r"^\s*(?:[*#\s]*([A-Za-z]{1,20})[*\s]*:|[\[<]\|?([A-Za-z]{1,20})\|?[\]>]:?)\s*"
ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
TURNS = "array<struct<role:string,text:string>>"


def line_name(text: Column) -> Column:
    return F.lower(F.concat(F.regexp_extract(text, NAME, 1), F.regexp_extract(text, NAME, 2)))


def fit(lines: DataFrame, smoothing: float = 0.5) -> dict:
    """The model's log chances, counted on ``lines``.

    Their columns are ``role``, ``previous`` (the role of the turn before; NULL if none),
    ``first`` (whether it is the first line of its turn) and ``text``. Lines of other roles or
    without text are ignored. There may be any number of names, so theirs are a stored table.
    """
    known = lines.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull()).select(
        "role", "first", F.when(F.col("previous").isin(*ROLES), F.col("previous")).alias("previous"),
        F.col("previous").isNull().alias("opens"), line_name(F.col("text")).alias("name"),
        F.rtrim("text").endswith("?").alias("asks"), F.least(F.floor(F.log2(F.length("text") + F.lit(1))), F.lit(10)).alias("size"),
    )

    def counted(rows: DataFrame, *columns: str) -> dict:
        return {tuple(r)[:-1]: r["count"] for r in rows.groupBy("role", "first", *columns).count().collect()}

    shown = counted(known, "asks", "size")
    follow = counted(known.where("opens OR previous IS NOT NULL"), "previous")
    totals = [sum(n for (role, first, *_), n in shown.items() if (role, first) == s) for s in STATES]
    of_state = [F.count_if((F.col("role") == role) & (F.col("first") == first)) for role, first in STATES]
    named = stored(known.groupBy("name").agg(F.array(*of_state).alias("counts")), "transcript-names")
    n_names = named.count()

    def chance(count: int | Column, total: int, kinds: int) -> float | Column:
        return (count + smoothing) / (total + smoothing * (kinds + 1))

    names = named.select("name", F.array(*(
        F.log(chance(F.col("counts")[i], total, n_names)) for i, total in enumerate(totals))).alias("chances"))
    kinds = {key[2:] for key in shown}

    def turn_after(previous: str | None) -> np.ndarray:
        """How likely each role's turn follows one of ``previous``, or starts a transcript."""
        n = np.array([follow.get((role, True, previous), 0) + smoothing for role in ROLES])
        return n / n.sum()

    step = np.zeros((len(STATES), len(STATES)))
    for i, (role, _) in enumerate(STATES):
        turns, later = (totals[STATES.index((role, f))] + smoothing for f in (True, False))
        step[i, STATES.index((role, False))] = later / (turns + later)
        for other, likely in zip(ROLES, turn_after(role), strict=True):
            step[i, STATES.index((other, True))] = turns / (turns + later) * likely
    return {
        "names": names,
        "shown": {k: [math.log(chance(shown.get((*s, *k), 0), t, len(kinds))) for s, t in zip(STATES, totals)] for k in kinds},
        "unknown": [math.log(chance(0, t, n_names)) for t in totals],
        "step": np.log(step + 1e-300),
        "start": np.log([turn_after(None)[ROLES.index(r)] if f else 1e-300 for r, f in STATES]),
    }


def viterbi(scores: np.ndarray, start: np.ndarray, step: np.ndarray) -> list[int]:
    """The likeliest states for a row of log chances per line."""
    best, back = start + scores[0], []
    for row in scores[1:]:
        ways = best[:, None] + step
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    path = [int(best.argmax())]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def turns_of(transcript: str, names: dict[str, list[float]], model: dict) -> list[dict]:
    """The turns of a transcript; ``names`` has the chances of those of its names that are known."""
    lines, scores = transcript.split("\n"), []
    for line in lines:
        mark = re.match(NAME, line)
        name = (mark[1] or mark[2]).lower() if mark else ""
        shown = line.rstrip(" ").endswith("?"), min(int(math.log2(len(line) + 1)), 10)
        scores.append(np.add(names.get(name, model["unknown"]), model["shown"].get(shown, model["unknown"])))
    turns: list[dict] = []
    for line, state in zip(lines, viterbi(np.array(scores), model["start"], model["step"]), strict=True):
        role, first = STATES[state]
        if first or not turns:
            mark = re.match(NAME, line)
            known = mark and (mark[1] or mark[2]).lower() in names
            turns.append({"role": role, "text": line[mark.end():] if known else line})
        else:
            turns[-1]["text"] += "\n" + line
    return turns


def parse(transcripts: DataFrame, model: dict, key: str) -> DataFrame:
    """Rows ``key, turns, chat``: each transcript's turns, and the same in canonical form.

    NULL and empty transcripts have no turns and an empty chat; repeated rows are parsed
    alike; other columns are left out. A transcript is sent what the model knows of its own
    names only, however many names there are in all.
    """
    texts = transcripts.select(key, F.coalesce("transcript", F.lit("")).alias("transcript")).withColumn(
        "digest", F.sha2("transcript", 256))
    own = texts.select("digest", F.explode(F.transform(F.split("transcript", "\n"), line_name)).alias("name")).distinct()
    found = own.join(model["names"], "name").groupBy("digest").agg(F.collect_list(F.struct("name", "chances")).alias("names"))
    small = {k: v for k, v in model.items() if k != "names"}

    def parsed(transcripts: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([
            turns_of(t, {n["name"]: n["chances"] for n in known} if known is not None else {}, small) if t else []
            for t, known in zip(transcripts, names, strict=True)
        ], dtype=object)

    turns = pandas_udf(parsed, TURNS)("transcript", "names")
    rendered = F.transform(
        "turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), F.trim(t["text"]), F.lit("\n<|end|>\n"))
    )
    return texts.join(found, "digest", "left").select(key, turns.alias("turns")).withColumn(
        "chat", F.array_join(rendered, "").cast(StringType()))
