"""Parse plain-text chat transcripts into turns and render them in a canonical format.

A hidden Markov model has two states per role: a line either starts a turn or continues one. The
observations are the line's apparent speaker marker, if any, and a few layout features. Viterbi
decoding assigns roles even when markers are missing, are personal names, or are false positives
such as "Note:".

A transcript is one or more `(conv_id, part, text)` rows, split on line boundaries. Its numbered
parts are decoded in parallel and still yield the globally optimal path: each part is reduced to a
matrix of the best scores between every pair of states, and the matrices are merged hierarchically.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.sources.scratch import broadcast_if_small, materialize

ROLES = ("system", "user", "assistant", "tool")

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
# Boundary conditions for a complete transcript, whose `exit` state is unconstrained.
_DEFAULT_BOUNDARIES = {"entry": _START_STATE, "is_last": True}

_SPEAKER_PATTERN = r"(\w[\w .'-]{0,23}?)"
_TURN_MARKER_PATTERN = re.compile(
    rf"(?:{_SPEAKER_PATTERN}:(?: |$)|\[{_SPEAKER_PATTERN}\]:? ?|<{_SPEAKER_PATTERN}>:? ?|\*\*{_SPEAKER_PATTERN}:?\*\*:? ?|#{{1,4}} {_SPEAKER_PATTERN}:?$)"
)
_SPEAKER_BUCKETS = 4_096
# Cardinality of each feature: speaker name, marker style, length of the rest of the line, whether
# that contains a question mark, and whether the previous line is blank.
_FEATURE_SIZES = (_SPEAKER_BUCKETS, _TURN_MARKER_PATTERN.groups + 1, 8, 2, 2)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES[:-1]))
# Missing features map to the last row of the emission matrix, which scores all states equally.
_MISSING_FEATURE = -1

# At most 2 ** 10 score matrices are merged in one group.
_GROUP_BITS = 10

_SUMMARY_SCHEMA = "conv_key bigint, part bigint, summary binary"
_BOUNDARY_SCHEMA = (
    "conv_key bigint, part bigint, entry bigint, exit bigint, is_last boolean"
)
_TURNS_TYPE = "array<struct<role: string, opens: boolean, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Prefix and suffix for each turn, with `%s` as the role placeholder. Defaults to ChatML."""

    opening: str = "<|im_start|>%s\n"
    closing: str = "<|im_end|>\n"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities. `transitions` has one row per state, then one for the start state."""

    transitions: np.ndarray
    emissions: np.ndarray

    def steps(self, lines: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield a score matrix per line, indexed by [previous state, current state]."""
        for emission_scores in self.emissions[_extract_observations(lines)].sum(axis=1):
            yield self.transitions + emission_scores


def train_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in rows of `text`, `labels` and `is_first`.

    `labels` has one `(role, opens)` struct per line, and `is_first` marks rows that start a
    transcript. Null texts and lines whose role is null or not in `ROLES` are ignored. With no
    labels at all, every valid path is about equally likely.
    """
    counts = {
        "transition": np.zeros((_NUM_STATES + 1, _NUM_STATES)),
        "emission": np.zeros((sum(_FEATURE_SIZES) + 1, _NUM_STATES)),
    }
    # Safe to collect: there is at most one row per cell of the two matrices.
    for table, row, state, count in (
        examples.select(F.make_valid_utf8("text").alias("text"), "labels", "is_first")
        .dropna()
        .mapInArrow(
            _count_events, "table string, row bigint, state bigint, count bigint"
        )
        .groupBy("table", "row", "state")
        .agg(F.sum("count"))
        .collect()
    ):
        counts[table][row, state] = count

    from_state, to_state = np.indices(counts["transition"].shape)
    smoothed_counts = (counts["transition"] + 0.1) * (
        (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    )
    counts_by_feature = np.split(
        counts["emission"][:_MISSING_FEATURE], _FEATURE_OFFSETS[1:]
    )
    emissions = np.vstack(
        [*map(_smooth_probabilities, counts_by_feature), np.ones(_NUM_STATES)]
    )
    with np.errstate(divide="ignore"):
        transitions = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
    return TranscriptModel(transitions, np.log(emissions))


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with its parsed `turns` and their `rendered` text.

    Each turn has a `role` and a `text` with the marker removed. `opens` is false if it continues
    the last turn of the previous part. Concatenating the rendered parts in order gives the full
    conversation. Leading and trailing blank lines of a turn or part are dropped. Nothing is escaped.

    Null or blank texts have no turns. Rows are deduplicated by id and part, keeping the greatest
    text. A null id is treated as a regular conversation id, and a null part sorts first. Ties
    between paths are broken by the order of `ROLES`. Other columns are ignored.
    """
    text = F.make_valid_utf8("text").alias("text")
    keyed_parts = transcripts.select(
        "conv_id", "part", text, F.xxhash64("conv_id").alias("conv_key")
    )
    multipart_keys = keyed_parts.groupBy("conv_key").count().filter(F.col("count") > 1)
    multipart_keys = broadcast_if_small(materialize(multipart_keys))
    parts = materialize(
        keyed_parts.join(multipart_keys, "conv_key", "left_semi")
        .groupBy("conv_key", "conv_id", "part")
        .agg(F.max("text").alias("text"))
    )
    parts_with_boundaries = _with_boundary_states(
        parts,
        "part",
        _find_boundary_states(materialize(_compute_score_matrices(parts, model))),
    )

    @F.arrow_udf(_TURNS_TYPE)
    def parse_turns(
        texts: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist())
        turn_type = pa.struct(
            {"role": pa.string(), "opens": pa.bool_(), "text": pa.string()}
        )
        return pa.array(
            [_decode_turns(model, *row) for row in rows], pa.list_(turn_type)
        )

    return (
        keyed_parts.join(multipart_keys, "conv_key", "left_anti")
        .unionByName(parts_with_boundaries, allowMissingColumns=True)
        .fillna(_DEFAULT_BOUNDARIES)
        .withColumn("turns", parse_turns("text", "entry", "exit"))
        .select("conv_id", "part", "turns", _render_turns(template).alias("rendered"))
    )


def viterbi(
    steps: Iterable[np.ndarray], entry_state: int, exit_state: int | None = None
) -> list[int]:
    """Return the highest-scoring state sequence from `entry_state`, given a score matrix per step.

    If `exit_state` is given, the sequence is constrained to end in that state.
    """
    best_scores, backpointers = None, []
    for step in steps:
        if best_scores is None:
            best_scores = step[entry_state]
        else:
            candidate_scores = best_scores[:, None] + step[: len(best_scores)]
            backpointers.append(
                candidate_scores.argmax(axis=0).astype(np.uint8).tobytes()
            )
            best_scores = candidate_scores.max(axis=0)
    if best_scores is None:
        return []
    path = [int(best_scores.argmax()) if exit_state is None else exit_state]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]


def _split_lines(text: str | None) -> list[str]:
    return re.split(r"\r?\n", text) if text and not text.isspace() else []


def _extract_observations(lines: Sequence[str]) -> np.ndarray:
    """Return the emission matrix row index for each feature of each line."""
    rows, prev_is_blank = [], _MISSING_FEATURE
    for line in lines:
        speaker_bucket = _MISSING_FEATURE
        marker_style = 0
        content = line.strip()
        if marker := _TURN_MARKER_PATTERN.match(line):
            marker_style = marker.lastindex
            content = line[marker.end() :].strip()
            speaker_bucket = (
                zlib.crc32(marker[marker_style].lower().encode()) % _SPEAKER_BUCKETS
            )
        rows.append(
            (
                speaker_bucket,
                marker_style,
                min((len(content).bit_length() + 1) // 2, 7),
                "?" in content,
                prev_is_blank,
            )
        )
        prev_is_blank = int(not line.strip())
    values = np.array(rows, np.intp).reshape(-1, len(_FEATURE_SIZES))
    return np.where(
        values == _MISSING_FEATURE, _MISSING_FEATURE, values + _FEATURE_OFFSETS
    )


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        prev_state = _START_STATE if row["is_first"] else None
        for observations, label in zip(
            _extract_observations(_split_lines(row["text"])).tolist(), row["labels"]
        ):
            state = None
            if label and label["role"] in ROLES:
                state = 2 * ROLES.index(label["role"]) + (not label["opens"])
                counts.update(("emission", value, state) for value in observations)
                if prev_state is not None:
                    counts["transition", prev_state, state] += 1
            prev_state = state
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["table", "row", "state", "count"])


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return one feature's probabilities by state, with uniform smoothing for unseen values."""
    uniform = 1 / len(counts)
    state_totals = counts.sum(axis=0)
    return (
        0.99 * np.where(state_totals > 0, counts / state_totals.clip(min=1), uniform)
        + 0.01 * uniform
    )


def _compute_score_matrices(parts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Compute each part's matrix of best path scores, indexed by [entry state, exit state]."""

    @F.arrow_udf("binary")
    def compute_scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_best_path_scores(model.steps(_split_lines(text)))
                for text in texts.to_pylist()
            ]
        )

    return parts.select(
        "conv_key",
        F.col("part").cast("bigint"),
        compute_scores("text").alias("summary"),
    )


def _find_boundary_states(score_matrices: DataFrame) -> DataFrame:
    """Find the entry and exit state of each part on its transcript's Viterbi path.

    If a transcript has too many parts for one task, merge groups of parts and recurse on those.
    """
    oversized_transcripts = (
        score_matrices.groupBy("conv_key")
        .count()
        .filter(F.col("count") > 1 << _GROUP_BITS)
    )
    if oversized_transcripts.isEmpty():
        constants = {"group": F.lit(0), "exit": F.lit(None).cast("bigint")}
        with_boundaries = score_matrices.withColumns(
            constants | {k: F.lit(v) for k, v in _DEFAULT_BOUNDARIES.items()}
        )
    else:
        grouped = score_matrices.withColumn("group", F.shiftright("part", _GROUP_BITS))
        merged_matrices = grouped.groupBy("conv_key", "group").applyInArrow(
            _merge_score_matrices, _SUMMARY_SCHEMA
        )
        with_boundaries = _with_boundary_states(
            grouped, "group", _find_boundary_states(materialize(merged_matrices))
        )
    return with_boundaries.groupBy("conv_key", "group").applyInArrow(
        _propagate_boundary_states, _BOUNDARY_SCHEMA
    )


def _with_boundary_states(
    df: DataFrame, part_col: str, boundaries: DataFrame
) -> DataFrame:
    renamed_boundaries = boundaries.withColumnsRenamed(
        {"conv_key": "of_conv", "part": "of_part"}
    )
    join_condition = (F.col("conv_key") == F.col("of_conv")) & F.col(
        part_col
    ).eqNullSafe(F.col("of_part"))
    return df.join(renamed_boundaries, join_condition).drop("of_conv", "of_part")


def _compute_best_path_scores(steps: Iterable[np.ndarray]) -> bytes:
    scores = np.where(np.eye(_NUM_STATES + 1), 0.0, -np.inf)
    for step in steps:
        next_scores = (scores[:, :, None] + step).max(axis=1)
        scores.fill(-np.inf)
        scores[:, : next_scores.shape[1]] = next_scores
    return scores.tobytes()


def _sort_and_unpack_scores(group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    parts = group.sort_by("part", null_placement="at_start")
    serialized_scores = parts["summary"].to_pylist()
    return parts, [
        np.frombuffer(scores).reshape(_NUM_STATES + 1, -1)
        for scores in serialized_scores
    ]


def _merge_score_matrices(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    _, steps = _sort_and_unpack_scores(group)
    return pa.table(
        {
            "conv_key": [key[0]],
            "part": [key[1]],
            "summary": [_compute_best_path_scores(steps)],
        }
    )


def _propagate_boundary_states(group: pa.Table) -> pa.Table:
    """Derive each part's boundary states from those of its group."""
    parts, steps = _sort_and_unpack_scores(group)
    entry_state, exit_state, is_last = (
        group[name][0].as_py() for name in ("entry", "exit", "is_last")
    )
    exit_states = viterbi(steps, entry_state, exit_state)
    return pa.table(
        {
            "conv_key": parts["conv_key"],
            "part": parts["part"],
            "entry": [entry_state, *exit_states[:-1]],
            "exit": exit_states,
            "is_last": [False] * (len(exit_states) - 1) + [is_last],
        }
    )


def _decode_turns(
    model: TranscriptModel, text: str | None, entry_state: int, exit_state: int | None
) -> list[dict]:
    lines, turns = _split_lines(text), []
    for line, state in zip(lines, viterbi(model.steps(lines), entry_state, exit_state)):
        starts_turn = state % 2 == 0
        if starts_turn or not turns:
            turns.append((ROLES[state // 2], starts_turn, []))
        marker = _TURN_MARKER_PATTERN.match(line) if starts_turn else None
        turns[-1][-1].append(line[marker.end() :] if marker else line)
    turn_records = (
        {"role": role, "opens": starts_turn, "text": "\n".join(turn_lines).strip("\n")}
        for role, starts_turn, turn_lines in turns
    )
    return [turn for turn in turn_records if turn["opens"] or turn["text"]]


def _render_turns(template: ChatTemplate) -> Column:
    """Render turns, closing each where the next starts (possibly in a later part) or at the end."""
    has_open_turn = F.col("entry") != _START_STATE

    def render_turn(turn: Column, index: Column) -> Column:
        closing = F.when(has_open_turn | (index > 0), template.closing)
        opening = F.concat_ws(
            "", closing, F.format_string(template.opening, turn["role"])
        )
        return F.concat(F.when(turn["opens"], opening).otherwise("\n"), turn["text"])

    final_closing = F.when(
        F.col("is_last") & (has_open_turn | (F.size("turns") > 0)), template.closing
    )
    return F.concat_ws("", F.transform("turns", render_turn), final_closing)
