"""Executor-side steps of the one-to-one join, which process one block of legs at a time."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEG_ORDER = ["ingest_ts", "leg_id"]

# Schemas of the columns added by each step.
MATCH_RESULT_SCHEMA = (
    "first_leg_id long, opened_ts long, sides_held int, conflict boolean"
)
BLOCK_SUMMARY_SCHEMA = """
    block long, first_places array<long>,
    entries array<struct<place: long, ingest_ts: long,
                         left_open: struct<leg_id: long, ingest_ts: long, sides: array<int>>>>"""
CARRYOVER_LEG_SCHEMA = "block long, leg_id long, ingest_ts long, side_no int"

_OPEN_MATCH_TYPE = pa.struct(
    {"leg_id": pa.int64(), "ingest_ts": pa.int64(), "sides": pa.list_(pa.int32())}
)
_ENTRIES_TYPE = pa.list_(
    pa.struct(
        {"place": pa.int64(), "ingest_ts": pa.int64(), "left_open": _OPEN_MATCH_TYPE}
    )
)


@dataclass(frozen=True)
class MatchRule:
    """The join keys, required sides and timeout of a match.

    ``fields`` maps each output field of a joined match to its source side.
    """

    ids: tuple[str, ...]
    sides: tuple[str, ...]
    fields: Mapping[str, str]
    timeout_ms: int


class LegBlock:
    """A sorted block of legs, with the precomputed outcome of a match starting at each leg."""

    def __init__(self, legs: pa.Table, rule: MatchRule):
        self.rule = rule
        self.legs = legs.sort_by(
            [(name, "ascending") for name in (*rule.ids, *LEG_ORDER)]
        )
        self.size = self.legs.num_rows
        self.times = self.legs["ingest_ts"].to_numpy()
        self.leg_ids = self.legs["leg_id"].to_numpy()
        self.sides = self.legs["side_no"].to_numpy()

        # Treat a join key change as a gap longer than the timeout, so no match can span two keys.
        gaps = np.minimum(np.diff(self.times), rule.timeout_ms + 1)
        for name in rule.ids:
            key_changed = pc.not_equal(
                self.legs[name][1:], self.legs[name][:-1]
            ).to_numpy()
            gaps[key_changed] = rule.timeout_ms + 1
        elapsed_ms = np.concatenate([[0], np.cumsum(gaps)])
        timeout_indices = np.searchsorted(
            elapsed_ms, elapsed_ms + rule.timeout_ms, side="right"
        )

        side_mask = self.sides == np.arange(len(rule.sides))[:, None]
        side_indices = np.where(side_mask, np.arange(self.size), self.size)
        self.next_of_side = np.minimum.accumulate(side_indices[:, ::-1], axis=1)[
            :, ::-1
        ]
        completion_indices = self.next_of_side.max(axis=0)
        self.joins = completion_indices < timeout_indices
        self.next_opener = np.minimum(completion_indices + 1, timeout_indices)

    def settle(self) -> pa.Table:
        """Return the legs with their match results, assuming the first leg starts a match."""
        next_start = self.next_opener.tolist()
        start_indices = []
        idx = 0
        while idx < self.size:
            start_indices.append(idx)
            idx = next_start[idx]
        match_start = np.repeat(start_indices, np.diff([*start_indices, self.size]))
        side_counts = (self.next_of_side < self.next_opener).sum(axis=0, dtype=np.int32)
        result_columns = {
            "first_leg_id": self.leg_ids[match_start],
            "opened_ts": self.times[match_start],
            "sides_held": side_counts[match_start],
            "conflict": self.next_of_side[self.sides, match_start]
            != np.arange(self.size),
        }
        return pa.table(
            {**dict(zip(self.legs.column_names, self.legs.columns)), **result_columns}
        )

    def summary(self) -> pa.Table:
        """Summarize the block in a single row.

        The row lists each position where the block's first new match could start, along with the
        match that would then remain open at the end of the block.

        A match carried over from an earlier block ends at a timestamp change or after a side's
        first leg, and no later than a match started by this block's first leg would.
        """
        first_indices = self.next_of_side[:, 0]
        time_changes = np.flatnonzero(np.diff(self.times)) + 1
        candidates = np.unique(np.concatenate([[0], time_changes, first_indices + 1]))
        candidates = candidates[candidates <= min(self.next_opener[0], self.size - 1)]

        last_start = np.where(
            self.next_opener < self.size, self.next_opener, np.arange(self.size)
        )
        for _ in range(self.size.bit_length()):
            last_start = last_start[last_start]
        entries = [
            {
                "place": idx,
                "ingest_ts": self.times[idx],
                "left_open": self._open(last_start[idx]),
            }
            for idx in candidates
        ]
        first_idx_by_side = [idx if idx < self.size else None for idx in first_indices]
        row = self.legs.select([*self.rule.ids, "block"]).slice(0, 1)
        return row.append_column("first_places", [[first_idx_by_side]]).append_column(
            "entries", pa.array([entries], _ENTRIES_TYPE)
        )

    def _open(self, start_idx: int) -> dict | None:
        if self.joins[start_idx]:
            return None
        sides = np.flatnonzero(self.next_of_side[:, start_idx] < self.size).tolist()
        return {
            "leg_id": self.leg_ids[start_idx],
            "ingest_ts": self.times[start_idx],
            "sides": sides,
        }


def carry_over_open_legs(summaries: pa.Table, rule: MatchRule) -> pa.Table:
    """Scan one join key's block summaries and return the pending legs carried into each block."""
    carryover_legs, open_match = [], None
    for batch in summaries.sort_by("block").to_batches(max_chunksize=1024):
        for block in batch.to_pylist():
            if open_match:
                leg = {name: block[name] for name in (*rule.ids, "block")} | open_match
                carryover_legs.extend(
                    leg | {"side_no": side} for side in open_match["sides"]
                )
            open_match = _get_open_match_after(block, open_match, rule)
    leg_fields = [
        ("leg_id", pa.int64()),
        ("ingest_ts", pa.int64()),
        ("side_no", pa.int32()),
    ]
    key_schema = summaries.select([*rule.ids, "block"]).schema
    return pa.Table.from_pylist(carryover_legs, pa.schema([*key_schema, *leg_fields]))


def _get_open_match_after(
    block: dict, open_match: dict | None, rule: MatchRule
) -> dict | None:
    """Return the match open at the end of a block, given the match open at its start."""
    if open_match is None:
        return block["entries"][0]["left_open"]
    missing_sides = {
        side: idx
        for side, idx in enumerate(block["first_places"])
        if side not in open_match["sides"]
    }
    new_sides = [side for side, idx in missing_sides.items() if idx is not None]
    completion_idx = (
        max(missing_sides.values()) if len(new_sides) == len(missing_sides) else None
    )
    for entry in block["entries"]:
        expired = entry["ingest_ts"] > open_match["ingest_ts"] + rule.timeout_ms
        if expired or (completion_idx is not None and entry["place"] > completion_idx):
            return entry["left_open"]
    return (
        open_match | {"sides": open_match["sides"] + new_sides}
        if completion_idx is None
        else None
    )
