"""Byte-pair merges implemented as a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. This defines a nondeterministic transducer that consumes a
vocabulary token and may emit it if it is compatible with the previous token. Subset construction
with delayed output makes it deterministic: a state is the set of remaining candidate
tokenizations, and a token is emitted once all candidates start with it. The delay depends only on
the vocabulary, not on the input length. States and transitions are built lazily.
"""

from array import array

# Cached states and transitions are cleared at this many transitions to bound memory usage.
MAX_TRANSITIONS = 200_000

# Bytes consumed but not yet emitted, and the size of the token that would end at each byte.
# Backtracking through the sizes from any position gives the tokenization with a boundary there.
Pending = tuple[bytes, tuple[int, ...]]

_START = 0
_END_OF_PIECE = 256
_SYMBOLS = 257
_NO_MERGE = 1 << 62


class MergeTransducer:
    """Encodes pre-tokenized pieces using ``ranks``, where a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._beginnings = {token[:end] for token in ranks for end in range(len(token))}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one split-pattern match and return its token ids as int32 bytes.

        A piece found in the vocabulary maps directly to its id, even if no merges produce it.
        """
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        state, output = _START, []
        for symbol in (*piece, _END_OF_PIECE):
            state, ids = self._transitions.get(state + symbol) or self._build(
                state, symbol
            )
            output.append(ids)
        return b"".join(output)

    def lookahead(self) -> int:
        """Return the maximum number of pending bytes in any state built so far."""
        return max(map(len, self._states))

    def _forget(self) -> None:
        self._states: dict[bytes, int] = {}
        self._pending: list[Pending] = []
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._last_of_two: dict[bytes, int] = {}
        self._state(b"", ())

    def _state(self, data: bytes, sizes: tuple[int, ...]) -> int:
        """Get or create a state, numbered so that ``state + symbol`` is a unique transition key."""
        if data not in self._states:
            self._states[data] = len(self._pending) * _SYMBOLS
            self._pending.append((data, sizes))
        return self._states[data]

    def _build(self, state: int, symbol: int) -> tuple[int, bytes]:
        data, sizes = self._pending[state // _SYMBOLS]
        if len(self._transitions) >= MAX_TRANSITIONS:
            self._forget()
            state = self._state(data, sizes)
        boundaries = {len(data)}
        if symbol != _END_OF_PIECE:
            data += bytes([symbol])
            sizes += (self._last_token_size(data, sizes),)
            boundaries = {
                pos for pos in range(len(data) + 1) if data[pos:] in self._beginnings
            }
        # Tokens before the last boundary shared by all candidate tokenizations are safe to emit.
        while len(boundaries) > 1:
            boundaries.remove(pos := max(boundaries))
            boundaries.add(pos - sizes[pos - 1])
        emit_end = pos = boundaries.pop()
        ids = array("i")
        while pos:
            ids.insert(0, self._ranks[data[pos - sizes[pos - 1] : pos]])
            pos -= sizes[pos - 1]
        transition = self._state(data[emit_end:], sizes[emit_end:]), ids.tobytes()
        self._transitions[state + symbol] = transition
        return transition

    def _last_token_size(self, data: bytes, sizes: tuple[int, ...]) -> int:
        """Return the size of the only suffix token of ``data`` compatible with its predecessor."""
        return next(
            len(data) - pos
            for pos, prev_size in enumerate((0, *sizes))
            if data[pos:] in self._ranks
            and self._size_of_last(data[pos - prev_size :]) == len(data) - pos
        )

    def _size_of_last(self, data: bytes) -> int:
        """Return the last token's size after merging ``data``, or 0 if over two tokens remain."""
        if data not in self._last_of_two:
            parts = [data[pos : pos + 1] for pos in range(len(data))]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(a + b, _NO_MERGE) for a, b in zip(parts, parts[1:])
                ]
                if (min_rank := min(ranks)) == _NO_MERGE:
                    break
                pos = ranks.index(min_rank)
                parts[pos] += parts.pop(pos + 1)
            self._last_of_two[data] = len(parts[-1]) if len(parts) <= 2 else 0
        return self._last_of_two[data]
