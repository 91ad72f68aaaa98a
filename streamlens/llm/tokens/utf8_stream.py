"""Incremental UTF-8 decoding, needed because a token may end in the middle of a character."""

# (continuation bytes still needed, minimum next byte, maximum next byte)
State = tuple[int, int, int]

_INITIAL_STATE: State = (0, 0x80, 0xBF)
_MAX_PENDING_BYTES = 3

# The state after each lead byte, from the table of well-formed sequences in RFC 3629.
_LEAD_BYTE_STATES: dict[int, State] = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    0xE0: (2, 0xA0, 0xBF),
    **dict.fromkeys(range(0xE1, 0xED), (2, 0x80, 0xBF)),
    0xED: (2, 0x80, 0x9F),
    **dict.fromkeys(range(0xEE, 0xF0), (2, 0x80, 0xBF)),
    0xF0: (3, 0x90, 0xBF),
    **dict.fromkeys(range(0xF1, 0xF4), (3, 0x80, 0xBF)),
    0xF4: (3, 0x80, 0x8F),
}


class Utf8Stream:
    """Emits each character as soon as it is complete, replacing invalid bytes with U+FFFD."""

    def __init__(self):
        self._state = _INITIAL_STATE
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        state = self._state
        n_pending = len(self._unfinished)
        if len(data) > _MAX_PENDING_BYTES:
            # UTF-8 is self-synchronising, so the state depends only on the last three bytes.
            state, n_pending = _INITIAL_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            n_remaining, min_byte, max_byte = state
            if n_remaining and min_byte <= byte <= max_byte:
                state = (n_remaining - 1, 0x80, 0xBF)
                n_pending = n_pending + 1
            else:
                state = _LEAD_BYTE_STATES.get(byte, _INITIAL_STATE)
                n_pending = 1
        data = self._unfinished + data
        decode_end = len(data) if state == _INITIAL_STATE else len(data) - n_pending
        self._state, self._unfinished = state, data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Reset the stream for reuse, returning U+FFFD if the last character was truncated."""
        is_truncated = bool(self._unfinished)
        self._state, self._unfinished = _INITIAL_STATE, b""
        return "\N{REPLACEMENT CHARACTER}" if is_truncated else ""
