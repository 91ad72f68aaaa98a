"""Candidate segments and features for person names, from bounded runs of capitalised words."""

from collections.abc import Iterator

import regex

from streamlens.llm.privacy.segments import (
    CONTEXT_CHARACTERS,
    GIVEN_NAMES,
    MAX_CHARACTERS,
    MAX_WORDS,
    TITLES,
    Segment,
    make_segment,
)

# Lowercase particles that can appear within a name.
PARTICLES = "al bin da de del della den der di do dos du el ibn la le ten ter van von y zu".split()

_WORD_TAIL = r"[\p{L}\p{M}]*+"
_WORD = rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}\p{{N}}].){_WORD_TAIL}(?:(?:-\p{{L}}|['’]\p{{Lu}}){_WORD_TAIL})*+"
_GAP = (
    rf"(?:(?<=\b\p{{Lu}})\.\p{{Zs}}?|\p{{Zs}})(?:(?:{'|'.join(PARTICLES)})[ -]){{0,2}}"
)
_WORD_RE = regex.compile(_WORD)
_RUN_RE = regex.compile(rf"{_WORD}((?:{_GAP}{_WORD})++)?")
_GIVEN_NAMES = frozenset(GIVEN_NAMES)
_TITLES = frozenset(TITLES)
_PUNCTUATION = "\"'()*,.:;<>[]«»‘’“”„"


def capitalised_segments(text: str) -> Iterator[Segment]:
    """Yield every run and sub-run of capitalised words within the length limits, in any context."""
    for run in _RUN_RE.finditer(text):
        if not run.lastindex:
            start, end = run.span()
            if end - start <= MAX_CHARACTERS:
                yield _build_name_segment(text, start, end, 1, False, False)
            continue
        word_spans = [word.span() for word in _WORD_RE.finditer(text, *run.span())]
        for i, (start, _) in enumerate(word_spans):
            for n_words, (_, end) in enumerate(word_spans[i : i + MAX_WORDS], 1):
                if end - start <= MAX_CHARACTERS:
                    yield _build_name_segment(
                        text, start, end, n_words, i > 0, i + n_words < len(word_spans)
                    )


def _build_name_segment(
    text: str,
    start: int,
    end: int,
    n_words: int,
    starts_mid_run: bool,
    ends_mid_run: bool,
) -> Segment:
    span_text = text[start:end]
    left_context = text[max(0, start - CONTEXT_CHARACTERS) : start].rsplit(None, 2)
    right_context = text[end : end + CONTEXT_CHARACTERS].split(None, 1)
    cue = left_context[-1].strip(_PUNCTUATION) if left_context else ""
    first_word = span_text.partition(" ")[0]
    cue = "<title>" if cue in _TITLES else cue.lower()
    length_bucket = "one" if n_words == 1 else "several"
    features = [
        "run",
        f"run of {n_words}",
        f"run starts {first_word}",
        f"run ends {span_text.rpartition(' ')[2]}",
        f"run cue {cue}",
        f"run of {length_bucket} cue {cue}",
        f"run cues {left_context[-2].lower() if len(left_context) > 1 else ''} {cue}",
        f"run of {length_bucket} before {right_context[0] if right_context else ''}",
    ]
    if first_word in _GIVEN_NAMES:
        features.append(f"run of {length_bucket} with given name")
    if first_word in _TITLES:
        features.append("run with title")
    if span_text[-2:].isupper():
        features.append("run ends in capitals")
    if starts_mid_run:
        features.append("run cut before")
    if ends_mid_run:
        features += ["run cut after", f"run of {length_bucket} cut after"]
    return make_segment(text, start, end, features)
