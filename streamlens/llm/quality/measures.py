"""Counts that give junk away, computed row by row with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column, let

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 3

_POSITION_BITS = 32


def compute_text_metrics(text: ColumnLike) -> Column:
    """A struct of counts over the whole text, all 0 for null. Words lie between ASCII white space.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_lines`` that hold a word;
    ``n_dup_lines`` of these that equal an earlier one; and ``n_repeat_words``, the words inside
    any three in a row that occur more than once.
    """
    text = F.coalesce(as_column(text), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes, each packed with its place, finds suspects cheaply; their words decide."""

    def window(place: Column) -> list[Column]:
        return [words[place + step] for step in range(REPEAT_WORDS)]

    def hashed(place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(place)

    def spelled(packed: Column) -> Column:
        place = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(place)).alias("words"), place.alias("place")
        )

    def covered(repeat: Column) -> Column:
        return F.sequence(repeat["place"], repeat["place"] + (REPEAT_WORDS - 1))

    places = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    suspects = _keep_duplicates(
        F.transform(places, hashed), lambda x: F.shiftright(x, _POSITION_BITS)
    )
    repeats = _keep_duplicates(
        F.transform(suspects, spelled), lambda each: each["words"]
    )
    n_covered = F.size(F.array_distinct(F.flatten(F.transform(repeats, covered))))
    return F.when(F.size(words) > REPEAT_WORDS, n_covered).otherwise(0)


def _keep_duplicates(values: Column, key) -> Column:
    """The values that share their ``key`` with another. Sorting them must bring those together."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            return key(value).isin(
                key(F.get(ordered, place - 1)), key(F.get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), twins)
