"""Normalise texts into templates with typed placeholders for numbers, names and units.

"Tom walks 3 miles" and "Maria walks twelve km" both become "<name> walks <number> <unit>".
A token's type depends only on itself and the previous token, so a passage has the same template
wherever it is quoted. Punctuation and the case of other words are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import evaluate_once

# A placeholder's shape is its type code. Any other word's shape is its hash with the sign bit set.
NUMBER, NAME, UNIT = 1, 2, 3

# Matches a run of letters, a number with its internal separators, or a single kana or ideograph.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+"
    r"|[0-9](?:[0-9.,]*[0-9])?"
    r"|[\x{3040}-\x{9FFF}]"
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, currency, etc. Only recognised after a number.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    ms s sec second seconds min minute minutes h hour hours day days week weeks month months
    year years
    mph kph
    cent cents dollar dollars euro euros yen usd eur
    percent degree degrees watt watts volt volts kb mb gb
""".split()

# Words that commonly start a sentence. Any other capitalised word may be a name.
SENTENCE_OPENERS = """
    a an the this that these those each every all some no
    i you he she it we they his her its their my your our there
    what which who whom whose when where why how
    and or but so then if as while because since after before
    at by for from in of on to with
    is are was were be do does did has have had can could will would should
    calculate compute find solve suppose let given
    der die das ein eine und le la les un une et de el los las una que
""".split()


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two per-token arrays: lowercased ``values`` and their ``shapes``."""
    tokens, values = F.col("tokens"), F.col("values")

    def is_number(value: Column) -> Column:
        return (value < ":") | value.isin(NUMBER_WORDS)

    def get_shape(value: Column, pos: Column) -> Column:
        is_capitalised = (tokens[pos] != value) & tokens[pos].rlike(r"^\p{Lu}\p{Ll}")
        return (
            F.when(is_number(value), NUMBER)
            .when(value.isin(UNITS) & is_number(F.get(values, pos - 1)), UNIT)
            .when(is_capitalised & ~value.isin(SENTENCE_OPENERS), NAME)
            .otherwise(F.xxhash64(value).bitwiseOR(-(1 << 63)))
        )

    return (
        texts.withColumn(
            "tokens",
            evaluate_once(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)),
        )
        .withColumn(
            "values", evaluate_once(F.transform(tokens, lambda token: F.lower(token)))
        )
        .withColumn("shapes", evaluate_once(F.transform(values, get_shape)))
        .drop("text", "tokens")
    )


def template_windows(templates: DataFrame, width: int) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens.

    Each row has the window's position (``place``), ``values``, ``shapes`` and hash ``key``.
    A window that is mostly placeholders would match any list of names or numbers, so it is hashed
    by its values and flagged ``is_literal``.
    """
    pos, offsets = F.col("place"), range(width)
    shapes = [F.col("shapes")[pos + offset] for offset in offsets]
    values = [F.col("values")[pos + offset] for offset in offsets]
    n_placeholders = sum((shape > 0).cast("int") for shape in shapes)
    is_literal = 2 * n_placeholders > width
    last_start = F.size("shapes") - width
    return templates.withColumn(
        "place", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    ).withColumns(
        {
            "key": F.when(is_literal, F.xxhash64(*values)).otherwise(
                F.xxhash64(*shapes)
            ),
            "is_literal": is_literal,
            "values": F.array(*values),
            "shapes": F.array(*shapes),
        }
    )
